"""Warehouse tables stored as Parquet folders, and writes to several sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ferry.sinks.guards import refuse_overwriting_files

TABLE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


@dataclass(frozen=True)
class TableSink:
    """A Parquet table folder as the sink of a job."""

    path: str
    mode: str = "error"

    def check(self, df: DataFrame) -> None:
        """Raise when writing ``df`` would destroy what it reads."""
        if self.mode == "overwrite":
            refuse_overwriting_files(df, self.path)

    def __call__(self, df: DataFrame) -> None:
        write_table(df, self.path, self.mode)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] | None = None,
    dynamic_overwrite: bool = False,
) -> None:
    """Write a Parquet table folder. ``partition_by`` lays it out in key=value
    folders that readers prune by; with ``dynamic_overwrite`` an overwrite
    replaces only the partitions present in ``df``.

    A partitioned write is rebalanced by its partition columns first, so each
    folder is written by few tasks (few files), while adaptive execution splits a
    folder value that holds very many rows over several tasks and merges small
    ones. An overwrite of files that ``df`` reads is refused.
    """
    if mode not in TABLE_MODES:
        raise ValueError(f"mode must be one of {TABLE_MODES}, not {mode!r}")
    if mode == "overwrite":
        refuse_overwriting_files(df, path)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def fan_out(df: DataFrame, sinks: Sequence[Callable[[DataFrame], None]]) -> None:
    """Compute ``df`` once and hand it to each sink in order.

    Sinks with a ``check`` method are asked first, so that nothing is written when one
    of them would destroy what ``df`` reads. With two or more sinks the result is persisted (memory, spilling to disk)
    before the first write and released after the last, even when a write
    fails; a single sink writes straight from the plan.
    """
    sinks = list(sinks)
    for sink in sinks:
        if hasattr(sink, "check"):
            sink.check(df)
    if len(sinks) < 2:
        for sink in sinks:
            sink(df)
        return
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink(cached)
    finally:
        cached.unpersist()


def check_schema(df: DataFrame, schema) -> DataFrame:
    """Return ``df`` if its column names, order and types equal ``schema``'s,
    else raise before anything is written."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        diff = [f"{g} != {w}" for g, w in zip(got, want) if g != w]
        if len(got) != len(want):
            diff.append(f"{len(got)} columns != {len(want)} columns")
        raise ValueError("result does not match the target schema: " + "; ".join(diff))
    return df
