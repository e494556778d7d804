"""Tables laid out along a space-filling curve, so that readers skip files by any of
several columns."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.columns import _q
from ferry.sinks.tables import write_table

#: Each column is cut into 2 ** BITS stretches of about as many rows.
BITS = 8
ROWS_PER_FILE = 5_000_000


def interleaved(places: Sequence[Column], bits: int = BITS) -> Column:
    """The place on a Z-order curve: the bits of all ``places`` in turn, highest first."""
    if len(places) * bits > 63:
        raise ValueError(f"{len(places)} columns of {bits} bits do not fit into a long")
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for n, place in enumerate(reversed(places)):
            taken = F.shiftright(place.cast("long"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(taken, bit * len(places) + n))
    return z


def _number(df: DataFrame, name: str) -> Column:
    """A column's order as a double; whole days and microseconds for dates and times."""
    kind, column = df.schema[name].dataType, F.col(_q(name))
    if isinstance(kind, T.DateType):
        return F.unix_date(column).cast("double")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(column.cast("timestamp")).cast("double")
    if isinstance(kind, T.NumericType):
        return column.cast("double")
    raise TypeError(f"cannot lay out by {name}: {kind.simpleString()} is no number, date or time")


def write_clustered(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "error", rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a Parquet table whose files, and the row groups in them, each cover a small
    range of every column in ``by``.

    One pass finds the quantiles that cut each column into stretches of about as many
    rows, so skewed columns are cut as finely as even ones. Rows are then sorted by the
    place of their stretches on a Z-order curve. Rows at one place may be spread over
    several files: a payee with a third of all rows does not fill one task. NULL and NaN
    come last.
    """
    if not by:
        raise ValueError("name at least one column to lay out by")
    numbers = [f"__number_{n}" for n in range(len(by))]
    places = [f"__place_{n}" for n in range(len(by))]
    numbered = df.select("*", *[F.nanvl(_number(df, name), F.lit(None)).alias(n) for name, n in zip(by, numbers)])
    shares = [n / 2**BITS for n in range(1, 2**BITS)]
    n_rows, *cuts = numbered.agg(F.count("*"), *[F.percentile_approx(n, shares, 10_000) for n in numbers]).first()
    splits = [[-float("inf"), *sorted(set(c or [0.0])), float("inf")] for c in cuts]
    placed = Bucketizer(splitsArray=splits, inputCols=numbers, outputCols=places, handleInvalid="keep").transform(numbered)
    last = F.lit(2**BITS - 1)
    z = interleaved([F.least(F.coalesce(F.col(p).cast("long"), last), last) for p in places])
    spread = F.xxhash64(*[F.col(_q(c)) for c in df.columns if not isinstance(df.schema[c].dataType, (T.MapType, T.VariantType))])
    ordered = (
        placed.select(*[F.col(_q(c)) for c in df.columns], z.alias("__z"), spread.alias("__spread"))
        .repartitionByRange(max(1, ceil(n_rows / rows_per_file)), "__z", "__spread")
        .sortWithinPartitions("__z", "__spread").drop("__z", "__spread")
    )
    write_table(ordered, path, mode)


def file_ranges(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row for each file of a table that was read from files: its name, its number of
    rows, and the least and greatest value of each column in ``by``."""
    ends = [end(_q(c)).alias(f"{label}_{c}") for c in by for label, end in (("min", F.min), ("max", F.max))]
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("n_rows"), *ends)
