"""Values that depend on row order within a key: running totals and gaps.

A plain window partitioned by the key sends all rows of a key to one task, and
a single payee can hold a large share of a table. These operators split each
key's ordered rows into buckets (a coarse, order-compatible expression such as
the day), work inside each (key, bucket) in parallel, and then carry the small
per-bucket summaries across buckets, so no task sees a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import shared_folder


def running_total(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value: str | Sequence[str],
    bucket: Column,
    out: str | Sequence[str] = "running_total",
) -> DataFrame:
    """Add ``out``: per ``key``, the sum of ``value`` over rows up to and including
    this one in ``order_cols`` order (a NULL value adds 0). Several values, each with
    its own ``out``, are summed in one go.

    ``bucket`` must be non-decreasing along ``order_cols`` within a key (for
    example the date of the first order column).
    """
    values, outs = ([value], [out]) if isinstance(value, str) else (list(value), list(out))
    with_bucket = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = with_bucket.withColumns(
        {o: F.coalesce(F.sum(v).over(inner), F.lit(0).cast(df.schema[v].dataType)) for v, o in zip(values, outs)}
    )
    # local is already partitioned by (key, bucket): these totals need no new shuffle.
    totals = local.groupBy(key, "__bucket").agg(*[F.sum(v).alias(f"__sum_{v}") for v in values])
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "__bucket", *[F.coalesce(F.sum(f"__sum_{v}").over(before), F.lit(0)).alias(f"__before_{v}") for v in values]
    )
    joined = local.join(offsets, on=[key, "__bucket"], how="left")
    summed = joined.withColumns({o: F.col(o) + F.col(f"__before_{v}") for v, o in zip(values, outs)})
    return summed.drop("__bucket", *[f"__before_{v}" for v in values])


def previous_in_order(
    df: DataFrame,
    key: str,
    ts: str,
    bucket: Column,
    tie_breakers: Sequence[str] = (),
    out: str = "previous_ts",
) -> DataFrame:
    """Add ``out``: the ``ts`` of the previous row of the same key in ``ts`` order
    (NULL for the first). ``bucket`` must be non-decreasing with ``ts``."""
    with_bucket = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(ts, *tie_breakers)
    local = with_bucket.withColumn("__prev", F.lag(F.col(ts)).over(inner))
    last = local.groupBy(key, "__bucket").agg(F.max(ts).alias("__bucket_last"))
    before = Window.partitionBy(key).orderBy("__bucket")
    carried = last.withColumn("__carry", F.lag("__bucket_last").over(before)).drop("__bucket_last")
    return (
        local.join(carried, on=[key, "__bucket"], how="left")
        .withColumn(out, F.coalesce(F.col("__prev"), F.col("__carry")))
        .drop("__bucket", "__prev", "__carry")
    )


def max_before(
    df: DataFrame,
    key: str,
    order_col: str,
    value: str | Sequence[str],
    bucket: Column,
    out: str | Sequence[str] = "max_before",
) -> DataFrame:
    """Add ``out``: per ``key``, the greatest ``value`` over rows strictly before
    this one in ``order_col`` order (NULL for the first). Several values, each with
    its own ``out``, are found in one go. ``order_col`` must be unique within a key
    and ``bucket`` non-decreasing with it."""
    values, outs = ([value], [out]) if isinstance(value, str) else (list(value), list(out))
    with_bucket = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = with_bucket.withColumns({f"__local_{v}": F.max(v).over(inner) for v in values})
    tops = local.groupBy(key, "__bucket").agg(*[F.max(v).alias(f"__top_{v}") for v in values])
    before = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(key, "__bucket", *[F.max(f"__top_{v}").over(before).alias(f"__carry_{v}") for v in values])
    return (
        local.join(carried, on=[key, "__bucket"], how="left")
        .withColumns({o: F.greatest(f"__local_{v}", f"__carry_{v}") for v, o in zip(values, outs)})
        .drop("__bucket", *[f"__{part}_{v}" for part in ("local", "carry") for v in values])
    )


def number_in_order(df: DataFrame, order_cols: Sequence[str], out: str = "number") -> DataFrame:
    """Add ``out``: 1, 2, 3... in ``order_cols`` order, without gaps. The columns must
    identify a row. Rows are sorted in ranges; only the sizes of these meet in one task."""
    shared_folder(df.sparkSession)  # make sure checkpoints have a home
    place = F.monotonically_increasing_id()  # partition number, then 33 bits for the row in it
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).select("*", place.alias("__place")).checkpoint()
    part = F.shiftright("__place", 33)
    sizes = ranged.groupBy(part.alias("__part")).agg(F.count("*").alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    numbered = ranged.withColumn("__part", part).join(offsets, "__part")
    row = F.col("__place") - F.shiftleft("__part", 33)
    return numbered.withColumn(out, row + F.col("__before") + 1).drop("__part", "__place", "__before")
