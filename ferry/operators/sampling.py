"""Repeatable Bernoulli samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Identifies a row of a table read from files, however the files are split for reading.
FILE_ROW = ("_metadata.file_name", "_metadata.row_index")


def stratified_sample(
    df: DataFrame,
    strata_col: str,
    fractions: Mapping[object, float] | float,
    seed: int,
    default_fraction: float = 0.0,
    null_fraction: float | None = None,
    row_id: Sequence[Column | str] = FILE_ROW,
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` is one probability for every stratum or a map stratum ->
    probability (others get ``default_fraction``); NULL is a stratum of its own
    with ``null_fraction`` (default: the single fraction, else the default).
    The draw is a hash of the seed and the ``row_id``, which must tell rows apart:
    by default the row's place in its file, so the same seed over the same files
    gives the same sample whatever the tasks. No shuffle is needed.
    """
    key = F.col(strata_col)
    if isinstance(fractions, Mapping):
        p = F.lit(float(default_fraction))
        for value, frac in fractions.items():
            p = F.when(key == F.lit(value), F.lit(float(frac))).otherwise(p)
        nf = default_fraction if null_fraction is None else null_fraction
    else:
        p = F.lit(float(fractions))
        nf = float(fractions) if null_fraction is None else null_fraction
    p = F.when(key.isNull(), F.lit(float(nf))).otherwise(p)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_id), 11) / float(1 << 53)
    return df.where(draw < p)
