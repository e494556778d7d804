"""Consistent pseudonyms for ids."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(col: str, key: bytes) -> Column:
    """The id as a text that only the holder of ``key`` can link to it (HMAC-SHA-256).

    Equal ids have equal pseudonyms in every table; NULL stays NULL. The key travels
    inside the function, since a literal would show in query plans and event logs.
    """

    @F.pandas_udf("string")
    def replace(ids: pd.Series) -> pd.Series:
        known = {i: hmac.digest(key, i.encode(), "sha256").hex() for i in ids.dropna().unique()}
        return ids.map(known)

    return replace(F.col(col).cast("string"))
