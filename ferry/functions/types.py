"""Type names of the target database and their Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

#: Target-database type names and the Spark type each stands for. ``numeric``
#: has no fraction digits; ``array`` is an array of strings. Any other name is
#: read as Spark DDL (``bigint``, ``decimal(18,2)``, ``array<int>``, ...).
TARGET_TYPE_NAMES = {
    "string": T.StringType(),
    "bool": T.BooleanType(),
    "int": T.IntegerType(),
    "numeric": T.DecimalType(10, 0),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "array": T.ArrayType(T.StringType()),
}


def target_type(name: str) -> T.DataType | str:
    """The Spark type for a target type name: a DataType for the names above,
    else the DDL text itself, which ``Column.cast`` parses."""
    key = name.strip().lower()
    if key in TARGET_TYPE_NAMES:
        return TARGET_TYPE_NAMES[key]
    return name.strip()
