"""Column edits. Each is a single projection, so a chain of them collapses into
one Project node and stays inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.types import target_type


def _q(name: str) -> str:
    """Backtick-quote a column name so dots and spaces in it are literal."""
    return "`" + name.replace("`", "``") + "`"


def _places(df: DataFrame, columns: Iterable[str], name: str) -> list[int]:
    """Positions of the columns that a name means to Spark: case matters only with
    ``spark.sql.caseSensitive``."""
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    return [n for n, c in enumerate(columns) if c == name or not exact and c.lower() == name.lower()]


def _known(df: DataFrame, name: str) -> T.StructField | None:
    """The existing column that a name means, or None; several of that name raise."""
    found = _places(df, df.columns, name)
    if len(found) > 1:
        raise ValueError(f"column name {name!r} is ambiguous")
    return df.schema.fields[found[0]] if found else None


def null_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Set every value of the named columns to NULL, keeping type and position.

    Names must match exactly, case included; an unknown name raises before any
    work is planned.
    """
    names = list(column_names or [])
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = [n for n in names if n not in types]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if not names:
        return df
    return df.select(
        *[
            F.lit(None).cast(types[f.name]).alias(f.name) if f.name in names else F.col(_q(f.name))
            for f in df.schema.fields
        ]
    )


def rename_columns(df: DataFrame, rename_cols: Mapping[str, str]) -> DataFrame:
    """Rename columns old -> new, one after another in the caller's order.

    ``{'a': 'z', 'z': 'y'}`` ends with ``y``. Names are resolved as Spark resolves
    them, so ``id`` also means a column ``ID``; absent names are skipped. A rename that
    would leave two columns with one name raises. Positions are kept.
    """
    current = list(df.columns)
    for old, new in (rename_cols or {}).items():
        found = _places(df, current, old)
        if not found:
            continue
        if set(_places(df, current, new)) - set(found) or len(found) > 1:
            raise ValueError(f"renaming {old!r} to {new!r} would duplicate a column name")
        current[found[0]] = new
    if current == df.columns:
        return df
    return df.select(*[F.col(_q(o)).alias(n) for o, n in zip(df.columns, current)])


def drop_columns(df: DataFrame, drop_cols: Iterable[str] | None) -> DataFrame:
    """Remove columns (names resolved as Spark resolves them); an empty or missing
    list changes nothing and unknown names are ignored. Dropped columns are
    pruned from the scan by Catalyst."""
    cols = list(drop_cols or [])
    return df.drop(*cols) if cols else df


def set_constants(df: DataFrame, cols: Mapping[str, object]) -> DataFrame:
    """Set every row of each named column to a literal.

    An existing column takes the literal's type in its own position; a new one is
    appended. ``None`` keeps an existing column's type and is refused for a new
    column, whose type would be unknown.
    """
    new_cols = {}
    for name, value in cols.items():
        if value is None:
            if not (column := _known(df, name)):
                raise ValueError(f"a NULL constant needs an existing column, {name!r} is new")
            new_cols[column.name] = F.lit(None).cast(column.dataType)
        else:
            new_cols[name] = F.lit(value)
    if not new_cols:
        return df
    return df.withColumns(new_cols)


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL, and NaN in floating columns, by a default per column.

    The default is cast to the column's type (2.9 into an int column gives 2);
    empty strings are values and stay. An unknown column or a NULL default raises.
    """
    exprs = {}
    for name, value in fills.items():
        if not (column := _known(df, name)):
            raise ValueError(f"unknown column: {name!r}")
        if value is None:
            raise ValueError(f"the default for {name!r} is NULL")
        c = F.col(_q(column.name))
        default = F.lit(value).cast(column.dataType)
        if isinstance(column.dataType, (T.DoubleType, T.FloatType)):
            exprs[column.name] = F.when(c.isNull() | F.isnan(c), default).otherwise(c)
        else:
            exprs[column.name] = F.coalesce(c, default)
    return df.withColumns(exprs) if exprs else df


def copy_column(df: DataFrame, src_col: str, dest_col: str) -> DataFrame:
    """Create or replace ``dest_col`` with the values and type of ``src_col``."""
    return df.withColumn(dest_col, F.col(_q(src_col)))


def add_typed_null_columns(df: DataFrame, new_cols: Mapping[str, str]) -> DataFrame:
    """Add all-NULL columns from a name -> target type name map, in map order.

    Type names follow :data:`ferry.functions.types.TARGET_TYPE_NAMES`; others are
    Spark DDL. A name that already exists is replaced in place.
    """
    if not new_cols:
        return df
    return df.withColumns({n: F.lit(None).cast(target_type(t)) for n, t in new_cols.items()})
