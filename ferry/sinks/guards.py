"""Guards against a job that replaces what it reads.

Spark reads lazily: an overwrite first deletes its target, and only then reads the rows
to write. When the target is also a source, these rows are gone. The writers therefore
look up what a DataFrame reads, also through a cache, and refuse before anything is
deleted. Rows that were checkpointed no longer read their source and may replace it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from ferry.session import path_exists

#: Names of the tables in a query's text: what follows FROM, JOIN or a comma.
_TABLES_IN_SQL = re.compile(r"(?:\bfrom|\bjoin|,)\s+([^\s(),;]+)", re.IGNORECASE)


def _normal(path: str) -> str:
    """The full address of a path: with a session, as its file systems understand it."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return os.path.normpath(path.removeprefix("file:"))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop).toString().rstrip("/")


def _inside(path: str, folder: str) -> bool:
    """Whether a path is a folder or lies in it; both are full addresses."""
    return f"{path}/".startswith(f"{folder}/")


def same_location(a: str, b: str) -> bool:
    """Whether two table paths name the same folder, or one lies inside the other."""
    one, two = _normal(a), _normal(b)
    return _inside(one, two) or _inside(two, one)


def refuse_same_location(source: str, target: str) -> None:
    """Raise before anything runs when a job would overwrite its own source."""
    if same_location(source, target):
        raise ValueError(f"target {target!r} is the job's own source")


def _table_key(url: str, table_name: str) -> tuple[str, list[str]]:
    """A database without its connection options, and the parts of a table's name."""
    database = re.split("[?;]", url, maxsplit=1)[0].rstrip("/").lower()
    return database, [part.strip('"`[] ').lower() for part in table_name.split(".")]


def same_table(url: str, table_name: str, other_url: str, other_name: str) -> bool:
    """Whether two database tables may be one. Case, quotes and connection options do
    not matter; a name without a schema may lie in any schema."""
    (database, name), (other_database, other) = _table_key(url, table_name), _table_key(other_url, other_name)
    shared = min(len(name), len(other))
    return database == other_database and name[-shared:] == other[-shared:]


def refuse_same_table(url: str, table_name: str, other_url: str, other_name: str) -> None:
    """Raise before anything runs when a job would replace the table it reads."""
    if same_table(url, table_name, other_url, other_name):
        raise ValueError(f"target table {other_name!r} is the job's own source")


def tables_in(table_or_query: str) -> list[str]:
    """The table that a database read names, or those that its query may read."""
    if table_or_query.lstrip().startswith("("):
        return _TABLES_IN_SQL.findall(table_or_query)
    return [table_or_query]


def _relations(df: DataFrame) -> Iterator[tuple[str, object]]:
    """(class name, relation) of all files and database tables that a plan reads."""
    plan = df._jdf.queryExecution().analyzed()
    inner = plan.subqueriesAll()
    for part in (plan, *(inner.apply(n) for n in range(inner.size()))):
        leaves = part.collectLeaves()
        for leaf in (leaves.apply(n) for n in range(leaves.size())):
            if leaf.getClass().getSimpleName() == "LogicalRelation":
                yield leaf.relation().getClass().getSimpleName(), leaf.relation()


def refuse_overwriting_files(df: DataFrame, target: str) -> None:
    """Raise when ``df`` reads files that an overwrite of ``target`` would delete."""
    folder = _normal(target)
    for name, relation in _relations(df):
        if name != "HadoopFsRelation":
            continue
        roots = relation.location().rootPaths()
        for root in (_normal(roots.apply(n).toString()) for n in range(roots.size())):
            if _inside(root, folder) or (
                _inside(folder, root)
                and path_exists(df.sparkSession, target)
                and any(_inside(unquote(urlsplit(f).path), urlsplit(folder).path) for f in relation.location().inputFiles())
            ):
                raise ValueError(f"target {target!r} is the job's own source")


def refuse_replacing_table(df: DataFrame, url: str, table_name: str) -> None:
    """Raise when ``df`` reads the database table that it would replace. A view over
    the table is not seen through."""
    for name, relation in _relations(df):
        if name == "JDBCRelation":
            options = relation.jdbcOptions()
            for source in tables_in(options.tableOrQuery()):
                refuse_same_table(options.url(), source, url, table_name)
