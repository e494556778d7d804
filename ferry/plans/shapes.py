"""Job shapes: sources -> optional join -> steps -> optional join -> sinks.

A job reads one or more tables, may join them before or after running a chain of
steps, and hands the result to one or more sinks:

* copy: one table, no steps, one sink;
* transform chain: steps applied in order with ``DataFrame.transform``;
* join, then transform: the tables are joined first and the chain runs once;
* transform each, then join: the same chain runs on every table, then the join;
* fan-out: the result is computed once and written to each sink in order;
* fan-in: several tables are appended into one result (a bag union).

Several tables need an explicit join or union; none is dropped silently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ferry.operators.joins import join_all, union_all
from ferry.sinks.tables import fan_out

Step = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame], None]

COMBINE_AT = ("join_before_transform", "join_before_load", "union")


def run_job(
    tables: Sequence[DataFrame],
    steps: Sequence[Step] = (),
    sinks: Sequence[Sink] = (),
    combine: str | None = None,
    on: str | Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run one job shape and return its result (already written to ``sinks``).

    ``combine`` is ``join_before_transform``, ``join_before_load`` (join keys
    ``on``, ``how`` inner or left) or ``union``; it is required with two or more
    tables and ignored with one. Overwriting files or a database table that the job
    reads is refused: before anything is written if the sinks are those of
    :mod:`ferry.sinks`, or at its turn for a function that calls their writers.
    """
    tables = list(tables)
    if not tables:
        raise ValueError("a job needs at least one table")
    if len(tables) > 1 and combine not in COMBINE_AT:
        raise ValueError(f"several tables need combine= one of {COMBINE_AT}")
    if combine in ("join_before_transform", "join_before_load") and len(tables) > 1 and on is None:
        raise ValueError("a join needs key columns (on=)")

    def chain(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    if len(tables) == 1:
        result = chain(tables[0])
    elif combine == "join_before_transform":
        result = chain(join_all(tables, on, how))
    elif combine == "join_before_load":
        result = join_all([chain(t) for t in tables], on, how)
    else:
        result = chain(union_all(tables))
    fan_out(result, list(sinks))
    return result
