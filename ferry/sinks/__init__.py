"""Writers. Each write is one Spark job committed through Spark's output
committer, so a failed task is retried and a failed job leaves no partial
folder behind (JDBC writes commit per partition; see :mod:`ferry.sinks.jdbc`)."""
from ferry.sinks.guards import refuse_same_location, same_location
from ferry.sinks.tables import TableSink, fan_out, write_table

__all__ = [
    "TableSink",
    "fan_out",
    "refuse_same_location",
    "same_location",
    "write_table",
]
