"""Writers: the object archive, partitioned tables and the message log."""
from camflow.sinks.tables import (
    append_messages,
    append_partitioned,
    overwrite_partitions,
    overwrite_table,
    write_table,
)

__all__ = [
    "append_messages",
    "append_partitioned",
    "overwrite_partitions",
    "overwrite_table",
    "write_table",
]
