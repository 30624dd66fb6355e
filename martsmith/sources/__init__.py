"""Source definitions for feeds. Each has a ``read(spark)`` method that returns a DataFrame."""

from martsmith.sources.delimited import DelimitedSource
from martsmith.sources.documents import ConnectorSource
from martsmith.sources.relational import ExportedDatabaseSource, JdbcSource

Source = ConnectorSource | DelimitedSource | ExportedDatabaseSource | JdbcSource

__all__ = [
    "ConnectorSource",
    "DelimitedSource",
    "ExportedDatabaseSource",
    "JdbcSource",
    "Source",
]
