"""Read a feed's full history and record its schema evolution."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martsmith.storage.history import FeedHistory
from martsmith.storage.snapshots import StagingArea
from martsmith.storage.tables import StoredTable

log = logging.getLogger(__name__)


def get_schema_report_table(staging: StagingArea, feed: str) -> StoredTable:
    return StoredTable(staging.spark, f"{staging.root}/_schema_reports/{feed}")


def read_and_audit_history(staging: StagingArea, feed: str) -> DataFrame:
    """Read all snapshots with a merged schema, listing type ``conflicts`` per row, and overwrite the schema report."""
    history = FeedHistory.of(staging, feed)
    get_schema_report_table(staging, feed).replace(history.report())
    conflicts = ",".join(history.conflicts())
    if conflicts:
        log.warning(
            "In the history of %s, these columns are read as text: %s", feed, conflicts
        )
    return history.rows().withColumn("conflicts", lit(conflicts))
