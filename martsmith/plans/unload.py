"""Export: deliver the query results of a configured source to an external system."""

import logging

from pyspark.sql import SparkSession

from martsmith.plans.config import Config, ConfigError
from martsmith.plans.stage import feed_rows
from martsmith.plans.suppression import apply_erasure_rule
from martsmith.storage.scratch import own_scratch

log = logging.getLogger(__name__)


@own_scratch()
def unload(spark: SparkSession, config: Config, feed: str) -> None:
    """Read a feed from its source and deliver it using the export config of the same name."""
    if feed not in config.exports:
        raise ConfigError(f"No export is defined for {feed}")
    config.covering(stage=[feed]).check_secrets()
    config.exports[feed].deliver(
        apply_erasure_rule(feed_rows(spark, config.feeds[feed]), config, feed)
    )
    log.info("Delivered %s to %s", feed, config.exports[feed].destination)
