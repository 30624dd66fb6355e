"""Isolated Spark sessions for overriding configuration without modifying the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session with the caller's cluster, catalog and config, plus ``overrides`` and its own temp views."""
    session = spark.newSession()
    # A builder can set configs on a running session that ``conf.set`` rejects, such as ``spark.checkpoint.dir``.
    sql_conf = session._jsparkSession.sessionState().conf()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        sql_conf.setConfString(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
