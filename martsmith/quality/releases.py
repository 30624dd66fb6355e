"""Referential integrity checks across the tables of a release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from martsmith.operators.reshape import union_all
from martsmith.storage.warehouse import Release


def audit_referential_integrity(release: Release) -> DataFrame:
    """Return a ``registered`` flag and child, fact and linked row counts for each consumer found in any table.

    A fact row is linked if its key maps to the same consumer in the registration dimension. When all tables come from
    the same run, every fact row of a registered consumer is linked.
    """
    tagged_rows = union_all(
        [
            release.read("DATAMART.REGIS_DIM").selectExpr(
                "cnsm_id", "regis_key", "true AS member"
            ),
            release.read("DATAMART.CHILD_DIM").selectExpr("cnsm_id", "true AS child"),
            release.read("DATAMART.RTL_TXN_FCT").selectExpr(
                "cust_id AS cnsm_id", "regis_key", "true AS fact"
            ),
        ]
    )
    by_key = tagged_rows.dropna(subset="cnsm_id").groupBy("cnsm_id", "regis_key")
    return (
        by_key.agg(*(count(tag).alias(tag) for tag in ("member", "child", "fact")))
        .groupBy("cnsm_id")
        .agg(
            expr("sum(member) > 0 AS registered"),
            expr("sum(child) AS child_rows"),
            expr("sum(fact) AS fact_rows"),
            expr("sum(if(member > 0, fact, 0)) AS linked_rows"),
        )
    )
