"""Dimensions with deterministic surrogate keys."""

from pyspark.sql import DataFrame, SparkSession

from martsmith.feeds import read_table
from martsmith.mart.members import MEMBER_COLUMNS, build_registration_members
from martsmith.operators.keys import with_dense_key, with_stable_key


def registration_dim_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registration dimension with sequential keys from 1, sorted by its columns, regardless of cluster size.

    Keys shift when members are added or removed, so facts must be rebuilt together with the dimension.
    """
    members = build_registration_members(
        read_table(spark, data_dir, "registration_extract"),
        read_table(spark, data_dir, "address_docs"),
    )
    return with_dense_key(members, "regis_key", MEMBER_COLUMNS)


def child_dim_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the child dimension with keys derived only from the consumer and child ids, checked for collisions."""
    children = read_table(spark, data_dir, "registration_extract").selectExpr(
        "regis_cnsm_id AS cnsm_id", "child_id"
    )
    return with_stable_key(
        children.dropna().distinct(), "child_key", ["cnsm_id", "child_id"]
    )
