"""Individual build steps of the registration dimension, for debugging dropped, merged or duplicated rows."""

from pyspark.sql import DataFrame, SparkSession

from martsmith.feeds import read_table
from martsmith.functions.casts import lenient_int
from martsmith.mart import members
from martsmith.operators.keys import with_dense_key, with_unique_key
from martsmith.storage.scratch import materialize


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the registration columns used by the dimension, leaving them as strings."""
    return members.rename_registration_columns(_read_registrations(spark, data_dir))


def cast_smallint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's country code before and after the cast to smallint."""
    cty_code = lenient_int("regis_cty_code", "smallint").alias("cty_code")
    return _read_registrations(spark, data_dir).select(
        "regis_cnsm_id", "regis_cty_code", cty_code
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's ID before and after the cast to int."""
    regis_number = lenient_int("regis_id", "int").alias("regis_number")
    return _read_registrations(spark, data_dir).select(
        "regis_cnsm_id", "regis_id", regis_number
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct registrations after casting, including those with no matching address."""
    return members.cast_registration_columns(
        _read_registrations(spark, data_dir)
    ).distinct()


def inner_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join registrations to addresses on consumer ID, without deduplicating."""
    addresses = members.select_member_addresses(
        read_table(spark, data_dir, "address_docs")
    )
    return members.join_registrations_to_addresses(
        members.cast_registration_columns(_read_registrations(spark, data_dir)),
        addresses,
    )


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each consumer's addresses, then assign sequential keys in sort order."""
    addresses = members.select_member_addresses(
        read_table(spark, data_dir, "address_docs")
    ).where("cnsm_id IS NOT NULL")
    return with_dense_key(addresses.distinct(), "address_key", addresses.columns)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a full rebuild's cheap surrogate keys to distinct registrations: unique, but not contiguous or stable."""
    return materialize(with_unique_key(distinct_rows(spark, data_dir), "regis_key"))


def _read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registration_extract")
