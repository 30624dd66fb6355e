"""Build the members of the registration dimension: one per distinct registration and address pair."""

from pyspark.sql import DataFrame

from martsmith.functions.casts import lenient_int
from martsmith.operators.reshape import LOAD_DATE_COLUMN
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import join_many_to_many

REGISTRATION_COLUMNS = (
    "cnsm_id",
    "cty_code",
    "regis_id",
    "regis_date",
    "lty_id",
    "regis_channel",
    "regis_gender",
    "regis_city",
)
ADDRESS_COLUMNS = ("street", "city", "state")
MEMBER_COLUMNS = (*REGISTRATION_COLUMNS, *ADDRESS_COLUMNS)


def rename_registration_columns(registrations: DataFrame) -> DataFrame:
    """Select the registration columns, renamed to match the dimension schema, plus the load date if present."""
    renamed = registrations.withColumnsRenamed(
        {
            "regis_cnsm_id": "cnsm_id",
            "regis_cty_code": "cty_code",
            "regis_lty_id": "lty_id",
        }
    )
    return renamed.select(*REGISTRATION_COLUMNS, *_get_load_date_columns(registrations))


def cast_registration_columns(registrations: DataFrame) -> DataFrame:
    """Apply ``rename_registration_columns`` and cast the country code and registration ID to integers."""
    return rename_registration_columns(registrations).withColumns(
        {
            "cty_code": lenient_int("cty_code", "smallint"),
            "regis_id": lenient_int("regis_id", "int"),
        }
    )


def select_member_addresses(addresses: DataFrame) -> DataFrame:
    """Select ``(cnsm_id, street, city, state)`` from staged addresses or nested address documents."""
    prefix = "address." if "address" in addresses.columns else ""
    return addresses.selectExpr(
        "consumer_id AS cnsm_id", *(prefix + name for name in ADDRESS_COLUMNS)
    )


def join_registrations_to_addresses(
    registrations: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Join typed registrations to addresses on consumer ID (many-to-many)."""
    return join_many_to_many(registrations, addresses, ["cnsm_id"]).select(
        *MEMBER_COLUMNS, *_get_load_date_columns(registrations)
    )


def build_registration_members(
    registrations: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the distinct members, excluding consumers without an address and rows with a null consumer ID.

    Each input is deduplicated before the join, but after casting so that ``'007'`` and ``'7'`` count as duplicates.
    The join output is then already distinct, and duplicate rows cannot cause fan-out.
    """
    join_inputs = (
        cast_registration_columns(registrations),
        select_member_addresses(addresses),
    )
    return join_registrations_to_addresses(
        *(
            materialize_if_expensive(df.where("cnsm_id IS NOT NULL").distinct())
            for df in join_inputs
        )
    )


def _get_load_date_columns(df: DataFrame) -> list[str]:
    return [LOAD_DATE_COLUMN] if LOAD_DATE_COLUMN in df.columns else []
