"""Group consumers into households and detect near-duplicate addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trim

from martsmith.feeds import PLACEHOLDER_CARD, PLACEHOLDER_POSTCODE, read_table
from martsmith.functions.text import ascii_lower, extract_house_number
from martsmith.operators.graphs import connected_components, build_star_edges
from martsmith.operators.reshape import union_all
from martsmith.operators.similarity import find_similar_text_pairs
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import join_many_to_many, lookup_join


def find_households(registrations: DataFrame, address_docs: DataFrame) -> DataFrame:
    """Return each registered consumer with their household id (the smallest member id) and household size.

    Two consumers are linked if they share a loyalty card or a street and postcode. Blanks and placeholders are ignored.
    """
    registered = registrations.where("regis_cnsm_id IS NOT NULL").withColumnRenamed(
        "regis_cnsm_id", "node"
    )
    consumers = materialize_if_expensive(registered.select("node").distinct())
    cards = registered.where(
        f"trim(regis_lty_id) <> '' AND regis_lty_id <> '{PLACEHOLDER_CARD}'"
    )
    addresses = address_docs.selectExpr(
        "consumer_id AS node", "address.street", "address.postcode"
    ).where(
        f"trim(street) <> '' AND trim(postcode) <> '' AND postcode <> '{PLACEHOLDER_POSTCODE}'"
    )
    # Address keys always have a non-empty postcode, so they cannot collide with card keys.
    link_keys = union_all(
        [
            cards.selectExpr("node", "regis_lty_id AS token", "'' AS postcode"),
            lookup_join(addresses, consumers, ["node"], "left_semi").withColumnRenamed(
                "street", "token"
            ),
        ]
    )
    components = connected_components(
        build_star_edges(
            materialize_if_expensive(link_keys), "node", ["token", "postcode"]
        )
    )
    households = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return consumers.join(
        lookup_join(components, households, ["component"], "inner"), "node", "left"
    ).selectExpr(
        "node AS cnsm_id",
        "coalesce(smallest, node) AS household_id",
        "coalesce(size, 1) AS household_size",
    )


def find_mistyped_streets(address_docs: DataFrame) -> DataFrame:
    """Find document pairs with the same postcode and house number whose streets have an edit distance of 1 or 2.

    Streets are trimmed and lowercased. Each distinct spelling is compared once, however many documents contain it.
    """
    blocking_keys = ["postcode", "house"]
    street = ascii_lower(trim("address.street")).alias("street")
    normalized = address_docs.select("_id", "consumer_id", "address.postcode", street)
    with_house_number = normalized.withColumn("house", extract_house_number("street"))
    # The house number is constant within a block, so stripping it does not affect edit distances.
    addresses = with_house_number.where(
        "postcode IS NOT NULL AND house <> ''"
    ).selectExpr(
        "_id",
        "consumer_id",
        *blocking_keys,
        "substr(street, length(house) + 1) AS road",
    )
    pairs = find_similar_text_pairs(addresses, blocking_keys, "road")
    for side in ("a", "b"):
        side_addresses = addresses.toDF(
            f"id_{side}", f"consumer_{side}", *blocking_keys, f"text_{side}"
        )
        pairs = join_many_to_many(
            materialize_if_expensive(pairs),
            side_addresses,
            [*blocking_keys, f"text_{side}"],
        )
    return pairs.selectExpr(
        "least(id_a, id_b) AS doc_id_a",
        "greatest(id_a, id_b) AS doc_id_b",
        "distance",
        "coalesce(consumer_a = consumer_b, false) AS same_consumer",
    )


def build_household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registered consumers into households, linking them transitively by shared cards and addresses."""
    registrations = read_table(spark, data_dir, "registration_extract")
    return find_households(registrations, read_table(spark, data_dir, "address_docs"))


def find_near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate addresses, each of which creates an extra dimension row for its consumer."""
    return find_mistyped_streets(read_table(spark, data_dir, "address_docs"))
