"""Unsupervised record linkage of consumer ids that belong to the same person.

Ids that differ only by case or whitespace are always linked. Other ids are compared on *match keys*: a personal
attribute (the registration number, a child's birth date) paired with a second attribute such as the loyalty card or
address. Card and address alone are not enough, because relatives share them. Attributes are normalized before
comparison, so alternative date formats and mistyped streets still match.

Match weights are estimated from the data, in the spirit of Fellegi and Sunter (1969). The frequencies of a key's two
values give the number of ids expected to share it by chance. Keys are stratified by attribute pair and by the order
of magnitude of that expectation, and a stratum is accepted if its observed pairs far exceed the expected count. This
filters out matches on common values. Pair counts are computed from group sizes, without materializing the pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, nullif

from martsmith.feeds import (
    PLACEHOLDER_CARD,
    PLACEHOLDER_POSTCODE,
    WALK_IN_CONSUMER,
    read_table,
)
from martsmith.functions.casts import iso_date, lenient_int, parse_lenient_date
from martsmith.functions.measures import weighted_mode
from martsmith.functions.text import extract_house_number, normalize_for_matching
from martsmith.mart.addresses import get_latest_addresses
from martsmith.operators.graphs import connected_components, build_star_edges
from martsmith.operators.keys import with_stable_key
from martsmith.operators.similarity import find_similar_text_pairs
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize, new_scratch_path
from martsmith.storage.tables import StoredTable

_MATCH_ATTRIBUTES = ["number", "child", "card", "home", "card_and_home"]
_MATCH_KEY_PAIRS = [("number", "child")] + [
    (personal, shared)
    for personal in _MATCH_ATTRIBUTES[:2]
    for shared in _MATCH_ATTRIBUTES[2:]
]
_MATCH_KEY_COLUMNS = ["own_fact", "own_value", "other_fact", "other_value"]
_STRATUM_COLUMNS = ["own_fact", "other_fact", "magnitude"]


def get_canonical_addresses(address_docs: DataFrame) -> DataFrame:
    """Return each consumer's latest address as a string, standardizing street typos per postcode and house number."""
    postcode = nullif(
        normalize_for_matching("postcode"), lit(PLACEHOLDER_POSTCODE.lower())
    )
    addresses = get_latest_addresses(address_docs, "street", "postcode").withColumns(
        {"postcode": postcode, "street": normalize_for_matching("street")}
    )
    addresses = materialize(
        addresses.dropna().withColumn("house", extract_house_number("street"))
    )
    blocking_keys = ["postcode", "house"]
    similar_pairs = find_similar_text_pairs(
        addresses.where("house <> ''"), blocking_keys, "street"
    )
    canonical_streets = similar_pairs.groupBy(
        *blocking_keys, col("text_b").alias("street")
    ).agg(F.min("text_a").alias("respelled"))
    return lookup_join(
        addresses, canonical_streets, [*blocking_keys, "street"]
    ).selectExpr(
        "cust_id AS regis_cnsm_id",
        "concat(postcode, '/', coalesce(respelled, street)) AS home",
    )


def extract_match_attributes(
    registrations: DataFrame, address_docs: DataFrame
) -> DataFrame:
    """Extract normalized match attributes, keyed by ``person``: the lowercased consumer id without whitespace."""
    attributes = lookup_join(
        registrations, get_canonical_addresses(address_docs), ["regis_cnsm_id"]
    ).select(
        normalize_for_matching("regis_cnsm_id").alias("person"),
        lenient_int("regis_id").cast("string").alias("number"),
        parse_lenient_date("child_dob").cast("string").alias("child"),
        nullif(
            normalize_for_matching("regis_lty_id"), lit(PLACEHOLDER_CARD.lower())
        ).alias("card"),
        "home",
    )
    # The walk-in account is shared by unrelated consumers, so its rows do not identify a person.
    identifiable = attributes.where(f"person <> '{WALK_IN_CONSUMER.lower()}'")
    return identifiable.selectExpr(
        "*", "concat(card, '/', home) AS card_and_home"
    ).distinct()


def build_match_keys(attributes: DataFrame) -> DataFrame:
    """Build each person's match keys, with the number of other persons expected to share each key by chance.

    A key is kept only if each of its two values occurs for more than one person.
    """
    person_count = attributes.select("person").distinct().count()
    attribute_values = (
        attributes.unpivot("person", _MATCH_ATTRIBUTES, "fact", "value")
        .dropna()
        .distinct()
    )
    shared_value_counts = materialize_if_expensive(
        attribute_values.groupBy("fact", "value").count().where("count > 1")
    )
    stack_args = ", ".join(
        f"'{personal}', {personal}, '{other}', {other}"
        for personal, other in _MATCH_KEY_PAIRS
    )
    match_keys = attributes.selectExpr(
        "person",
        f"stack({len(_MATCH_KEY_PAIRS)}, {stack_args}) AS ({', '.join(_MATCH_KEY_COLUMNS)})",
    ).dropna()
    for side in ("own", "other"):
        side_counts = shared_value_counts.toDF(
            f"{side}_fact", f"{side}_value", f"{side}_holders"
        )
        match_keys = lookup_join(
            match_keys, side_counts, [f"{side}_fact", f"{side}_value"], "inner"
        )
    expected_matches = (
        f"(other_holders - 1) * ((own_holders - 1) / {max(person_count - 1, 1)}d)"
    )
    return match_keys.selectExpr(
        "person",
        *_MATCH_KEY_COLUMNS,
        f"{expected_matches} AS chance",
        f"floor(log10({expected_matches})) AS magnitude",
    ).distinct()


def estimate_match_weights(match_keys: DataFrame) -> DataFrame:
    """Estimate each stratum's precision from its observed matching pairs and the number expected by chance."""
    key_stats = match_keys.groupBy(*_MATCH_KEY_COLUMNS, "magnitude").agg(
        count("*").alias("holders"), F.sum("chance").alias("chance")
    )
    strata = key_stats.groupBy(*_STRATUM_COLUMNS).agg(
        expr("sum(holders * ((holders - 1) / 2d)) AS pairs"),
        expr("sum(chance) / 2 AS chance_pairs"),
    )
    return strata.selectExpr(
        "*", "if(pairs > chance_pairs, 1 - chance_pairs / pairs, 0) AS precision"
    )


def link_ids(
    registrations: DataFrame,
    match_keys: DataFrame,
    model: DataFrame,
    min_precision: float,
) -> DataFrame:
    """Map each id to its person's surviving id, preferring a well-formed one, and record how it was linked."""
    # Safe to broadcast: one row per attribute pair and order of magnitude, a few hundred at most at any data volume.
    accepted_strata = broadcast(
        model.where(col("precision") >= min_precision).select(*_STRATUM_COLUMNS)
    )
    accepted_keys = match_keys.join(accepted_strata, _STRATUM_COLUMNS, "left_semi")
    components = connected_components(
        build_star_edges(accepted_keys, "person", _MATCH_KEY_COLUMNS)
    ).toDF("person", "component")
    ids = registrations.selectExpr("regis_cnsm_id AS cnsm_id").dropna().distinct()
    ids = ids.withColumn("person", coalesce(normalize_for_matching("cnsm_id"), lit("")))
    ids = lookup_join(ids, components, ["person"]).withColumn(
        "component", coalesce("component", "person")
    )
    ids = materialize_if_expensive(ids)
    members = ids.groupBy("component").agg(
        expr("min(struct(cnsm_id <> upper(person), cnsm_id, person)) AS survivor"),
        count("*").alias("id_count"),
    )
    return lookup_join(ids, members, ["component"], "inner").selectExpr(
        "cnsm_id",
        "survivor.cnsm_id AS member_id",
        "id_count",
        """CASE WHEN cnsm_id = survivor.cnsm_id THEN 'survivor'
                WHEN person = survivor.person THEN 'spelling'
                ELSE 'clues' END AS linked_by""",
    )


def merge_members(registrations: DataFrame, links: DataFrame) -> DataFrame:
    """Build one dimension row per person: a stable key, earliest registration date and most frequent card and city."""
    linked_registrations = lookup_join(
        registrations,
        links.selectExpr("cnsm_id AS regis_cnsm_id", "member_id"),
        ["regis_cnsm_id"],
        "inner",
    )
    attribute_values = linked_registrations.select(
        "member_id", iso_date("regis_date").alias("day"), "regis_lty_id", "regis_city"
    ).unpivot(
        ["member_id", "day"], ["regis_lty_id", "regis_city"], "attribute", "value"
    )
    value_counts = attribute_values.groupBy("member_id", "attribute", "value").agg(
        count("*").alias("uses"), F.min("day").alias("day")
    )
    members = value_counts.groupBy("member_id").agg(
        F.min("day").alias("registered_on"),
        weighted_mode("if(attribute = 'regis_lty_id', value, NULL)", "uses").alias(
            "lty_id"
        ),
        weighted_mode("if(attribute = 'regis_city', value, NULL)", "uses").alias(
            "regis_city"
        ),
    )
    return with_stable_key(members, "member_key", ["member_id"])


def link_duplicate_consumers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_precision: float = 0.9,
) -> DataFrame:
    """Merge the ids of each person into one dimension member, and return every id with its member.

    The estimated match weights, the links and the merged dimension are stored in ``work_dir``.
    """
    work_dir = work_dir or new_scratch_path(spark, "linkage")
    model, links, dimension = (
        StoredTable(spark, f"{work_dir}/{name}")
        for name in ("clue_weights", "person_links", "person_dim")
    )
    registrations = read_table(spark, data_dir, "registration_extract")
    attributes = materialize(
        extract_match_attributes(
            registrations, read_table(spark, data_dir, "address_docs")
        )
    )
    match_keys = materialize(build_match_keys(attributes))
    model.replace(estimate_match_weights(match_keys))
    links.replace(link_ids(registrations, match_keys, model.read(), min_precision))
    dimension.replace(merge_members(registrations, links.read()))
    return lookup_join(links.read(), dimension.read(), ["member_id"], "inner").select(
        "cnsm_id",
        "member_key",
        "member_id",
        "id_count",
        "linked_by",
        "registered_on",
        "lty_id",
        "regis_city",
    )
