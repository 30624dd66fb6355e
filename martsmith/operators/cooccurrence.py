"""Exact co-occurrence counts for item pairs sharing at least two groups, without fully self-joining the largest groups.

Each item's largest group is excluded from the self-join. Two items that share two groups still co-occur in the
smaller one, so no pair is lost, while a group containing most items generates no pairs of its own. One lookup per
pair then adds the excluded group back to the count. The remaining rows are self-joined in tiles of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from martsmith.operators.sizes import materialize_if_expensive, get_task_count
from martsmith.operators.skew import lookup_join

_TILE_WIDTH = 512


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, shared, groups_a, groups_b)``, a < b, from distinct non-null ``(group, item)`` rows."""
    memberships = memberships.toDF("grp", "item")
    with_sizes = _with_group_size(memberships)
    item_stats = with_sizes.groupBy("item").agg(
        count("*").alias("groups"), F.max(struct("width", "grp")).alias("widest")
    )
    item_stats = materialize_if_expensive(item_stats.where("groups > 1"))
    pruned = (
        lookup_join(memberships, item_stats, ["item"], "inner")
        .where("grp <> widest.grp")
        .select("grp", "item")
    )

    pairs = materialize_if_expensive(
        _count_cooccurrences(materialize_if_expensive(pruned))
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_stats.toDF(f"item_{side}", f"groups_{side}", f"widest_{side}"),
            [f"item_{side}"],
            "inner",
        )

    # Check only the smaller excluded group: the larger cannot contain the other item unless they are the same group.
    probes = pairs.withColumns(
        {
            "grp": expr("least(widest_a, widest_b).grp"),
            "item": expr("CASE WHEN widest_a < widest_b THEN item_b ELSE item_a END"),
        }
    )
    joined = lookup_join(
        probes, memberships.withColumn("restored", lit(1)), ["grp", "item"]
    )
    pair_counts = joined.selectExpr(
        "item_a",
        "item_b",
        "met + coalesce(restored, 0) AS shared",
        "groups_a",
        "groups_b",
    )
    return pair_counts.where("shared > 1")


def _with_group_size(memberships: DataFrame) -> DataFrame:
    return lookup_join(
        memberships,
        memberships.groupBy("grp").agg(count("*").alias("width")),
        ["grp"],
        "inner",
    )


def _count_cooccurrences(memberships: DataFrame) -> DataFrame:
    num_buckets_sql = f"CAST(ceil(width / {_TILE_WIDTH}) AS int)"
    replicated = _with_group_size(memberships).selectExpr(
        "grp",
        "item",
        f"pmod(hash(item), {num_buckets_sql}) AS strip",
        f"explode(sequence(0, {num_buckets_sql} - 1)) AS other_strip",
    )
    left = replicated.selectExpr(
        "grp", "strip AS strip_a", "other_strip AS strip_b", "item AS item_a"
    )
    right = replicated.selectExpr(
        "grp", "other_strip AS strip_a", "strip AS strip_b", "item AS item_b"
    )
    join_keys = ["grp", "strip_a", "strip_b"]
    left, right = (
        df.repartition(get_task_count(memberships), *join_keys) for df in (left, right)
    )
    cooccurrences = left.join(right.hint("merge"), join_keys).where("item_a < item_b")
    return cooccurrences.groupBy("item_a", "item_b").agg(count("*").alias("met"))
