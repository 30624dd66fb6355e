"""Purchase deduplication and linking: cross-feed matches, duplicate postings, and amendment and refund chains."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, to_date, unix_date

from martsmith.feeds import WALK_IN_CONSUMER, read_table
from martsmith.functions.casts import iso_date, money
from martsmith.incremental.receipts import get_latest_receipt_lines
from martsmith.operators.graphs import find_roots
from martsmith.operators.ordered import PrecedingLastValue, OrderedGroups, PrecedingSum
from martsmith.operators.reshape import union_with_source_name, union_all
from martsmith.operators.sizes import materialize_if_expensive
from martsmith.operators.skew import lookup_join
from martsmith.storage.scratch import materialize

_PURCHASE_KEY = ["cust_id", "amount", "day"]
_SALE_KEY = ["cust_id", "store_code", "amount"]


def match_receipts(
    lines: DataFrame, transactions: DataFrame, max_days: int = 1
) -> DataFrame:
    """Return each new receipt's candidate count and best match by consumer and amount within ``max_days``."""
    receipts = lines.where("change_type = 'NEW'").select(
        "file_name",
        "line_no",
        "receipt_id",
        "cust_id",
        money("amount").alias("amount"),
        iso_date("receipt_date").alias("day"),
    )
    receipts = materialize_if_expensive(receipts.distinct())
    return lookup_join(
        receipts,
        _find_match_candidates(receipts, transactions, max_days),
        _PURCHASE_KEY,
    ).selectExpr(
        "file_name",
        "line_no",
        "receipt_id",
        "coalesce(candidates, 0) AS candidate_count",
        "best.app_transaction_id",
        "best.shift AS day_offset",
    )


def find_duplicate_transactions(
    transactions: DataFrame, max_seconds: int = 60
) -> DataFrame:
    """Return purchases made within ``max_seconds`` of a previous one with the same consumer, store and amount.

    Consecutive duplicates form a sequence. Each references the first purchase in it, which is the one to keep.
    """
    purchases = transactions.where(
        "cust_id IS NOT NULL AND store_code IS NOT NULL AND create_time IS NOT NULL "
        "AND amount > 0 AND parent_transaction_id IS NULL"
    ).select("app_transaction_id", "cust_id", "store_code", "amount", "create_time")
    is_duplicate = f"create_time <= previous_time + INTERVAL {max_seconds} SECONDS"
    sequences = (
        OrderedGroups.of(
            purchases,
            ["cust_id", "store_code", "amount"],
            ["create_time", "app_transaction_id"],
        )
        .add(previous_time=PrecedingLastValue("create_time"), place=PrecedingSum("1"))
        .add(
            original=PrecedingLastValue(
                f"if({is_duplicate}, NULL, struct(app_transaction_id, place))"
            )
        )
    )
    return (
        sequences.rows()
        .where(is_duplicate)
        .selectExpr(
            "app_transaction_id",
            "cust_id",
            "amount",
            "original.app_transaction_id AS original_id",
            "CAST(place - original.place AS int) AS repeat_no",
        )
    )


def deduplicate_purchases(
    transactions: DataFrame, lines: DataFrame, shared_account: str = WALK_IN_CONSUMER
) -> DataFrame:
    """Union both sales feeds, dropping duplicate postings and receipts that are superseded, void or already posted.

    A receipt matches a point-of-sale transaction with the same consumer, store and amount dated at most one day apart.
    Each transaction matches at most one receipt. On the ``shared_account``, a match may be two different people paying
    the same amount, so the receipt is kept and flagged as a ``possible_duplicate``.
    """
    duplicate_ids = materialize_if_expensive(
        find_duplicate_transactions(transactions).select("app_transaction_id")
    )
    posted = transactions.join(
        duplicate_ids, "app_transaction_id", "left_anti"
    ).withColumn("day", to_date("create_time"))
    receipts = materialize_if_expensive(
        get_latest_receipt_lines(lines)
        .where("NOT is_void")
        .withColumnRenamed("receipt_date", "day")
    )
    receipts = receipts.select("receipt_id", *_SALE_KEY, "day")
    ranked = (
        OrderedGroups.of(receipts, [*_SALE_KEY, "day"], ["receipt_id"])
        .add(place=PrecedingSum("1"))
        .rows()
    )
    flagged = lookup_join(
        ranked, _count_daily_matches(receipts, posted), [*_SALE_KEY, "day"]
    )
    flagged = flagged.selectExpr("*", "coalesce(place < matches, false) AS matched")
    unposted = flagged.where(~col("matched") | (col("cust_id") == shared_account))

    def to_fact_rows(
        sales: DataFrame, id_column: str, duplicate_expr: str
    ) -> DataFrame:
        flag_expr = f"{duplicate_expr} AS possible_duplicate"
        return sales.selectExpr(
            f"string({id_column}) AS txn_ref", "day AS txn_date", *_SALE_KEY, flag_expr
        )

    feeds = {
        "SB": to_fact_rows(posted, "app_transaction_id", "false"),
        "OL": to_fact_rows(unposted, "receipt_id", "matched"),
    }
    return union_with_source_name(feeds, "source_feed")


def resolve_chain_roots(transactions: DataFrame) -> DataFrame:
    """Return each transaction with the root of its parent chain, its depth, and the chain's net amount.

    Only rows whose parent exists are included in the iterative traversal; every other row is its own root.
    """
    nodes = transactions.selectExpr(
        "app_transaction_id AS node", "parent_transaction_id AS parent", "amount"
    )
    edges = lookup_join(
        nodes.where("parent IS NOT NULL"),
        nodes.selectExpr("node AS parent"),
        ["parent"],
        "left_semi",
    )
    edges = materialize(edges)
    node_roots = materialize_if_expensive(
        find_roots(edges.select("node", "parent")).join(
            edges.select("node", "amount"), "node"
        )
    )

    descendant_totals = (
        node_roots.where("root IS NOT NULL")
        .groupBy("root")
        .agg(F.sum("amount").alias("amendments"))
    )
    roots = nodes.join(edges.select("node"), "node", "left_anti").withColumnRenamed(
        "node", "root"
    )
    chains = roots.join(
        descendant_totals.selectExpr("*", "true AS has_descendants"), "root", "left"
    ).selectExpr(
        "root",
        "if(parent IS NULL, 'complete', 'orphan') AS status",
        "CAST(coalesce(amount, 0) + coalesce(amendments, 0) AS decimal(22,2)) AS net_amount",
        "has_descendants",
    )
    chains = materialize_if_expensive(chains)
    resolved = union_all(
        [
            chains.selectExpr("*", "root AS node", "0L AS depth"),
            lookup_join(node_roots, chains.where("has_descendants"), ["root"]),
        ]
    )
    return resolved.selectExpr(
        "node AS app_transaction_id",
        "coalesce(status, 'cycle') AS status",
        "root AS root_id",
        "CAST(depth AS int) AS depth",
        "net_amount",
    )


def receipt_transaction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match receipts to point-of-sale transactions to find purchases the combined fact table would double-count."""
    lines = read_table(spark, data_dir, "receipt_deltas")
    return match_receipts(lines, read_table(spark, data_dir, "transaction_sync"))


def find_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point-of-sale purchases that were reposted under a new id within a minute."""
    return find_duplicate_transactions(read_table(spark, data_dir, "transaction_sync"))


def build_distinct_purchase_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated purchases and refunds from both feeds so that revenue is not double-counted."""
    transactions = read_table(spark, data_dir, "transaction_sync")
    return deduplicate_purchases(
        transactions, read_table(spark, data_dir, "receipt_deltas")
    )


def find_transaction_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace refunds and amendments to the original purchase, classifying chains as complete, orphaned or cyclic."""
    return resolve_chain_roots(read_table(spark, data_dir, "transaction_sync"))


def _find_match_candidates(
    receipts: DataFrame, transactions: DataFrame, max_days: int
) -> DataFrame:
    """Return the candidate count and ``best`` match for each purchase key with transactions within ``max_days``.

    Both sides are reduced to one row per consumer, amount and day before the join, which keeps it cheap for hot keys
    such as a shared account with a common price.
    """
    search_keys = (
        receipts.select(*_PURCHASE_KEY)
        .dropna()
        .distinct()
        .selectExpr("*", f"explode(sequence(-{max_days}, {max_days})) AS shift")
    )
    daily_counts = transactions.groupBy(
        "cust_id", "amount", expr("CAST(create_time AS date) AS txn_date")
    ).agg(
        F.count("*").alias("transactions"),
        F.min("app_transaction_id").alias("app_transaction_id"),
    )
    joined = daily_counts.join(
        search_keys.withColumn("txn_date", expr("date_add(day, shift)")),
        ["cust_id", "amount", "txn_date"],
    )
    return joined.groupBy(*_PURCHASE_KEY).agg(
        F.sum("transactions").alias("candidates"),
        expr("min(struct(abs(shift), app_transaction_id, shift)) AS best"),
    )


def _count_daily_matches(receipts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count one-to-one matches between receipts and transactions per sale key and day.

    Receipts match same-day transactions first, then unmatched ones from the previous day, then from the next day.
    Sales with the same key are interchangeable, so matching uses daily counts, which limits each window partition
    to one row per day.
    """
    inputs = [
        receipts.selectExpr(*_SALE_KEY, "day", "1 AS asked"),
        transactions.selectExpr(*_SALE_KEY, "day", "1 AS offered"),
    ]
    counts = (
        union_all(inputs).dropna(subset=[*_SALE_KEY, "day"]).groupBy(*_SALE_KEY, "day")
    )
    counts = counts.agg(
        F.count("asked").alias("asked"), F.count("offered").alias("offered")
    )
    day_window = Window.partitionBy(*_SALE_KEY).orderBy(unix_date("day"))

    def get_count_at_offset(offset: int, count: Column) -> Column:
        return coalesce(
            F.sum(count).over(day_window.rangeBetween(offset, offset)), lit(0)
        )

    counts = counts.withColumn("matches", least("asked", "offered")).withColumn(
        "spare", expr("offered - matches")
    )
    for offset in (-1, 1):
        counts = counts.withColumn(
            "taken",
            least(expr("asked - matches"), get_count_at_offset(offset, col("spare"))),
        )
        remaining = col("spare") - get_count_at_offset(-offset, col("taken"))
        counts = counts.withColumns(
            {"matches": expr("matches + taken"), "spare": remaining}
        )
    return counts.where("matches > 0").select(*_SALE_KEY, "day", "matches")
