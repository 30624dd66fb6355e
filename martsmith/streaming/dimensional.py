"""Streaming loads of the registration dimension and the transaction fact table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when
from pyspark.sql.streaming import StreamingQuery

from martsmith.feeds import WALK_IN_CONSUMER
from martsmith.incremental.dimension import (
    BUYER_ERASURE_RULE,
    MEMBER_ERASURE_RULE,
    build_fact_rows,
    assign_surrogate_keys,
)
from martsmith.mart import members
from martsmith.operators.keys import get_min_key_per_member
from martsmith.storage import files
from martsmith.storage.tables import StoredTable
from martsmith.streaming.job import Sink, StreamJob
from martsmith.streaming.state import StatefulJob


@dataclass(frozen=True)
class RegistrationDimension(StatefulJob):
    """Join the registration and address streams, regardless of arrival order or delay.

    The state holds the distinct rows of both sides, so the stream-stream join emits each member exactly once and
    existing surrogate keys never change.

    The join is salted to avoid skew: a consumer's registrations are hashed into ``pieces`` salt buckets, and its
    addresses are replicated to each bucket. The ``shared_accounts`` use ``shared_pieces`` buckets instead. These
    settings can only be changed through ``rebuild_state``.
    """

    reads = ("registration_updates", "address_docs")
    consumer_columns = ("regis_cnsm_id", "consumer_id")
    erasure = {"regis_dim": MEMBER_ERASURE_RULE}

    pieces: int = 4
    shared_accounts: Sequence[str] = (WALK_IN_CONSUMER,)
    shared_pieces: int = 256

    def prepare(self, registrations: DataFrame, addresses: DataFrame) -> DataFrame:
        join_inputs = members.cast_registration_columns(
            registrations
        ), members.select_member_addresses(addresses)
        registrations, addresses = (
            df.where("cnsm_id IS NOT NULL").dropDuplicates() for df in join_inputs
        )
        num_salts = when(
            col("cnsm_id").isin(list(self.shared_accounts)), self.shared_pieces
        ).otherwise(self.pieces)
        salted_df = registrations.withColumn(
            "piece", pmod(F.hash(*members.REGISTRATION_COLUMNS), num_salts)
        )
        replicated_df = addresses.withColumn(
            "piece", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, ["cnsm_id", "piece"]).select(
            *members.MEMBER_COLUMNS
        )

    def _started(
        self,
        streams: Sequence[DataFrame],
        sink: Sink,
        checkpoint: str,
        every: str | None,
    ) -> StreamingQuery:
        """Start the query only if the salting matches the checkpoint, since new rows would otherwise miss matches."""
        salt_config = {
            "pieces": self.pieces,
            "shared": dict.fromkeys(self.shared_accounts, self.shared_pieces),
        }
        layout_log = files.RecordLog(self.spark, f"{checkpoint}/layout")
        if not layout_log.last_number():
            layout_log.write(1, salt_config)
        if layout_log.read(1) != salt_config:
            raise ValueError(
                f"The state in {self.folder} is divided as {layout_log.read(1)}, not as {salt_config}"
            )
        return super()._started(streams, sink, checkpoint, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dimension = self.table("regis_dim")
        if not dimension.holds_batch(batch_id):
            keyed_df, high_water_marks = assign_surrogate_keys(
                batch_df, dimension, "regis_key"
            )
            dimension.append(keyed_df, batch_id, marks=high_water_marks)

    def result(self) -> DataFrame:
        return self.table("regis_dim").read()


@dataclass(frozen=True)
class TransactionFact(StreamJob):
    """Append transactions to the fact table with their consumer's lowest surrogate key in ``dimension``.

    The lookup of one key per consumer is rebuilt once per dimension version rather than for every micro-batch.
    """

    reads = ("transaction_sync",)
    erasure = {"member_keys": MEMBER_ERASURE_RULE, "txn_fact": BUYER_ERASURE_RULE}

    dimension: StoredTable

    def prepare(self, transactions: DataFrame) -> DataFrame:
        return transactions.select(
            "app_transaction_id", "cust_id", "create_time", "amount"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        member_keys = self.table("member_keys")
        version = self.dimension.version()
        if not member_keys.holds_batch(version):
            member_keys.replace(
                get_min_key_per_member(self.dimension.read(), "cnsm_id", "regis_key"),
                version,
            )
        self.table("txn_fact").append(
            build_fact_rows(batch_df, member_keys.read()), batch_id
        )

    def result(self) -> DataFrame:
        return self.table("txn_fact").read()
