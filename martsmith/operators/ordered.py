"""Running aggregates over ordered groups of any size.

A window function processes an entire group in one task, so only non-skewed groups use a plain window. Skewed groups
are range-partitioned into consecutive slices; the window runs within each slice, and one partial aggregate per
slice carries the result forward to later slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from martsmith.operators.reshape import union_all
from martsmith.operators.sizes import get_task_count
from martsmith.operators.skew import detect_skewed_keys, is_skewed_key
from martsmith.storage.scratch import materialize

PARTITION_ID_COLUMN = "_slice"


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition ID. Bounds are sampled, so materialize the result before reuse."""
    return df.repartitionByRange(get_task_count(df), *order).withColumn(
        PARTITION_ID_COLUMN, spark_partition_id()
    )


@dataclass(frozen=True)
class PrecedingLastValue:
    """The last non-null ``value`` among the preceding rows of the group."""

    value: str

    def over(self, values: Column, window: WindowSpec) -> Column:
        return last(values, ignorenulls=True).over(window)

    def of_slice(self, order: Sequence[str]) -> Column:
        return max_by(
            expr(self.value), when(expr(self.value).isNotNull(), struct(*order))
        )

    def combine(self, *partials_latest_first: Column) -> Column:
        return coalesce(*partials_latest_first)


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of the integer ``value`` over the preceding rows of the group, or 0 for the first row."""

    value: str

    def over(self, values: Column, window: WindowSpec) -> Column:
        return F.sum(values).over(window)

    def of_slice(self, order: Sequence[str]) -> Column:
        return F.sum(expr(self.value))

    def combine(self, *partials_latest_first: Column) -> Column:
        return sum(
            coalesce(partial_sum, lit(0)) for partial_sum in partials_latest_first
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``by`` and sorted by ``order``, ascending with nulls first. The order must have no ties."""

    by: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None
    slices_are_placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Group the rows, range-partitioning skewed groups. An empty ``by`` treats all rows as one skewed group."""
        if not by:
            return cls(by, order, None, materialize(range_partition(df, order)))
        skewed_keys = detect_skewed_keys(df, by)
        if not skewed_keys:
            return cls(by, order, df, None)
        is_skewed = is_skewed_key(skewed_keys, by)
        return cls(
            by,
            order,
            df.where(~is_skewed),
            materialize(range_partition(df.where(is_skewed), [*by, *order])),
        )

    def add(self, **aggregates: PrecedingLastValue | PrecedingSum) -> "OrderedGroups":
        """Add running aggregate columns. They can reference columns from earlier calls, but not each other."""
        whole = None if self.whole is None else self._add_to_whole(aggregates)
        sliced = None if self.sliced is None else self._add_to_slices(aggregates)
        return replace(self, whole=whole, sliced=sliced, slices_are_placed=True)

    def rows(self) -> DataFrame:
        return union_all(
            df.drop(PARTITION_ID_COLUMN)
            for df in (self.whole, self.sliced)
            if df is not None
        )

    def _add_to_whole(
        self, aggregates: Mapping[str, PrecedingLastValue | PrecedingSum]
    ) -> DataFrame:
        window = _build_preceding_window(self.by, self.order)
        return self.whole.withColumns(
            {
                name: agg.combine(agg.over(expr(agg.value), window))
                for name, agg in aggregates.items()
            }
        )

    def _add_to_slices(
        self, aggregates: Mapping[str, PrecedingLastValue | PrecedingSum]
    ) -> DataFrame:
        partition_cols = [PARTITION_ID_COLUMN, *self.by]
        summaries = self.sliced.groupBy(*partition_cols).agg(
            *(agg.of_slice(self.order).alias(name) for name, agg in aggregates.items())
        )
        slice_window = _build_preceding_window(self.by, [PARTITION_ID_COLUMN])
        prefix_aggregates = struct(
            *(
                agg.over(col(name), slice_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        summaries = summaries.select(
            struct(*partition_cols).alias("_part"), prefix_aggregates.alias("_carried")
        )

        # Repartition by ID to give each slice its own task, which hash partitioning would not guarantee.
        df = (
            self.sliced
            if self.slices_are_placed
            else self.sliced.repartitionById(
                get_task_count(self.sliced), PARTITION_ID_COLUMN
            )
        )
        # There is at most one summary row per slice plus one per skewed key, so the broadcast size is bounded.
        df = df.withColumn("_part", struct(*partition_cols)).join(
            broadcast(summaries), "_part"
        )
        row_window = _build_preceding_window(partition_cols, self.order)
        result_cols = {
            name: agg.combine(
                agg.over(expr(agg.value), row_window), col("_carried")[name]
            )
            for name, agg in aggregates.items()
        }
        return df.withColumns(result_cols).drop("_part", "_carried")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    *,
    on: str,
    time: str,
    event_id: str,
    version_id: str,
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time, filling with nulls if there is none.

    Both DataFrames must have the join key ``on`` and the time column ``time``. Ties on time go to the greatest
    ``version_id``, and null keys and times never match. Events and versions are unioned and sorted instead of joined
    pairwise, so the work is linear in the number of rows per key.
    """
    payload_cols = [
        version_id,
        *(name for name in versions.columns if name not in (on, time, version_id)),
    ]
    valid_versions = versions.where(f"{on} IS NOT NULL AND {time} IS NOT NULL")
    timeline = union_all(
        [
            events.selectExpr("*", "true AS _is_event"),
            valid_versions.selectExpr(
                on,
                time,
                "false AS _is_event",
                f"struct({', '.join(payload_cols)}) AS _version",
            ),
        ]
    )
    ordered = OrderedGroups.of(
        timeline, [on], [time, "_is_event", "_version", event_id]
    )
    matched = ordered.add(_in_force=PrecedingLastValue("_version")).rows()
    return matched.where("_is_event").select(
        *events.columns, *(f"_in_force.{name}" for name in payload_cols)
    )


def _build_preceding_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
