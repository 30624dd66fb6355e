"""Read all load dates of a staged feed as one table, handling schema evolution."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import StructType

from martsmith.operators import schemas
from martsmith.operators.reshape import LOAD_DATE_COLUMN, union_all
from martsmith.storage.snapshots import MissingSnapshotError, SnapshotGroup, StagingArea


@dataclass(frozen=True)
class FeedHistory:
    """A read-only view of a feed's snapshots. All load dates with the same schema share a single scan."""

    groups: list[SnapshotGroup]

    @classmethod
    def of(
        cls, staging: StagingArea, feed: str, until: date = date.max
    ) -> "FeedHistory":
        groups = staging.by_schema(
            feed, [day for day in staging.load_dates(feed) if day <= until]
        )
        if not groups:
            raise MissingSnapshotError(
                f"Feed {feed} has no finished snapshot under {staging.root}"
            )
        return cls(groups)

    def schema(self) -> StructType:
        """Return the merged schema, load date last. Names match ignoring ASCII case, and types are widened losslessly."""
        return schemas.merge_schemas(self._stored_schemas()).add(
            self.groups[0].rows.schema[LOAD_DATE_COLUMN]
        )

    def conflicts(self) -> list[str]:
        """Return the columns that fall back to string because no other type can represent all their values."""
        return schemas.conflicts(self._stored_schemas())

    def rows(self) -> DataFrame:
        """Union all snapshots, preserving column pruning and filter pushdown on the load date and unchanged columns."""
        schema = self.schema()
        return union_all(
            schemas.conform_to_schema(group.rows, schema) for group in self.groups
        )

    def report(self) -> DataFrame:
        """Return each column's ``stored_name`` and ``stored_type`` per load date, with nulls where it is absent."""
        merged_fields = self.schema().fields[:-1]
        conflict_paths = self.conflicts()

        def describe_group(group: SnapshotGroup) -> DataFrame:
            stored_columns = {
                schemas.normalize_column_name(name): (name, data_type)
                for name, data_type in group.rows.dtypes
            }
            entries = (
                struct(
                    lit(field.name).alias("column_name"),
                    *(
                        lit(value).cast("string").alias(name)
                        for name, value in zip(
                            ["stored_name", "stored_type"],
                            stored_columns.get(field.name, (None, None)),
                        )
                    ),
                    lit(field.dataType.simpleString()).alias("common_type"),
                    lit(
                        any(
                            f"{path}.".startswith(f"{field.name}.")
                            for path in conflict_paths
                        )
                    ).alias("conflict"),
                )
                for field in merged_fields
            )
            dates_df = group.rows.sparkSession.range(1, numPartitions=1).select(
                explode(lit(group.days)).alias("day")
            )
            return dates_df.select(
                col("day").alias("load_date"), inline(array(*entries))
            )

        return union_all(map(describe_group, self.groups))

    def _stored_schemas(self) -> list[StructType]:
        return [group.rows.drop(LOAD_DATE_COLUMN).schema for group in self.groups]
