"""Normalize a JSON document collection into a parent table and one child table per array, and reconstruct it.

Each table is a feed in the staging area, so mart SQL can query it like any other. The parent table is named after the
collection, and the child table for an array ``tags`` is ``<name>__tags``. Rows are keyed by ``document`` and JSON
``pointer``. Child rows also have ``parent_pointer`` and ``position``. Every scalar member gets a column, and
``member_types`` maps each member in the row to its JSON type, distinguishing missing members from null, ``{}`` and ``[]``.
"""

import json
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from martsmith.concurrency import run_concurrently
from martsmith.functions.text import literal
from martsmith.operators import json_nodes
from martsmith.operators.discovery import make_unique_column_name
from martsmith.operators.json_nodes import ARRAY_INDEX_WILDCARD
from martsmith.operators.reshape import LOAD_DATE_COLUMN
from martsmith.sources.documents import with_parsed_object
from martsmith.storage.scratch import materialize, own_scratch
from martsmith.storage.snapshots import MissingSnapshotError, StagingArea

_RESERVED_COLUMNS = (
    "document",
    "pointer",
    "parent_pointer",
    "position",
    "member_types",
    LOAD_DATE_COLUMN,
)
_LAYOUT_SCHEMA = "array<struct<table: string, feed: string, pointer: string, column: string, sql_type: string>>"
# Infer a non-string type only if every value round-trips exactly.
_TYPE_INFERENCE_SQL = """
    CASE WHEN count(text) = 0 THEN NULL
         WHEN count_if(json_type = 'boolean') = count(text) THEN 'boolean'
         WHEN count_if(json_type = 'number' AND string(try_cast(text AS bigint)) = text) = count(text) THEN 'bigint'
         ELSE 'string' END"""


class Member(NamedTuple):
    """A JSON member at ``pointer`` in the rows of ``table``. ``column`` is set if any of its values is a scalar."""

    table: str
    feed: str
    pointer: str
    column: str | None
    sql_type: str | None


@dataclass(frozen=True)
class ChildTables:
    """The parent and child tables of the collection ``feed``, with layout metadata staged as ``<feed>__layout``.

    All feeds prefixed with ``<feed>__`` are treated as part of the collection.
    """

    staging: StagingArea
    feed: str

    def write_lines(
        self,
        lines_df: DataFrame,
        key_column: str,
        json_column: str,
        load_date: date,
        quarantine: StagingArea,
    ) -> None:
        """Stage lines that contain exactly one JSON object and write the rest to ``quarantine`` unchanged."""
        parsed_df = with_parsed_object(lines_df, json_column, "_parsed")
        quarantine.write(
            self.feed,
            parsed_df.where("_parsed IS NULL").drop("_parsed"),
            load_date,
            allow_empty=True,
        )
        self.write(
            parsed_df.where("_parsed IS NOT NULL"), key_column, json_column, load_date
        )

    @own_scratch()
    def write(
        self,
        documents_df: DataFrame,
        key_column: str,
        json_column: str,
        load_date: date,
        max_members: int = 5000,
    ) -> None:
        """Stage well-formed JSON objects with unique keys, parsing each once and inferring the layout from all of them.

        A collection with over ``max_members`` distinct members is rejected, as it probably uses IDs as member names.
        """
        rows_df = materialize(json_nodes.rows(documents_df, key_column, json_column))
        members = self._discovered(rows_df, max_members)

        def write_table(table: str, table_members: list[Member]) -> None:
            key_exprs = [
                "document",
                "row AS pointer",
                *(["parent AS parent_pointer", "position"] if table else []),
            ]
            value_exprs = (
                f"CAST(try_element_at(members, {literal(pointer)}).text AS {sql_type}) AS `{column}`"
                for _, _, pointer, column, sql_type in table_members
                if column
            )
            types_expr = "transform_values(members, (pointer, node) -> node.json_type) AS member_types"
            table_df = rows_df.where(col("table") == table).selectExpr(
                *key_exprs, *value_exprs, types_expr
            )
            self.staging.write(
                table_members[0].feed, table_df, load_date, allow_empty=True
            )

        members_array = from_json(
            lit(json.dumps([member._asdict() for member in members])), _LAYOUT_SCHEMA
        )
        layout_df = self.staging.spark.range(1, numPartitions=1).select(
            inline(members_array)
        )
        # Truncate the layout first so that readers cannot reconstruct documents from a mix of loads.
        # Also truncate child tables whose arrays no longer occur, so that no target reads stale rows.
        stale_feeds = set(self.staging.feeds(f"{self.feed}__")) - {
            member.feed for member in members
        }
        for name in sorted(stale_feeds, key=lambda name: name != self._layout_feed):
            self.staging.write(
                name, self.staging.read(name).limit(0), load_date, allow_empty=True
            )
        run_concurrently(
            self.staging.spark,
            (
                partial(write_table, *table)
                for table in _group_by_table(members).items()
            ),
        )
        self.staging.write(self._layout_feed, layout_df, load_date)

    def layout(self) -> dict[str, list[Member]]:
        """Return members grouped by table path. The parent's path is empty; child paths use ``~*`` for array indexes."""
        members = [
            Member(*row)
            for row in self.staging.read(self._layout_feed)
            .drop(LOAD_DATE_COLUMN)
            .collect()
        ]
        if not members:
            raise MissingSnapshotError(f"The last load of {self.feed} did not finish")
        return _group_by_table(members)

    def documents(self) -> DataFrame:
        """Reconstruct ``(document, json)`` from the stored tables. Only whitespace, escaping and key order may differ."""
        return self._rebuilt(self.layout(), "").select("document", "json")

    @property
    def _layout_feed(self) -> str:
        return f"{self.feed}__layout"

    def _discovered(self, rows_df: DataFrame, max_members: int) -> list[Member]:
        nodes_df = rows_df.selectExpr(
            "table", "explode(members) AS (pointer, node)"
        ).select("table", "pointer", "node.*")
        member_stats = (
            nodes_df.groupBy("table", "pointer")
            .agg(expr(_TYPE_INFERENCE_SQL), count("*"))
            .take(max_members + 1)
        )
        if len(member_stats) > max_members:
            raise ValueError(f"{self.feed} has over {max_members} different members")
        table_names = {"layout"}
        feeds = {"": self.feed}
        members = []
        column_names = defaultdict(lambda: set(_RESERVED_COLUMNS))
        for table, pointer, sql_type, _ in sorted(
            member_stats, key=lambda row: (-row[3], row[0], row[1])
        ):
            if table not in feeds:
                feeds[table] = (
                    f"{self.feed}__{make_unique_column_name([table[:100]], table_names)}"
                )
            column = sql_type and make_unique_column_name(
                [pointer or "value"], column_names[table]
            )
            members.append(Member(table, feeds[table], pointer, column, sql_type))
        return members or [Member("", self.feed, "", None, None)]

    def _rebuilt(self, layout: dict[str, list[Member]], table: str) -> DataFrame:
        """Return a table's keys and each row as ``json``. Each array is collected in one task, as its document was."""
        df = self.staging.read(layout[table][0].feed)
        array_columns = {}
        for member in layout[table]:
            if (
                child_table := f"{table}{member.pointer}{ARRAY_INDEX_WILDCARD}"
            ) in layout:
                array_columns[member.pointer] = name = f"_array_{len(array_columns)}"
                sorted_elements = sort_array(collect_list(struct("position", "json")))[
                    "json"
                ]
                by_parent = self._rebuilt(layout, child_table).groupBy(
                    "document", col("parent_pointer").alias("pointer")
                )
                df = df.join(
                    by_parent.agg(sorted_elements.alias(name)),
                    ["document", "pointer"],
                    "left",
                )

        children = defaultdict(list)
        for member in layout[table]:
            children[
                member.pointer.rpartition("/")[0] if member.pointer else None
            ].append(member)

        def serialize(member: Member) -> Column:
            entries = (
                concat(lit(f"{json.dumps(_get_member_name(child))}:"), serialize(child))
                for child in children[member.pointer]
            )
            json_type = try_element_at("member_types", lit(member.pointer))
            json_text = when(json_type == "null", "null").when(
                json_type == "object", _wrap_in_brackets("{}", *entries)
            )
            json_text = json_text.when(
                json_type == "array",
                _wrap_in_brackets(
                    "[]", *filter(None, [array_columns.get(member.pointer)])
                ),
            )
            if not member.column:
                return json_text
            scalar = col(member.column).cast("string")
            return json_text.when(
                json_type == "string", btrim(to_json(array(scalar)), lit("[]"))
            ).otherwise(scalar)

        key_columns = ["document", *(["parent_pointer", "position"] if table else [])]
        return df.select(*key_columns, serialize(children[None][0]).alias("json"))


def _group_by_table(members: list[Member]) -> dict[str, list[Member]]:
    tables = defaultdict(list)
    for member in sorted(members, key=lambda member: (member.table, member.pointer)):
        tables[member.table].append(member)
    return dict(tables)


def _get_member_name(member: Member) -> str:
    return member.pointer.rpartition("/")[2].replace("~1", "/").replace("~0", "~")


def _wrap_in_brackets(brackets: str, *parts: Column | str) -> Column:
    return concat(lit(brackets[0]), concat_ws(",", *parts), lit(brackets[1]))
