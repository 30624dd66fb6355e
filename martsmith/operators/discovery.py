"""Infer the schema of a collection of JSON documents and flatten their fields into typed columns."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat,
    count,
    desc,
    expr,
    map_from_entries,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    when,
)

from martsmith.functions.text import literal
from martsmith.operators.json_nodes import ARRAY_INDEX_WILDCARD, nodes

MAX_FIELDS = 2000

_MEMBERS_SCHEMA = "array<struct<names: array<string>, value: variant>>"

# Compute the maximum brace nesting depth in one pass, ignoring braces inside strings.
_DEPTH_SQL = r"""
    aggregate(
        regexp_extract_all(example, r'"(?:[^"\\]++|\\.)*+"|([{}])'),
        named_struct('open', 0, 'deepest', 1),
        (seen, brace) -> named_struct(
            'open', seen.open + CASE brace WHEN '{' THEN 1 WHEN '}' THEN -1 ELSE 0 END,
            'deepest', greatest(seen.deepest, seen.open)),
        seen -> seen.deepest)"""

# Collect object members breadth-first, one nesting level per iteration.
_ALL_MEMBERS_SQL = f"""
    aggregate(
        sequence(1, {_DEPTH_SQL}),
        CAST(array(array(struct(array(), parse_json(example)))) AS array<{_MEMBERS_SCHEMA}>),
        (levels, level) -> array_append(levels, CAST(flatten(transform(element_at(levels, -1), parent ->
            coalesce(transform(map_entries(try_cast(parent.value AS map<string, variant>)), member ->
                struct(array_append(parent.names, member.key), member.value)), array()))) AS {_MEMBERS_SCHEMA})),
        levels -> flatten(slice(levels, 2, size(levels))))"""

_JSON_TYPE_SQL = """
    CASE WHEN spark_type = 'VOID' THEN 'null'
         WHEN spark_type IN ('STRING', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(spark_type)
         ELSE 'number' END"""

_MAX_DECIMAL_PRECISION = 38
_BIGINT_DIGITS = 19


@dataclass(frozen=True)
class DiscoveredField:
    """A JSON field's path, its output column name, and a SQL type wide enough for all of its values."""

    names: tuple[str, ...]
    column: str
    sql_type: str

    @property
    def pointer(self) -> str:
        return "".join(
            "/" + name.replace("~", "~0").replace("/", "~1") for name in self.names
        )


def profile_members_by_shape(
    documents: DataFrame, variant_col: str, json_col: str, line_col: str
) -> DataFrame:
    """Return ``(shape, documents, first_line, names, spark_type, json_type)`` for each document shape and member.

    Documents are first counted by shape (their schema of field names and types), and only one sample of each shape
    is traversed. Array contents are not traversed.
    """
    shapes = documents.groupBy(schema_of_variant(variant_col).alias("shape")).agg(
        count("*").alias("documents"),
        F.min(line_col).alias("first_line"),
        F.min(json_col).alias("example"),
    )
    members = shapes.dropna(subset="shape").selectExpr(
        "shape", "documents", "first_line", f"inline({_ALL_MEMBERS_SQL})"
    )
    typed_members = members.withColumn(
        "spark_type", expr("substring_index(schema_of_variant(value), '<', 1)")
    )
    return typed_members.drop("value").withColumn("json_type", expr(_JSON_TYPE_SQL))


def discover_fields(
    members: DataFrame, reserved_names: Iterable[str] = (), max_fields: int = MAX_FIELDS
) -> tuple[list[DiscoveredField], bool]:
    """Return the ``max_fields`` most frequent non-object fields, and whether the list was truncated.

    When column names collide, the most frequent field keeps the name. Ties are broken by field path.
    """
    by_path = members.where("spark_type <> 'OBJECT'").groupBy("names")
    field_stats = by_path.agg(
        collect_set("spark_type").alias("types"), F.sum("documents").alias("documents")
    )
    most_frequent = field_stats.orderBy(desc("documents"), "names").take(max_fields + 1)
    used_names = {name.lower() for name in reserved_names}
    fields = [
        DiscoveredField(
            tuple(row.names),
            make_unique_column_name(row.names, used_names),
            _resolve_common_type(row.types),
        )
        for row in most_frequent
    ]
    return (
        sorted(fields[:max_fields], key=lambda field: field.column),
        len(fields) > max_fields,
    )


def extract_unmapped_values(json_col: str, fields: Sequence[DiscoveredField]) -> Column:
    """Extract the values of a well-formed document not covered by ``fields``, preserving numbers verbatim.

    The result maps each value's JSON Pointer, such as ``/visits/C17/0``, to its ``json_type`` and ``text``.
    """

    def is_unmapped_leaf(node: Column) -> Column:
        outermost_array = substring_index(node["table"], ARRAY_INDEX_WILDCARD, 1)
        field_pointer = when(node["table"] == "", node["member"]).otherwise(
            outermost_array
        )
        return node["is_leaf"] & ~field_pointer.isin(
            "", *(field.pointer for field in fields)
        )

    def to_map_entry(node: Column) -> Column:
        value = struct(node["json_type"].alias("json_type"), node["text"].alias("text"))
        return struct(concat(node["row"], node["member"]), value)

    return map_from_entries(
        transform(F.filter(nodes(json_col), is_unmapped_leaf), to_map_entry)
    )


def with_fields(
    documents: DataFrame, variant_col: str, fields: Sequence[DiscoveredField]
) -> DataFrame:
    """Add a column for each field. Where a field is an object, its column is null and its members' columns are set."""
    parent_paths = sorted(
        {field.names[:depth] for field in fields for depth in range(len(field.names))}
    )
    temp_cols = {path: f"_object_{index}" for index, path in enumerate(parent_paths)}

    def build_lookup_sql(path: tuple[str, ...]) -> str:
        return (
            f"try_element_at({temp_cols[path[:-1]]}, {literal(path[-1])})"
            if path
            else variant_col
        )

    def build_field_column(field: DiscoveredField) -> Column:
        lookup_sql = build_lookup_sql(field.names)
        is_not_object = f"schema_of_variant({lookup_sql}) NOT LIKE 'OBJECT%'"
        return expr(
            f"CASE WHEN {is_not_object} THEN CAST({lookup_sql} AS {field.sql_type}) END AS `{field.column}`"
        )

    for depth in sorted({len(path) for path in parent_paths}):
        paths_at_depth = [path for path in parent_paths if len(path) == depth]
        documents = documents.withColumns(
            {
                temp_cols[path]: expr(
                    f"try_cast({build_lookup_sql(path)} AS map<string, variant>)"
                )
                for path in paths_at_depth
            }
        )
    return documents.select("*", *map(build_field_column, fields)).drop(
        *temp_cols.values()
    )


def make_unique_column_name(path: Sequence[str], used_names: set[str]) -> str:
    """Reserve and return a sanitized lowercase column name. Collisions (``city``, ``City``) get a numeric suffix."""
    base = re.sub(r"[^a-z0-9]+", "_", "_".join(path).lower()).strip("_") or "field"
    name, suffix = base, 1
    while name in used_names:
        suffix += 1
        name = f"{base}_{suffix}"
    used_names.add(name)
    return name


def _resolve_common_type(spark_types: Iterable[str]) -> str:
    """Return the narrowest common type, widening numbers as needed. Arrays and conflicting types become strings."""
    non_null_types = set(spark_types) - {"VOID"}
    if non_null_types in ({"BOOLEAN"}, {"BIGINT"}, {"DOUBLE"}):
        return non_null_types.pop().lower()
    decimal_matches = [
        re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", spark_type)
        for spark_type in non_null_types - {"BIGINT"}
    ]
    if decimal_matches and all(decimal_matches):
        scale = max(int(match[2]) for match in decimal_matches)
        integer_digits = max(
            _BIGINT_DIGITS,
            *(int(match[1]) - int(match[2]) for match in decimal_matches),
        )
        if integer_digits + scale <= _MAX_DECIMAL_PRECISION:
            return f"decimal({integer_digits + scale},{scale})"
    return "string"
