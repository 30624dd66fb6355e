"""Flatten JSON documents into lists of nodes, preserving field names and numbers verbatim.

Each document and each array element is treated as a row. A node is one value at any depth:

- ``row`` is the JSON Pointer (RFC 6901) of the innermost enclosing array element, or empty outside arrays;
- ``member`` is the node's pointer relative to ``row``, and is empty for the row's root value;
- ``table`` is ``row`` with ``~*`` for each array index. This cannot collide with a field name, where ``~`` is escaped;
- ``parent`` and ``position`` are the row containing the array and the element's index in that array;
- ``json_type`` is the node's type, ``text`` a scalar's value, and ``is_leaf`` whether it has no children.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline_outer

ARRAY_INDEX_WILDCARD = "/~*"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NODES_SCHEMA = "array<struct<row: string, member: string, table: string, parent: string, position: int, value: variant>>"

_OBJECT_MEMBERS_SQL = """
    transform(map_entries(try_cast(node.value AS map<string, variant>)), entry -> struct(
        node.row, concat(node.member, '/', replace(replace(substr(entry.key, 2), '~', '~0'), '/', '~1')),
        node.table, node.parent, node.position, entry.value))"""
_ARRAY_ELEMENTS_SQL = f"""
    transform(try_cast(node.value AS array<variant>), (element, place) -> struct(
        concat(node.row, node.member, '/', place), '',
        concat(node.table, node.member, '{ARRAY_INDEX_WILDCARD}'), node.row, place, element))"""
_JSON_TYPE_SQL = """
    CASE left(node.json, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
    ELSE CASE left(node.json, 2) WHEN '"s' THEN 'string' WHEN '"t' THEN 'boolean' WHEN '"f' THEN 'boolean'
         ELSE 'number' END END"""


def nodes(json_col: str) -> Column:
    """Return all nodes of a well-formed JSON column, sorted so that each row's root node precedes its members."""
    # Spark's parser would normalise numbers, so prefix strings with "s" and then quote numbers and booleans.
    prefixed_sql = f"regexp_replace({json_col}, r'{_JSON_STRING_PATTERN}', '\"s$1\"')"
    quoted_sql = f"regexp_replace({prefixed_sql}, r'{_JSON_STRING_PATTERN}|(-?[0-9][-+.0-9eE]*+|true|false)', '\"$1$2\"')"
    depth_sql = rf"""
        aggregate(
            regexp_extract_all(regexp_replace({json_col}, r'{_JSON_STRING_PATTERN}', ''), r'[\[\]{{}}]', 0),
            named_struct('open', 0, 'deepest', 1),
            (seen, bracket) -> named_struct(
                'open', seen.open + if(bracket IN ('[', '{{'), 1, -1), 'deepest', greatest(seen.deepest, seen.open)),
            seen -> seen.deepest)"""
    children_sql = f"coalesce(CAST({_OBJECT_MEMBERS_SQL} AS {_NODES_SCHEMA}), CAST({_ARRAY_ELEMENTS_SQL} AS {_NODES_SCHEMA}), array())"
    traversal_sql = f"""
        aggregate(
            sequence(1, {depth_sql}),
            CAST(array(array(struct('', '', '', NULL, NULL, parse_json({quoted_sql})))) AS array<{_NODES_SCHEMA}>),
            (levels, level) -> array_append(levels, flatten(transform(element_at(levels, -1), node -> {children_sql}))),
            levels -> transform(flatten(levels), node -> struct(node AS at, to_json(node.value) AS json)))"""
    return expr(
        f"""
        sort_array(transform({traversal_sql}, node -> struct(
            node.at.row, node.at.member, node.at.table, node.at.parent, node.at.position,
            {_JSON_TYPE_SQL} AS json_type,
            CASE WHEN left(node.json, 1) = '"'
                 THEN substr(CAST(node.at.value AS string), if(left(node.json, 2) = '"s', 2, 1)) END AS text,
            left(node.json, 1) NOT IN ('[', '{{') OR node.json IN ('[]', '{{}}') AS is_leaf)))"""
    )


def rows(documents: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Return ``(document, table, row, parent, position, members)`` per document and array element, without a shuffle.

    ``members`` maps the pointer of each node in the row to its ``json_type`` and ``text``.
    """
    document_nodes = documents.select(
        col(key_col).alias("document"), explode(array(nodes(json_col))).alias("nodes")
    )
    row_offsets_sql = "filter(sequence(0, size(nodes)), n -> coalesce(get(nodes, n).member, '') = '') AS starts"
    row_slices_sql = "transform(slice(starts, 2, size(starts)), (end, n) -> slice(nodes, starts[n] + 1, end - starts[n]))"
    return (
        document_nodes.selectExpr("*", row_offsets_sql)
        .selectExpr("document", f"explode_outer({row_slices_sql}) AS nodes")
        .selectExpr(
            "document",
            *(
                f"nodes[0].{name} AS {name}"
                for name in ("table", "row", "parent", "position")
            ),
            "map_from_entries(transform(nodes, node -> (node.member, struct(node.json_type, node.text)))) AS members",
        )
    )


def extract_leaf_nodes(documents: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Return one row per non-root scalar, empty array or empty object, with the path of its enclosing array."""
    array_path_sql = f"replace(left(table, length(table) - {len(ARRAY_INDEX_WILDCARD)}), '{ARRAY_INDEX_WILDCARD}', '/*')"
    leaves = documents.select(key_col, inline_outer(nodes(json_col))).where(
        "is_leaf AND (row <> '' OR member <> '')"
    )
    return leaves.selectExpr(
        key_col,
        "concat(row, member) AS pointer",
        f"if(position IS NULL, NULL, {array_path_sql}) AS child_table",
        "position AS element_no",
        "json_type",
        "text AS value_text",
    )
