"""Assemble multiline records from delimited files whose quoted fields contain line breaks.

A reader that starts mid-file cannot tell whether it is inside quotes, which is why Spark's own reader assigns each such
file to a single task. Here the file is still read in blocks, and each block is split into short segments of lines. Only
a line with an odd number of quotes toggles the quote state, so each segment is summarized by its toggle count and the
position of its first toggle. A prefix scan over those summaries then determines whether each segment starts inside a
record, and where that record began. Only segments that contain parts of multiline records are sorted, and the task
count scales with their size, so the data per task is independent of block and file size.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    expr,
    lead,
    sort_array,
    struct,
    when,
)

from martsmith.functions.text import count_quotes
from martsmith.operators.sizes import is_broadcastable
from martsmith.storage.scratch import materialize, materialize_counted

_SEGMENT_KEY = ["file_name", "block", "stretch"]
_STRETCH_LINES = 10_000

# Target average bytes per sort task, and the memory overhead per line on top of its text.
_TASK_BYTES = 32 << 20
_LINE_OVERHEAD_BYTES = 64


class UnclosedQuoteError(ValueError):
    """A quoted field is unterminated, meaning the file is truncated or has a stray quote."""


def assemble_multiline_records(
    lines_df: DataFrame, quote: str, escape: str, max_record_bytes: int
) -> DataFrame:
    """Convert ``(file_name, line_no, line_text)`` from one row per line to one row per record.

    ``line_no`` is a struct of the line's ``block`` and ``place``, an id that increases within a block and is unique
    across all files. A record takes the ``line_no`` of its first line. The input must be split on line feeds only.
    Quoted content is preserved exactly, and a record's trailing carriage return is dropped. Raise
    ``UnclosedQuoteError`` if a record is unterminated, or if the blocks it fully spans exceed ``max_record_bytes``.
    """
    quote_parity = (count_quotes("line_text", escape, quote) % 2).alias("flips")
    # Materialize to fix the block boundaries, which could differ between two scans of the files.
    lines_df = materialize(
        lines_df.select("file_name", "line_no.*", "line_text", quote_parity)
    )
    lines_df = lines_df.withColumn("stretch", expr(f"place div {_STRETCH_LINES}"))
    segments_df, segment_count = _find_multiline_segments(lines_df, max_record_bytes)
    if segment_count:
        num_tasks = _estimate_sort_tasks(segments_df)
        # Avoid a sort-merge join, which would sort the lines in the session's shuffle partitions, however few.
        segments_df = (
            segments_df
            if is_broadcastable(segments_df)
            else segments_df.hint("shuffle_hash")
        )
        single_line_df = lines_df.join(segments_df, _SEGMENT_KEY, "left_anti").drop(
            "stretch", "flips"
        )
        lines_df = single_line_df.unionByName(
            _merge_record_lines(lines_df, segments_df, num_tasks)
        )
    record_text = expr(
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text) AS line_text"
    )
    return lines_df.select(
        "file_name", struct("block", "place").alias("line_no"), record_text
    )


def _merge_record_lines(
    lines_df: DataFrame, segments_df: DataFrame, num_tasks: int
) -> DataFrame:
    """Assign continuation lines to the segment where their record began, then concatenate each record's lines.

    The file name is often longer than the line itself, so it is dropped for the sort and joined back afterwards.
    """
    target_segment = expr(
        "if(began_in IS NULL OR place > first_flip, first_place, began_in) AS home"
    )
    assigned_df = lines_df.join(segments_df, _SEGMENT_KEY).select(
        target_segment, "block", "place", "line_text", "flips"
    )
    running_window = (
        Window.partitionBy("home")
        .orderBy("block", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = assigned_df.repartition(num_tasks, "home").withColumn(
        "seen", F.sum("flips").over(running_window)
    )
    # Each pair of quote toggles delimits a multiline record. Any line outside a pair is a single-line record.
    record_id = expr(
        "if(flips = 0 AND seen % 2 = 0, place, -((seen + 1) div 2)) AS record"
    )
    sorted_lines = sort_array(
        collect_list(struct("block", "place", "line_text"))
    ).alias("parts")
    records_df = cumulative_df.groupBy(record_id, "home").agg(sorted_lines)
    with_file_name_df = records_df.join(
        segments_df.selectExpr("first_place AS home", "file_name"), "home"
    )
    record_text = array_join("parts.line_text", "\n").alias("line_text")
    return with_file_name_df.select(
        "file_name",
        expr("parts[0].block AS block"),
        expr("parts[0].place AS place"),
        record_text,
    )


def _estimate_sort_tasks(segments_df: DataFrame) -> int:
    """Estimate the task count from in-memory size, as Spark would use the much smaller compressed shuffle size."""
    segment_count, total_bytes = segments_df.select(count("*"), F.sum("weight")).first()
    return min(
        segment_count,
        max(
            math.ceil(total_bytes / _TASK_BYTES),
            segments_df.sparkSession.sparkContext.defaultParallelism,
        ),
    )


def _find_multiline_segments(
    lines_df: DataFrame, max_record_bytes: int
) -> tuple[DataFrame, int]:
    """Return the segments that contain part of a multiline record, and their count.

    Each has a ``first_place``, ``first_flip`` (first quote toggle) and ``weight`` (estimated bytes in memory). If it
    starts inside a record, ``began_in`` is the ``first_place`` of the segment where that record began.
    """
    segments_df = lines_df.groupBy(*_SEGMENT_KEY).agg(
        F.sum("flips").alias("flips"),
        F.min("place").alias("first_place"),
        expr("min(if(flips = 1, place, NULL)) AS first_flip"),
        expr("sum(octet_length(line_text) + 1) AS bytes"),
        count("*").alias("lines"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block", "stretch")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    segments_df = segments_df.withColumns(
        {
            "block_end": F.sum("bytes").over(
                Window.partitionBy("file_name").orderBy("block")
            ),
            "block_flips": F.sum("flips").over(
                Window.partitionBy("file_name", "block")
            ),
        }
    )
    last_toggle_segment = F.max(
        expr("if(flips > 0, struct(block, first_place, block_end), NULL)")
    ).over(preceding_window)
    quote_state_df = segments_df.withColumns(
        {
            "opened": when(
                F.sum("flips").over(preceding_window) % 2 == 1, last_toggle_segment
            ),
            "ends_open": (F.sum("flips").over(file_window) % 2 == 1)
            & lead("block").over(file_window).isNull(),
        }
    )
    multiline_df = quote_state_df.where("flips > 0 OR opened IS NOT NULL").selectExpr(
        *_SEGMENT_KEY,
        "first_place",
        "first_flip",
        "opened.first_place AS began_in",
        f"bytes + lines * {_LINE_OVERHEAD_BYTES} AS weight",
        f"ends_open OR block_flips = 0 AND block_end - opened.block_end > {max_record_bytes} AS unclosed",
    )
    multiline_df, segment_count = materialize_counted(multiline_df)
    if segment_count and (unclosed_segment := multiline_df.where("unclosed").first()):
        raise UnclosedQuoteError(
            f"{unclosed_segment.file_name} has a quoted field that does not end"
        )
    return multiline_df.drop("unclosed"), segment_count
