"""Read CSV files of any size in parallel, including files with multiline quoted fields.

Lines can be read in parallel, but a task cannot tell whether its first line starts a record or
continues one. Lines are therefore grouped into bounded-size *blocks*, and records are reassembled
in three steps, none of which holds more than about one block per group:

1. Aggregate each block's quote state to find the blocks that start inside a quoted field.
2. Reassign the leading lines of those blocks to the block where their record starts (the ``home``
   column). Each start block then contains only complete records and is assembled independently.
3. Join an index with one row per start block to get the header and the record offset.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, row_number

from starmart.functions.csv_syntax import (
    continues_multiline_field,
    opens_multiline_field,
)
from starmart.operators.joins import lookup_join
from starmart.storage import materialize

LINES_PER_BLOCK = 20_000


def assemble_records(
    lines_df: DataFrame, add_file_metadata: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assemble lines into records with ``record_no`` (0 for the header), ``text`` and file metadata.

    ``lines_df`` is the output of ``FileTree.lines``. ``add_file_metadata`` derives the metadata columns
    from ``file_path`` and ``header_text``, evaluated once per block.
    """
    lines_df = _with_record_index(_with_start_block(_materialize_lines(lines_df)))
    records_df = lines_df.groupBy("file_path", "home", "place").agg(
        _concat_lines("NOT skipped").alias("text")
    )
    return (
        records_df.join(
            add_file_metadata(_build_block_index(lines_df)), ["file_path", "home"]
        )
        .filter("place > 0 OR begins_blank_file")
        .withColumn("record_no", expr("greatest(earlier + place - 1, 0)"))
        .drop("home", "place", "earlier", "begins_blank_file")
    )


def _materialize_lines(lines_df: DataFrame) -> DataFrame:
    """Add quote flags and ``block``, materializing the lines because they are read several times."""
    flagged_df = lines_df.withColumns(
        {
            "opens": opens_multiline_field("line"),
            "stays_open": continues_multiline_field("line"),
        }
    )
    block_expr = f"struct(split_start, line_no DIV {LINES_PER_BLOCK} AS part) AS block"
    return materialize(flagged_df).selectExpr("*", block_expr)


def _with_quote_state(
    segments_df: DataFrame, preceding_window: WindowSpec
) -> DataFrame:
    """Add ``inside``: whether each segment (a line or a block) starts inside a quoted field.

    ``opens`` and ``stays_open`` give the state after a segment that starts outside or inside a quoted
    field, respectively. If they are equal, the segment resets the state to that value; otherwise it
    preserves or toggles it. The state is therefore the last reset value with later toggles applied.
    """
    toggle_count = expr("count_if(opens AND NOT stays_open)")
    last_reset = expr("last(if(opens = stays_open, flips + int(opens), NULL), true)")
    return (
        segments_df.withColumn("flips", toggle_count.over(preceding_window))
        .withColumn("settled", last_reset.over(preceding_window))
        .withColumn("inside", expr("(flips + coalesce(settled, 0)) % 2 = 1"))
    )


def _with_start_block(lines_df: DataFrame) -> DataFrame:
    """Add ``home``: the block where the line's record starts."""
    toggles_since_reset = (
        "size(filter(flipping, line -> line > coalesce(settling_line, -1)))"
    )
    blocks_df = (
        lines_df.groupBy("file_path", "block")
        .agg(
            expr("min(line_no) FILTER (WHERE NOT stays_open) AS closing_line"),
            expr("max(line_no) FILTER (WHERE opens = stays_open) AS settling_line"),
            expr(
                "max_by(opens, line_no) FILTER (WHERE opens = stays_open) AS settles_open"
            ),
            expr(
                "collect_list(line_no) FILTER (WHERE opens AND NOT stays_open) AS flipping"
            ),
        )
        .withColumn("flipped", expr(f"{toggles_since_reset} % 2 = 1"))
        .withColumn("opens", expr("coalesce(settles_open, false) <> flipped"))
        .withColumn("stays_open", expr("coalesce(settles_open, true) <> flipped"))
    )
    preceding_window = _preceding_rows_window(
        Window.partitionBy("file_path").orderBy("block")
    )
    last_start_block = expr("max(if(inside AND closing_line IS NULL, NULL, block))")
    continuation_blocks_df = materialize(
        _with_quote_state(blocks_df, preceding_window)
        .withColumn("began", last_start_block.over(preceding_window))
        .filter("inside")
        .selectExpr("struct(file_path, block) AS block_id", "began", "closing_line")
    )
    lines_df = lines_df.selectExpr("*", "struct(file_path, block) AS block_id")
    return lookup_join(
        lines_df, continuation_blocks_df, "block_id", "left", spread_by="line_no"
    ).withColumn(
        "home", expr("coalesce(if(line_no > closing_line, NULL, began), block)")
    )


def _with_record_index(lines_df: DataFrame) -> DataFrame:
    """Add ``place``: the record's 1-based index within its start block, or 0 for leading blank lines."""
    block_window = Window.partitionBy("file_path", "home").orderBy(
        "split_start", "line_no"
    )
    record_start_count = expr("count_if(NOT inside AND NOT skipped)")
    return (
        _with_quote_state(lines_df, _preceding_rows_window(block_window))
        .withColumn("skipped", ~col("inside") & col("line").isin("", "\r"))
        .withColumn(
            "place",
            record_start_count.over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )


def _build_block_index(lines_df: DataFrame) -> DataFrame:
    """Return one row per start block with the file's ``header_text`` and the record offset (``earlier``)."""
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("home")
    blocks_df = lines_df.groupBy("file_path", "home").agg(
        F.max("place").alias("records"),
        _concat_lines("NOT skipped AND place = 1").alias("first_text"),
    )
    is_blank_file = F.sum("records").over(file_window) == 0
    return blocks_df.select(
        "file_path",
        "home",
        expr("min_by(first_text, if(records > 0, home, NULL))")
        .over(file_window)
        .alias("header_text"),
        (F.sum("records").over(ordered_window) - col("records")).alias("earlier"),
        (is_blank_file & (row_number().over(ordered_window) == 1)).alias(
            "begins_blank_file"
        ),
    )


def _concat_lines(condition: str) -> Column:
    """Concatenate a group's lines that match ``condition``, in file order and separated by newlines."""
    collect_expr = (
        f"collect_list(struct(split_start, line_no, line)) FILTER (WHERE {condition})"
    )
    return array_join(expr(f"sort_array({collect_expr}).line"), "\n")


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
