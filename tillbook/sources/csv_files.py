"""Parallel reader for large CSV files with a common header, supporting multiline quoted fields.

Spark's CSV reader either splits records at every line break or reads a whole file in one task. This
module always reads files as splittable text. If any line has an unclosed quote, a prefix scan finds
the lines inside quotes, first within each split and then across splits, and merges them.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import SourceColumnsError
from tillbook.functions.expressions import with_columns, literal, named
from tillbook.functions.records import csv_fields, ends_inside_quotes
from tillbook.operators.joins import join_lookup
from tillbook.storage.scratch import stage

_SPLIT_KEYS = ["file", "split"]
_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STRIP_TRAILING_CR_EXPR = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
)
_RECORD_TEXT_EXPR = f"trim(LEADING '{_BOM}' FROM {_STRIP_TRAILING_CR_EXPR})"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header names and each non-empty data record's ``file``, ``text`` and ``fields``.

    Records that match the header are skipped at any position. A file without the header raises
    ``SourceColumnsError``.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )
    lines = with_columns(
        lines, text=_RECORD_TEXT_EXPR, opens=ends_inside_quotes("value")
    )
    non_empty_lines = lines.filter("text != ''")
    header_row = (
        non_empty_lines.filter("split = 0")
        .selectExpr("text", csv_fields("text"))
        .first()
    )
    if header_row is None:
        raise SourceColumnsError(f"There is no header in {path}.")
    header = literal(header_row[0])
    header_names = header_row[1]

    file_stats = non_empty_lines.groupBy("file").agg(
        *named(fits=f"bool_or(text = {header})", opens="max(opens)")
    )
    mismatched_file, is_multiline = file_stats.selectExpr(
        "min(if(fits, NULL, file))", "max(opens)"
    ).first()
    if mismatched_file:
        raise SourceColumnsError(
            f"{mismatched_file} doesn't have the header {header_names}."
        )
    records = (
        with_columns(_merge_multiline_records(lines), text=_RECORD_TEXT_EXPR)
        if is_multiline
        else lines
    )
    data_records = records.filter(f"text NOT IN ('', {header})").select("file", "text")
    # Use a generator so fields are parsed once, however many filters and columns reference them.
    return header_names, with_columns(
        data_records, fields=f"explode(array({csv_fields('text')}))"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge physical lines into one ``value`` per CSV record.

    A line's ending quote state is a function of its starting state: the line either resets it to a
    constant, preserves it or toggles it. The same holds for consecutive lines, and so for a split.
    """
    stays_quoted_expr = ends_inside_quotes("""concat('"', value)""")
    line_transitions = with_columns(
        lines.drop("text"),
        line="monotonically_increasing_id()",
        fixed=f"if(opens = {stays_quoted_expr}, 0, NULL)",
        flips="int(opens)",
    )
    lines = stage(_with_preceding_quote_state(line_transitions, "file, split", "line"))

    cumulative_flips_expr = "if(fixed IS NULL, flips_before, 0) + flips"
    split_transitions = lines.groupBy(_SPLIT_KEYS).agg(
        *named(fixed="max(fixed)", flips=f"max_by({cumulative_flips_expr}, line)")
    )
    split_states = _with_preceding_quote_state(split_transitions, "file", "split")
    lines = join_lookup(
        lines,
        split_states.selectExpr(*_SPLIT_KEYS, "flips_before AS entered"),
        _SPLIT_KEYS,
    )
    lines = with_columns(
        lines, starts="(coalesce(fixed_before, entered) + flips_before) % 2 = 0"
    )

    window_spec = f"PARTITION BY file ORDER BY split {_PRECEDING_ROWS_FRAME}"
    record_counts = lines.groupBy(_SPLIT_KEYS).agg(*named(records="count_if(starts)"))
    offsets = record_counts.selectExpr(
        *_SPLIT_KEYS, f"coalesce(sum(records) OVER ({window_spec}), 0) AS before"
    )
    record_number_expr = (
        "before + count_if(starts) OVER (PARTITION BY file, split ORDER BY line)"
    )
    numbered_lines = with_columns(
        join_lookup(lines, offsets, _SPLIT_KEYS), record=record_number_expr
    )
    concat_lines_expr = (
        r"array_join(sort_array(collect_list((split, line, value))).value, '\n')"
    )
    return numbered_lines.groupBy("file", "record").agg(*named(value=concat_lines_expr))


def _with_preceding_quote_state(
    transitions: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add whether a preceding row reset the quote state, and the number of flips since then."""
    window_spec = (
        f"PARTITION BY {partition_by} ORDER BY {order_by} {_PRECEDING_ROWS_FRAME}"
    )
    running_totals = with_columns(
        transitions, so_far=f"coalesce(sum(flips) OVER ({window_spec}), 0)"
    )
    return with_columns(
        running_totals,
        fixed_before=f"max(fixed) OVER ({window_spec})",
        flips_before=f"so_far - coalesce(max(fixed + so_far) OVER ({window_spec}), 0)",
    ).drop("so_far")
