"""Parse a table of landed CSV and JSON Lines files into typed lines and a quarantine.

Files are parsed in the scan stage; only records from large files are shuffled. Each record becomes
one ``PARSED_SCHEMA`` row with an ``outcome``. Stored tables are partitioned by that column, so a
single pass populates both the accepted lines and the quarantine.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.expressions import with_columns, named, union_all
from tillbook.functions.records import (
    csv_fields,
    csv_records,
    first_csv_record,
    is_json_object,
    json_fields,
)
from tillbook.functions.text import normalize_column_name, stable_name_of, strip
from tillbook.model.cleaning import coerce_types
from tillbook.rules import DEFAULT_RULES, TradingRules
from tillbook.schemas import LINE_COLUMNS, TYPED_LINE_SCHEMA, column_names
from tillbook.session import get_shuffle_partitions
from tillbook.storage.versions import VersionStore

ACCEPTED = "accepted"
REJECTED_RECORD = "rejected_record"
REJECTED_FILE = "rejected_file"

LARGE_FILE_BYTES = 2**20

_EXTRA_COLUMNS_TYPE = "array<struct<name:string,value:string>>"
PARSED_SCHEMA = (
    f"file_id bigint, record_no int, {TYPED_LINE_SCHEMA}, extra_columns {_EXTRA_COLUMNS_TYPE}, "
    "reason string, rejected_text string, outcome string"
)

# Expected keys of a JSON record (case-sensitive).
JSON_KEYS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Deduplication key: files with the same hash are duplicates of one delivery.
DELIVERY_HASH_EXPR = (
    "sha2(concat(sha2(file_name, 256), sha2(file_format, 256), sha2(body, 256)), 256)"
)

_IS_CSV = "file_format = 'csv'"
_IS_JSON = "file_format = 'jsonl'"
_REQUIRED_COLUMNS_EXPR = f"array({', '.join(map(repr, LINE_COLUMNS))})"


def get_header_mappings(files: DataFrame) -> DataFrame:
    """Return one row per header field of each CSV file, with its canonical column name."""
    headers = with_columns(files.filter(_IS_CSV), header=first_csv_record("body"))
    fields = headers.selectExpr(
        "file_id", f"posexplode({csv_fields('header')}) AS (place, source_name)"
    )
    mappings = fields.select(
        "file_id",
        *named(position="place + 1"),
        "source_name",
        *named(column_name=stable_name_of("source_name")),
    )
    return with_columns(
        mappings, is_required=f"array_contains({_REQUIRED_COLUMNS_EXPR}, column_name)"
    )


def parse_csv_files(files: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Parse each ``csv`` file using its own header.

    The entire file is rejected unless its header contains each required column exactly once. A
    record is rejected if its field count differs from the header's. Empty fields become null, and
    values of additional columns are kept in ``extra_columns``.
    """
    records = _split_and_repartition_records(
        files.filter(_IS_CSV), _extract_csv_records
    )
    validated_records = with_columns(
        with_columns(records, fields=csv_fields("text")),
        reason="""coalesce(file_reason, if(
            size(fields) = size(names), NULL, concat(size(fields), ' fields, not ', size(names))
        ))""",
    )

    def field_expr(index: str) -> str:
        return f"if(reason IS NULL AND get(fields, {index}) != '', get(fields, {index}), NULL)"

    extra_column_expr = f"named_struct('name', names[at], 'value', {field_expr('at')})"
    raw_records = with_columns(
        validated_records,
        **{
            name: field_expr(f"int(array_position(names, '{name}')) - 1")
            for name in LINE_COLUMNS
        },
        extra_columns=f"if(reason IS NULL, transform(extra_places, at -> {extra_column_expr}), NULL)",
    )
    return _to_parsed_records(raw_records, rules, whole_file="file_reason IS NOT NULL")


def parse_json_files(
    files: DataFrame, rules: TradingRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the ``jsonl`` files, rejecting individual lines that aren't exactly one JSON object."""
    lines = _split_and_repartition_records(files.filter(_IS_JSON), _extract_json_lines)
    validated_records = with_columns(
        with_columns(lines, fields=json_fields("text", JSON_KEYS)),
        reason=f"if({is_json_object('text', 'fields')}, NULL, 'not one JSON object')",
    )
    raw_records = with_columns(
        validated_records,
        **{
            normalize_column_name(key): f"if(reason IS NULL, fields.{key}, NULL)"
            for key in JSON_KEYS
        },
        extra_columns=f"CAST(NULL AS {_EXTRA_COLUMNS_TYPE})",
    )
    return _to_parsed_records(raw_records, rules, whole_file="false")


def parse_files(files: DataFrame, rules: TradingRules = DEFAULT_RULES) -> DataFrame:
    """Parse all CSV and JSON Lines files, ignoring other formats."""
    return union_all([parse_csv_files(files, rules), parse_json_files(files, rules)])


def reject_unsupported_files(files: DataFrame) -> DataFrame:
    """Return a rejection row for each file whose format ``parse_files`` doesn't support."""
    return files.filter(f"NOT ({_IS_CSV} OR {_IS_JSON})").select(
        "file_id",
        *named(
            reason="concat('unsupported format ', file_format)",
            outcome=f"'{REJECTED_FILE}'",
        ),
    )


def store_parsed(parsed: DataFrame, path: str) -> DataFrame:
    """Publish accepted and quarantined rows together, replacing earlier ones, and read them back."""
    spark = parsed.sparkSession
    with VersionStore(spark, path).publish() as version_dir:
        parsed.write.parquet(version_dir, partitionBy="outcome")
    return spark.read.schema(PARSED_SCHEMA).parquet(version_dir)


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted typed lines with their source file ID."""
    return parsed.filter(f"outcome = '{ACCEPTED}'").select("file_id", *LINE_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Return rejected rows with their reasons. ``record_no`` is null for file-level rejections."""
    rejected = parsed.filter(f"outcome != '{ACCEPTED}'")
    return rejected.select("file_id", "record_no", "outcome", "reason", "rejected_text")


def _split_and_repartition_records(
    files: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split files into records, repartitioning those from large files to parallelize type casting."""
    is_large = f"octet_length(body) > {LARGE_FILE_BYTES}"
    # Fix the partition count: AQE coalesces by size, which greatly understates the casting cost.
    num_partitions = get_shuffle_partitions(files.sparkSession)
    repartitioned = split_fn(files.filter(is_large)).repartition(
        num_partitions, "file_id", F.expr("place div 1000")
    )
    return split_fn(files.filter(f"NOT {is_large}")).unionByName(repartitioned)


def _extract_csv_records(files: DataFrame) -> DataFrame:
    """Return each record's ``text`` with its file's header metadata and validation result."""
    header_expr = csv_fields("get(records, 0)")
    files_with_headers = with_columns(
        files.select("file_id", *named(records=csv_records("body"))),
        names=f"transform({header_expr}, name -> {stable_name_of('name')})",
    )
    invalid_columns_expr = f"filter({_REQUIRED_COLUMNS_EXPR}, wanted -> size(filter(names, name -> name = wanted)) != 1)"
    validated_files = with_columns(
        files_with_headers,
        file_reason=f"""CASE
            WHEN names IS NULL THEN 'no header'
            WHEN size({invalid_columns_expr}) > 0
            THEN concat('missing or repeated columns: ', array_join({invalid_columns_expr}, ', '))
        END""",
        extra_places=f"""array_compact(
            transform(names, (name, place) -> if(array_contains({_REQUIRED_COLUMNS_EXPR}, name), NULL, place))
        )""",
    )
    # A rejected file produces a single row containing its header.
    records_expr = "if(file_reason IS NULL, slice(records, 2, size(records)), array(get(records, 0)))"
    return validated_files.selectExpr(
        "file_id",
        "names",
        "extra_places",
        "file_reason",
        f"posexplode({records_expr}) AS (place, text)",
    )


def _extract_json_lines(files: DataFrame) -> DataFrame:
    lines = files.selectExpr(
        "file_id", r"posexplode(split(body, '\n')) AS (place, text)"
    )
    return lines.filter(f"{strip('text')} != ''")


def _to_parsed_records(
    raw_records: DataFrame, rules: TradingRules, whole_file: str
) -> DataFrame:
    return with_columns(
        coerce_types(raw_records, rules),
        record_no=f"if({whole_file}, NULL, place + 1)",
        rejected_text="if(reason IS NULL, NULL, text)",
        outcome=f"""CASE
            WHEN reason IS NULL THEN '{ACCEPTED}'
            WHEN {whole_file} THEN '{REJECTED_FILE}'
            ELSE '{REJECTED_RECORD}'
        END""",
    ).select(column_names(PARSED_SCHEMA))
