"""Parse file contents stored in a column into records and fields.

Spark's CSV reader expects all files to share a header. Landed files each have their own, so they
are parsed with regular expressions. All quantifiers are possessive, so matching needs no
backtracking and cannot overflow the stack on long files or fields.
"""

from collections.abc import Sequence

from tillbook.functions.expressions import literal

_CSV_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PREFIX = r"(?:\A\x{FEFF})?+(?:\r?\n)*+"
_CSV_RECORD = f"{_RECORD_PREFIX}({_CSV_FIELD}(?:,{_CSV_FIELD})*+)"
_QUOTED = r'(?s)^"(.*)"\z'

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?=\s*+[,}}\]])'
)
_CORRUPT_RECORD_COLUMN = "_damaged"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"
)


def csv_records(content: str) -> str:
    """Split file content into non-empty records, dropping the byte-order mark and line endings."""
    return f"array_remove(regexp_extract_all({content}, {literal(_CSV_RECORD)}, 1), '')"


def first_csv_record(content: str) -> str:
    """Return the first non-empty CSV record without parsing the rest, or null if there is none."""
    return f"nullif(regexp_extract({content}, {literal(_CSV_RECORD)}, 1), '')"


def ends_inside_quotes(line: str) -> str:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    unclosed_pattern = literal(
        r'^(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
    )
    return f"""(contains({line}, '"') AND {line} RLIKE {unclosed_pattern})"""


def csv_fields(record: str) -> str:
    """Split a CSV record into an array of unquoted, unescaped fields."""
    fields = (
        f"regexp_extract_all(concat({record}, ','), {literal(f'({_CSV_FIELD}),')}, 1)"
    )
    unquoted = (
        f"""replace(regexp_replace(field, {literal(_QUOTED)}, '$1'), '""', '"')"""
    )
    return f"""if(
        contains({record}, '"'),
        transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field)),
        split({record}, ',')
    )"""


def json_fields(line: str, keys: Sequence[str]) -> str:
    """Parse ``keys`` into a struct of strings, valid only if ``is_json_object`` is true.

    Numbers are quoted first so Spark does not reformat them, e.g. the code 1.50 as 1.5.
    """
    quoted = f"""regexp_replace({line}, {literal(_UP_TO_NEXT_NUMBER)}, '$1"$2"')"""
    schema = literal(
        ", ".join(f"`{key}` string" for key in [*keys, _CORRUPT_RECORD_COLUMN])
    )
    return f"from_json({quoted}, {schema}, {_STRICT_JSON_OPTIONS})"


def is_json_object(line: str, fields: str) -> str:
    """Check whether a line, given its parsed ``json_fields``, is exactly one complete JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the line is wrapped
    as ``[<line>,null]``, which must parse as a two-element array.
    """
    is_single_value = f"json_array_length(concat('[', {line}, ',null]')) <=> 2"
    return f"({fields}.{_CORRUPT_RECORD_COLUMN} IS NULL AND {is_single_value})"
