"""Parse typed values from string cells. Unparseable values become null instead of raising.

Spark's casts are too permissive: they accept ``6d`` as a double and ``2024`` as a timestamp.
Each value is therefore validated against a regex before it is cast.
"""

import re
from collections.abc import Sequence

from tillbook.errors import SettingError
from tillbook.functions.expressions import literal
from tillbook.rules import DATE_FORMATS

_NUMBER_PATTERN = r"^[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_DATE_FIELD = re.compile("(y+|M+|d+|H+|m+|s+|S+)")
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys("MdH", "[0-9]{1,2}"),
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], "[0-9]{2}"),
    **{"S" * digits: f"[0-9]{{{digits}}}" for digits in range(1, 7)},
}


def finite_or_null(number: str) -> str:
    """Return the double, or null if it is infinite or NaN (which Spark orders above infinity)."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def parse_number(cell: str) -> str:
    """Parse a finite double in ASCII decimal or scientific notation, ignoring surrounding spaces."""
    validated = f"if(trim({cell}) RLIKE {literal(_NUMBER_PATTERN)}, {cell}, NULL)"
    return finite_or_null(f"try_cast({validated} AS DOUBLE)")


def parse_whole_number(cell: str) -> str:
    """Parse a 64-bit integer from forms such as ``5120.0``, ``005120`` or ``5.12e3``.

    The integer check inspects the digits, so IDs never lose precision through a cast to double.
    """
    trimmed = f"trim({cell})"
    integer_part, fractional_part, exponent = (
        f"regexp_extract({trimmed}, {literal(_NUMBER_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    digit_count = (
        f"length(trim(TRAILING '0' FROM concat({integer_part}, {fractional_part})))"
    )
    return f"""CASE
        WHEN {trimmed} RLIKE '^[0-9]++\\\\z' THEN try_cast({trimmed} AS BIGINT)
        WHEN NOT {trimmed} RLIKE {literal(_NUMBER_PATTERN)} THEN NULL
        WHEN {digit_count} = 0 THEN 0L
        WHEN length({integer_part}) + coalesce(try_cast({exponent} AS DOUBLE), 0)
            BETWEEN {digit_count} AND length({trimmed}) + 19
        THEN try_cast(try_cast({trimmed} AS DECIMAL(20,0)) AS BIGINT)
    END"""


def parse_moment(cell: str, date_formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse a ``TIMESTAMP_NTZ`` using the first format that matches the entire trimmed cell."""
    candidates = [
        _parse_by_format(f"trim({cell})", date_format) for date_format in date_formats
    ]
    return f"coalesce({', '.join([*candidates, 'CAST(NULL AS TIMESTAMP_NTZ)'])})"


def _parse_by_format(text: str, date_format: str) -> str:
    """Parse a timestamp by rewriting it in ISO order, independent of session config and time zone."""
    tokens = _DATE_FIELD.split(date_format)
    fields = tokens[1::2]
    separators = "".join(tokens[::2])
    group_refs = {field[0]: f"${index}" for index, field in enumerate(fields, 1)}
    if (
        not (_FIELD_PATTERNS.keys() >= set(fields) and group_refs.keys() >= set("yMd"))
        or len(group_refs) < len(fields)
        or re.search("[a-zA-SU-Y]", separators)
    ):
        supported = ", ".join(_FIELD_PATTERNS)
        raise SettingError(
            f"{date_format!r} needs a year, month and day, and only these: {supported}."
        )
    subpatterns = (
        f"({_FIELD_PATTERNS[token]})" if token in fields else re.escape(token)
        for token in tokens
    )
    pattern = literal(rf"^{''.join(subpatterns)}\z")
    iso_template = "{}-{}-{} {}:{}:{}.{}".format(
        *(group_refs.get(letter, "0") for letter in "yMdHmsS")
    )
    normalized = f"if({text} RLIKE {pattern}, regexp_replace({text}, {pattern}, '{iso_template}'), NULL)"
    return f"try_cast({normalized} AS TIMESTAMP_NTZ)"
