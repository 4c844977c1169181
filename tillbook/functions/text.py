"""Whitespace trimming and column name normalization."""

import re
from string import ascii_lowercase, ascii_uppercase

from tillbook.functions.expressions import literal

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Word boundaries for snake_case: after an acronym, before a capitalised word, or at a space.
WORD_BREAK = "(?<=[A-Z])(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])| "

_NON_ASCII_CAPITAL = r"[\p{IsUppercase}\p{IsTitlecase}&&[^A-Z]]"

# Maps source column names to their names in the data model.
COLUMN_RENAMES = {"invoice_no": "invoice_id", "stock_code": "product_id"}


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace. Blank strings become empty, not null.

    Most strings start and end with a visible ASCII character, and checking for that is much
    cheaper than searching the whitespace list.
    """
    ascii_checks = (
        f"substring(binary({text}), {pos}, 1) BETWEEN X'21' AND X'7E'"
        for pos in (1, -1)
    )
    return f"if({' AND '.join(ascii_checks)}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def normalize_column_name(header: str) -> str:
    """Convert a source header to its model column name, e.g. ``Customer ID`` to ``customer_id``."""
    name = re.sub(WORD_BREAK, "_", header).lower()
    return COLUMN_RENAMES.get(name, name)


def stable_name_of(header: str) -> str:
    """Build the SQL equivalent of ``normalize_column_name``, for headers stored as column values."""
    underscored = f"regexp_replace({header}, {literal(WORD_BREAK)}, '_')"
    # The first call to `lower` in a JVM spends seconds loading Unicode tables, so use it only for
    # headers with non-ASCII capitals.
    ascii_lowered = (
        f"translate({underscored}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    name = f"if({header} RLIKE {literal(_NON_ASCII_CAPITAL)}, lower({underscored}), {ascii_lowered})"
    when_clauses = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, new in COLUMN_RENAMES.items()
    )
    return f"CASE {name} {when_clauses} ELSE {name} END"
