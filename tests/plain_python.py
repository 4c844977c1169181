"""Plain Python reference parsers for landed files, used to verify the Spark jobs."""

import csv
import io
import json
import math
import re
from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from tests.samples import BOM
from tillbook.functions.text import normalize_column_name
from tillbook.schemas import LINE_COLUMNS
from tillbook.sources.landed import JSON_KEYS


class ParseResult(NamedTuple):
    """Parsed lines, rejected record count and file-level rejection flag for one file."""

    lines: list[tuple]
    rejected_records: int = 0
    rejected_whole: bool = False


def csv_rows(body: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(body.removeprefix(BOM), newline=""))
        if row
    ]


def parse_file(file_format: str, body: str) -> ParseResult:
    parser = {"csv": _parse_csv, "jsonl": _parse_json}.get(file_format)
    return parser(body) if parser else ParseResult([], rejected_whole=True)


def _parse_csv(body: str) -> ParseResult:
    header, *records = csv_rows(body) or [[]]
    column_names = [normalize_column_name(name) for name in header]
    if any(column_names.count(column) != 1 for column in LINE_COLUMNS):
        return ParseResult([], rejected_whole=True)
    valid_rows = [
        dict(zip(column_names, row, strict=True))
        for row in records
        if len(row) == len(column_names)
    ]
    lines = [
        _cast_fields(*(row[column] or None for column in LINE_COLUMNS))
        for row in valid_rows
    ]
    return ParseResult(lines, len(records) - len(lines))


def _parse_json(body: str) -> ParseResult:
    records = [line for line in body.split("\n") if line.strip()]
    lines = []
    for record in records:
        try:
            value = json.loads(
                record, parse_int=str, parse_float=str, parse_constant=int
            )
        except ValueError:
            continue
        if isinstance(value, dict):
            lines.append(_cast_fields(*map(value.get, JSON_KEYS)))
    return ParseResult(lines, len(records) - len(lines))


def _cast_fields(
    invoice_no,
    stock_code,
    description,
    quantity,
    invoice_date,
    unit_price,
    customer_id,
    country,
) -> tuple:
    parsed_id = _parse_decimal(customer_id)
    is_valid_id = (
        parsed_id is not None
        and -(2**63) <= parsed_id < 2**63
        and parsed_id == int(parsed_id)
    )
    return (
        invoice_no,
        stock_code,
        description and description.strip(),
        _parse_finite_float(quantity),
        _parse_timestamp((invoice_date or "").strip(" ")),
        _parse_finite_float(unit_price),
        int(parsed_id) if is_valid_id else None,
        country and country.strip(),
    )


def _parse_decimal(text: str | None) -> Decimal | None:
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    )
    return Decimal(text) if is_number else None


def _parse_finite_float(text: str | None) -> float | None:
    number = _parse_decimal(text)
    return (
        float(number) if number is not None and math.isfinite(float(number)) else None
    )


def _parse_timestamp(text: str) -> datetime | None:
    with suppress(ValueError):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d)?)?", text, re.ASCII
        ):
            return datetime.fromisoformat(text)
        if re.fullmatch(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", text, re.ASCII):
            return datetime.strptime(text, "%m/%d/%Y %H:%M")
    return None
