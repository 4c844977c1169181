"""Small synthetic test inputs, including intentionally malformed data."""

import csv
import io
import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.model.cleaning import clean_lines
from tillbook.sources.landed import JSON_KEYS


class Line(NamedTuple):
    """A source invoice line whose defaults represent a regular sale."""

    invoice_no: str | None = "1"
    stock_code: str | None = "10001"
    description: str | None = "Mug"
    quantity: int | None = 1
    invoice_date: datetime | None = datetime(2024, 1, 5, 10)
    unit_price: float | None = 10.0
    customer_id: int | None = 1
    country: str | None = "United Kingdom"


_TEXT = pa.string()
_WHOLE = pa.int64()
_MOMENT = pa.timestamp("us")
_LINE_TYPES = (_TEXT, _TEXT, _TEXT, _WHOLE, _MOMENT, pa.float64(), _WHOLE, _TEXT)
_LINE_FIELDS = dict(zip(Line._fields, _LINE_TYPES, strict=True))
_HEADER_FIELDS = {
    name: _LINE_FIELDS[name]
    for name in ("invoice_no", "invoice_date", "customer_id", "country")
}
_REVISED_LINES_TYPE = pa.list_(
    pa.struct(
        {
            name: dtype
            for name, dtype in _LINE_FIELDS.items()
            if name not in _HEADER_FIELDS
        }
    )
)
_SCHEMAS = {
    "invoice_lines": _LINE_FIELDS,
    "invoice_feed": {"message_id": _WHOLE, "sent_at": _MOMENT, **_LINE_FIELDS},
    "invoice_revisions": {
        "revision_id": _WHOLE,
        "revised_at": _MOMENT,
        "revision_kind": _TEXT,
        **_HEADER_FIELDS,
        "new_lines": _REVISED_LINES_TYPE,
    },
    "invoice_sheet_rows": {"row_id": _WHOLE, **dict.fromkeys(_LINE_FIELDS, _TEXT)},
    "invoice_files": {
        "file_id": _WHOLE,
        "file_name": _TEXT,
        "file_format": _TEXT,
        "landed_at": _MOMENT,
        "body": _TEXT,
    },
    "product_costs": {
        "cost_id": _WHOLE,
        "stock_code": _TEXT,
        "valid_from": _MOMENT,
        "unit_cost": pa.float64(),
    },
    "shipping_costs": {
        "charge_id": _WHOLE,
        "invoice_no": _TEXT,
        "billed_at": _MOMENT,
        "amount": pa.float64(),
    },
}

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_STRINGS = [
    None,
    "",
    " \t\N{NO-BREAK SPACE}",
    "NULL",
    "null",
    "N/A",
    '""',
    '"',
    '9" plate, "large"',
    "ends in a backslash\\",
    'back\\"slash',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#1 seller",
    'nul\0"quote\0',
    "\N{IDEOGRAPHIC SPACE}écru \N{PACKAGE}\n",
    "\N{ZERO WIDTH SPACE}not padded",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{PACKAGE}",
    'long, "very"\n' * 600,
]
_PRODUCTS = [None, "", "POST", " 10001", "10001 ", "007", "\N{FULLWIDTH DIGIT ONE}0001"]
_COUNTRIES = [
    None,
    "",
    " ",
    "united kingdom",
    "\tUnited Kingdom ",
    "All",
    "Unknown",
    "Île, d'Or",
]
_CUSTOMERS = [None, None, -3, 0, 2**40, 2**63 - 1, 2**63 - 2]
_PRICES = [
    None,
    0.0,
    -0.0,
    -2.5,
    float("nan"),
    float("inf"),
    0.001,
    0.2,
    5.0,
    5.000001,
    250.0,
]
_NUMBERS = [" 6 ", "6.0", "2.5", ".85", "5.", "-3", "1.2e+01"]
_NUMERIC_CELLS = [None, "", *_NUMBERS, "6d", "1,200", "inf", "1e999"]
_TIMESTAMP_CELLS = [
    None,
    "2024-02-29",
    "2023-02-29",
    " 2011-12-30 10:00 ",
    "2024-03-31T01:30:15",
    "2024-01-01 24:00",
    "12/1/2010 8:26",
    "13/1/2010 8:26",
    "45000",
]


def arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    schema = pa.schema(_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(
    spark: SparkSession, rows: Sequence[tuple], table_name: str = "invoice_lines"
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    table = arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def create_raw_transactions(spark: SparkSession, lines: Sequence[Line]) -> DataFrame:
    """Create a ``raw_transactions`` DataFrame by cleaning the given invoice lines."""
    return clean_lines(create_input_df(spark, lines))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for table_name in _SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, half-penny prices, date gaps and skewed keys."""
    rng = random.Random(seed)
    lines = _generate_edge_case_lines(
        rng, range(150), [*range(0, 90), *range(250, 500)], customers=40
    )
    feed_lines = _generate_edge_case_lines(
        rng, range(140, 200), [-40, 100, 300, *range(495, 520)], customers=50
    )
    feed = [
        (message_id, datetime(2013, 4, 20) + timedelta(hours=rng.randrange(400)), *line)
        for message_id, line in enumerate(feed_lines)
    ]
    return {
        "invoice_lines": lines,
        "invoice_feed": feed + rng.choices(feed, k=60),
        "invoice_revisions": _generate_revisions(rng, lines),
        "invoice_sheet_rows": [
            (row_id, *_generate_text_cells(rng)) for row_id in range(300)
        ],
        "invoice_files": _files(rng),
        "product_costs": _generate_costs(rng, lines, "stock_code"),
        "shipping_costs": (_generate_costs(rng, lines, "invoice_no") * 2)[:-100],
    }


def _generate_edge_case_lines(
    rng: random.Random, invoice_numbers: range, day_offsets: list[int], customers: int
) -> list[Line]:
    def sample_value(default, alternatives: Sequence, default_probability: float = 0.9):
        return (
            default if rng.random() < default_probability else rng.choice(alternatives)
        )

    def sample_timestamp() -> datetime:
        return datetime(2011, 12, 10) + timedelta(
            days=rng.choice(day_offsets), hours=rng.choice([0, 9])
        )

    lines = [Line(invoice_date=datetime(2011, 12, 30, 12))]
    for invoice_number in invoice_numbers:
        prefix = sample_value("", ["C", "C", "C", "c", " C"], 0.7)
        invoice_date = sample_timestamp()
        customer_id = sample_value(
            sample_value(rng.randrange(customers), [7], 0.6), _CUSTOMERS, 0.8
        )
        country = sample_value("United Kingdom", ["France", "Spain", *_COUNTRIES], 0.5)
        for _ in range(120 if invoice_number % 70 == 5 else rng.randint(1, 7)):
            line = Line(
                sample_value(f"{prefix}{invoice_number}", [None, ""], 0.97),
                sample_value(
                    str(10001 + int(rng.expovariate(0.12))),
                    _PRODUCTS + ["10001"] * 20,
                    0.6,
                ),
                sample_value("Mug", EDGE_CASE_STRINGS, 0.4),
                sample_value(
                    rng.randint(1, 3) * (-1 if prefix == "C" else 1),
                    [None, 0, -2, 2, 10**7],
                ),
                sample_value(invoice_date, [None, sample_timestamp()], 0.95),
                sample_value(rng.choice([1.0, 1.0, 1.005, 0.335, 2.5]), _PRICES),
                sample_value(customer_id, _CUSTOMERS, 0.97),
                sample_value(country, _COUNTRIES, 0.95),
            )
            lines += [line] * sample_value(1, [2, 3])
    rng.shuffle(lines)
    return lines


def _generate_revisions(rng: random.Random, lines: list[Line]) -> list[tuple]:
    revisions = []
    for revision_id in rng.sample(range(1000), 80):
        line = rng.choice(lines[:25])
        item = (line.stock_code, line.description, rng.randrange(9), line.unit_price)
        revisions.append(
            (
                revision_id,
                datetime(2013, 5, rng.randint(1, 3)),
                rng.choice(["replace"] * 6 + ["void", "void", "Void", None]),
                rng.choice([line.invoice_no] * 8 + ["unknown", None]),
                line.invoice_date,
                line.customer_id,
                line.country,
                rng.choice([None, [], [item], [item, None, item], [(None,) * 4]]),
            )
        )
    return revisions + rng.choices(revisions, k=10)


def _generate_costs(
    rng: random.Random, lines: list[Line], join_key: str
) -> list[tuple]:
    return [
        (row_id, getattr(line, join_key), line.invoice_date, rng.choice(_PRICES))
        for row_id, line in enumerate(rng.choices(lines, k=200))
    ]


def _generate_text_cells(rng: random.Random) -> list[str | None]:
    return [
        rng.choice([None, "", "1", "2", "C3"]),
        rng.choice(["10001", "10002", *_PRODUCTS]),
        rng.choice(EDGE_CASE_STRINGS),
        rng.choice(_NUMERIC_CELLS),
        rng.choice(_TIMESTAMP_CELLS),
        rng.choice(_NUMERIC_CELLS),
        rng.choice(
            [
                *_NUMERIC_CELLS,
                "005120",
                "9007199254740993",
                "9223372036854775808",
                "guest",
            ]
        ),
        rng.choice(_COUNTRIES),
    ]


def _files(rng: random.Random) -> list[tuple]:
    bodies = [
        ("csv", ""),
        ("csv", BOM + "\r\n\n"),
        ("jsonl", "\n"),
        ("xml", "<lines/>"),
    ]
    bodies += [("csv", _generate_csv_body(rng)) for _ in range(40)]
    bodies += [("jsonl", _generate_json_body(rng)) for _ in range(15)]
    files = [(f"export-{i % 50}", *body) for i, body in enumerate(bodies)]
    files += rng.choices(files, k=12)
    rng.shuffle(files)
    return [
        (file_id, file_name, file_format, datetime(2024, 1, 1), body)
        for file_id, (file_name, file_format, body) in enumerate(files)
    ]


def _generate_csv_body(rng: random.Random) -> str:
    extra_columns = rng.choice(
        [[], [], ["VATCode", 'DÉPÔT "A", Bay2Shelf'], ["", ""], ["Customer ID"]]
    )
    column_order = rng.sample(
        range(8 + len(extra_columns)), 8 + len(extra_columns) - (rng.random() < 0.1)
    )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer, lineterminator=line_ending, quoting=rng.choice([0, csv.QUOTE_ALL])
    )
    buffer.write(rng.choice(["", "", BOM, line_ending, BOM + line_ending]))
    writer.writerow([[*JSON_KEYS, *extra_columns][i] for i in column_order])
    for _ in range(rng.randrange(12)):
        cells = _generate_text_cells(rng) + ["x", ""]
        fields = [cells[i] for i in column_order]
        writer.writerow(
            rng.choice([fields] * 8 + [fields[1:], fields + [""], [""], []])
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _generate_json_body(rng: random.Random) -> str:
    lines = []
    for _ in range(rng.randrange(15)):
        record = dict(zip(JSON_KEYS, _generate_text_cells(rng), strict=True))
        nested = {"Till": {"lanes": [1, -2]}}
        record |= rng.choice([{}, {"Quantity": 3, "UnitPrice": 1.25}, nested])
        sampled_fields = rng.sample(list(record.items()), rng.choice([5, 8, 8]))
        text = json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5)
        truncated = text[: rng.randrange(len(text))]
        lines.append(
            rng.choice(
                [text] * 8 + [text + "\r", truncated, text + text, f"[{text}]", " "]
            )
        )
    return "\n".join(lines)
