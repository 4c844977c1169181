"""Small test corpora. All text is synthetic, including the toxic and low-quality examples."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOXIC_WORDS = ["grubnik", "snorfle", "blaggart", "Würgling"]

# Extra column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    score kept predicted spans content metadata digest draw key rank first copies leader bucket
    fingerprint component_id n_links ids n_tokens piece start length offset row given license dice
    matches whole words passage own known one at word found x id vector norm size node input_0
""".split()

_SYLLABLES = ["ba", "ko", "mi", "ru", "ten", "sol", "vé", "ña", "dri", "ost"]
_WORDS = ["the", "of", "and", "a"] * 60 + [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "s", "ly", "tion")
]


def prose(rng: random.Random, words: int) -> str:
    """Generate sentences and lines of synthetic words."""
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return "".join(
        rng.choice(_WORDS) + rng.choice(separators) for _ in range(words)
    ).capitalize()


def junk(rng: random.Random, words: int) -> str:
    """Generate one long low-quality line: a navigation menu, all-caps text or repeated words."""
    sampled = rng.choices(_WORDS, k=words)
    variants = [
        " | ".join(sampled),
        "!! ".join(sampled).upper(),
        " ".join(sorted(sampled[:4] * words)),
    ]
    return rng.choice(variants)


def insulting(rng: random.Random, words: int) -> str:
    """Generate prose with a few toxic words inserted at random positions."""
    tokens = prose(rng, words).split(" ")
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "Two  Words ",
    "  leading and   inner spaces   \n\n tabs\t\x0b\x0c\x1c\x85 ",
    "it's <|endoftext|> they'll  're <s> 12345 3.14 ?!",
    "ÀÉÎ İstanbul ß 漢字かな 📦 👩‍👩‍👧 é \U0010ffff \0 nul",
    "a" * 3000,
    "=" * 700 + " " * 300 + "-" * 99,
    prose(random.Random(0), 40_000),
]
# Each edge-case text with a unique id, then a duplicate row, a duplicate id and two null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (4, "other"),
    (None, "x"),
    (None, "no id"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with some null metadata and conflicting columns."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    docs = spark.createDataFrame(table).selectExpr(
        "*",
        "if(doc_id % 7 = 3, NULL, 'en') AS lang",
        "if(doc_id % 5 = 4, NULL, concat('site', doc_id % 3)) AS source",
        "if(doc_id % 11 = 5, NULL, CAST(length(text) AS BIGINT)) AS n_chars",
    )
    return with_conflicting_columns(docs)


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector, label) rows, with conflicting columns."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    records = [dict(zip(types, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(types))
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_input_rows(data_dir: str, table_name: str) -> dict[int, dict]:
    """Read an input table into a dict of rows keyed by the first column."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def per_class_recall(outcomes: Iterable[tuple[int, int]]) -> tuple[float, float]:
    """Compute the recall of classes 0 and 1 from (label, prediction) pairs."""
    counts = Counter(outcomes)
    return tuple(
        counts[label, label] / (counts[label, 0] + counts[label, 1]) for label in (0, 1)
    )
