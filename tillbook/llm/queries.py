"""Queries that run the corpus operators on a data directory, with reference SQL to test some.

The queries read the ``documents``, ``labels`` and ``embeddings`` tables. Tokenizer files are loaded
from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import with_columns
from tillbook.llm.embedding_dedup import embedding_groups
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.lm_scoring import fit_masked_model, score_pseudo_likelihood
from tillbook.llm.packing import tokenize_and_split, pack
from tillbook.llm.quality import fit_quality, score_quality
from tillbook.llm.sentence_pieces import encode_documents
from tillbook.llm.sharding import assign_shards, write_shards
from tillbook.llm.simhash import simhash_groups
from tillbook.llm.top_k import top_k
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.queries.inputs import read_table
from tillbook.storage.scratch import scratch_folder

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
SHARDS = range(64)
# Holdout set: these labels are excluded from toxicity training so they can be used for evaluation.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def tokenizer_file(filename: str) -> str:
    """Return the path of a tokenizer file on the driver."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, and its ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read back each document's slot and shard."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return write_shards(sharded_df, f"{scratch_folder(spark)}/shards").select(
        "doc_id", "slot", "shard"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's placement and checksum."""
    pieces_df = tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE)
    )
    return pack(with_columns(pieces_df, ids_crc32="crc32(ids)").drop("ids"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_BPE)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    )
    scored_df = with_columns(score_toxicity(docs, model), held_out=HELD_OUT)
    return scored_df.select("doc_id", "held_out", "score", "predicted", "spans")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine 0.93."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching passages."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked model trained on all documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, fit_masked_model(docs))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance up to 3."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by inner product for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"))


NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query.vec_id AS query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id))::INT AS rank,
    other.vec_id, score
FROM whole query JOIN whole other ON other.vec_id <> query.vec_id,
    LATERAL (SELECT list_dot_product(query.vector, other.vector)::BIGINT AS score)
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10"""
