"""Filter, deduplicate, tokenize and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory,
from which the classifiers read ``labels``. Input columns outside the document schema are dropped.
Every row is treated as a document, even with a null or duplicate id. Empty input gives empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.expressions import with_columns
from tillbook.llm.packing import assemble_sequences, tokenize_and_split, pack
from tillbook.llm.quality import fit_quality, score_quality
from tillbook.llm.queries import BYTE_BPE, tokenizer_file
from tillbook.llm.simhash import without_near_copies
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.queries.inputs import read_table
from tillbook.session import build_session
from tillbook.storage.scratch import stage_result

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the co-trained classifier. Null and blank texts are always dropped."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, model, DOCUMENT_COLUMNS)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the span tagger flags as toxic. Keep all if none is labelled toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(docs, model, DOCUMENT_COLUMNS)
    return scored_df.filter("predicted = 0").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id per connected component."""
    return without_near_copies(docs.select(DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and assign the pieces to 2048-token sequences."""
    return with_columns(
        pack(tokenize_and_split(docs, tokenizer_file(BYTE_BPE))), ids_crc32="crc32(ids)"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
