"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. No stage truncates long texts, and each
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from ledgerflow.llm import quality
from ledgerflow.llm.exact_copies import ExactDedupIndex
from ledgerflow.llm.jaccard import JaccardJoin
from ledgerflow.llm.packing import pack
from ledgerflow.llm.pseudonyms import pseudonymize
from ledgerflow.llm.queries import (
    TOKENIZER_FILE,
    get_pseudonym_key,
    read_table,
    vocabulary_path,
)
from ledgerflow.llm.runtime import WIDE_ROW_OPTIONS, freeing_shuffles
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.sources.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, with per-language thresholds calibrated on ``labels``.

    Null and empty texts are dropped. A null language is treated as its own stratum, and duplicate
    rows are kept or dropped together.
    """
    thresholds = quality.calibrate_thresholds(
        quality.measure(docs), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, thresholds)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the highest id.

    Null texts are treated as empty, null ids rank last, and duplicate rows collapse to one.
    """
    return ExactDedupIndex.build(
        docs, str(scratch_folder(spark, "copy-index"))
    ).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each cluster.

    Documents are linked at 75% Jaccard similarity of 5-word shingles. Texts without words never
    match and are kept. Null ids rank last, and duplicate rows collapse to one.
    """
    return JaccardJoin(docs).survivors()


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and adjust ``n_chars`` by the change in text length.

    All rows are kept, including null texts and duplicates.
    """
    if "n_chars" not in docs.columns:
        return pseudonymize(docs, get_pseudonym_key(spark))
    text_length = coalesce(length("text"), lit(0))
    offset_df = docs.withColumn("n_chars", col("n_chars") - text_length)
    pseudonymized_df = pseudonymize(offset_df, get_pseudonym_key(spark))
    return pseudonymized_df.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens and assign each document chunk to a position in a training sequence.

    A text with no tokens yields a row with no bin. Rows with null or duplicate ids are each packed.
    """
    return pack(count_tokens(docs, vocabulary_path(TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to the shared scratch directory and read back. Its
    temporary tables and its input are then deleted, so at most two outputs are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = scratch_folder(spark, name)
        with scratch_scope(), freeing_shuffles(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").options(**WIDE_ROW_OPTIONS).parquet(
                str(output_dir)
            )
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(result.schema).parquet(str(output_dir))
        previous_dir = output_dir
    return docs
