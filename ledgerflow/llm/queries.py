"""Queries that run each corpus operator with production settings on ``<table>.parquet`` files.

The input folder holds the ``documents``, ``labels`` and ``pages`` tables. Vocabulary files are read
from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
import warnings
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from ledgerflow.llm import byte_bpe, quality, warc
from ledgerflow.llm.exact_copies import ExactDedupIndex
from ledgerflow.llm.jaccard import JaccardJoin
from ledgerflow.llm.main_text import extract_main_text, fit_classifier
from ledgerflow.llm.packing import pack
from ledgerflow.llm.pseudonyms import pseudonymize
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.runtime import store
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.sources.scratch import scratch_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PASSAGE_WORDS = 51

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.ledgerflow.pseudonyms.secret"
_DEMO_KEY = "a public key that is only fit for demonstrations"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's secret key, or warn and fall back to the insecure demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        message = f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms"
        warnings.warn(message, stacklevel=2)
        key = _DEMO_KEY
    return key.encode()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarize the result per document.

    ``n_passage_bytes`` counts the bytes in repeated passages of over 50 words, removed or not.
    """
    documents = read_table(spark, folder, "documents")
    return remove_repeats(documents, passage_words=PASSAGE_WORDS).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (n, span) -> n + span.stop - span.start) AS n_passage_bytes",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded_df = byte_bpe.encode(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode(encoded_df, ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back one record per page."""
    archive_dir = str(scratch_folder(spark, "archives"))
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.list_records(warc.read_chunks(spark, archive_dir))


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the pseudonym spans."""
    texts_df = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymized_df = pseudonymize(
        texts_df, get_pseudonym_key(spark), spans="pseudonyms"
    )
    return pseudonymized_df.withColumn("n_pseudonyms", size("pseudonyms").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and rule results, calibrated per language."""
    signals_df = store(quality.measure(read_table(spark, folder, "documents")))
    thresholds = quality.calibrate_thresholds(
        signals_df, read_table(spark, folder, "labels")
    )
    return quality.evaluate_rules(signals_df, thresholds).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "stratum",
        "level",
        "risk_bound",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a training sequence of 512 to 8,192 tokens."""
    return pack(token_counts(spark, folder, tokenizer_dir))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 0.75 on 5-word shingles)."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's text without boilerplate, using a classifier fitted on the same pages."""
    pages = read_table(spark, folder, "pages")
    extracted_df = extract_main_text(pages, fit_classifier(pages))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    texts_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return ExactDedupIndex.build(
        texts_df, str(scratch_folder(spark, "copy-index"))
    ).groups()


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context length."""
    documents = read_table(spark, folder, "documents")
    counts_df = count_tokens(documents, vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
