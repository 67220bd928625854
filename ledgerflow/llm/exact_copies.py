"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame APIs.

Each text is hashed to a *key*. The *directory* has one slot per value of the key's leading bits
and maps it to a *bucket*, which is a range of keys. Starting from one bucket, the directory doubles
and oversized buckets split until each fits in a *page*: one Parquet file, written by a single task.
That task resolves hash collisions by chaining the texts of each key and comparing their bytes.

Splitting cannot shrink a bucket that is skewed by duplicates of one text. Such a bucket gets
overflow pages that are deduplicated by separate tasks, and only one representative row per text
and page is merged afterwards.

An insert appends pages to buckets with spare capacity and rewrites only the buckets that split.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    row_number,
    sha2,
    shiftleft,
    struct,
    translate,
    when,
    xxhash64,
)

from ledgerflow.llm.runtime import (
    WIDE_ROW_OPTIONS,
    freeing_shuffles,
    store,
    materialize_with_metric,
)
from ledgerflow.operators.joins import salted_join, union_all
from ledgerflow.operators.skew import get_shuffle_partitions
from ledgerflow.sources.scratch import scratch_scope

# Cap the directory at 2^20 slots of a few integers each so that it can be broadcast. A corpus
# that needs more buckets uses overflow pages instead.
MAX_DEPTH = 20

# Splits allowed per bucket beyond the depth that uniformly distributed keys would need.
_EXTRA_SPLITS = 3

_ENTRY_OVERHEAD_BYTES = 100
_MIN_PAGE_BYTES = 2**16
_BUCKET_COLUMNS = ["depth", "prefix"]


class ExactDedupIndex:
    """An exact deduplication index with one folder per *generation*: the build, then each insert.

    Texts are duplicates if their bytes match after lowercasing A-Z.

    Null text is treated as empty, and long texts are compared in full. Among duplicates, the row
    with the highest id is kept, with null ids ranked last; ties keep exactly one row. Every row is
    counted, including repeated rows. Empty input gives empty results, and extra input columns never
    collide with internal ones.
    """

    def __init__(self, spark: SparkSession, *folders: str) -> None:
        self.folders = folders
        self.directory = spark.read.parquet(f"{folders[-1]}/directory")
        generations = [spark.read.parquet(f"{folder}/pages") for folder in folders]
        self.entries = (
            _live(generations, self.directory) if folders[1:] else generations[0]
        )

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str,
        page_bytes: int = 64 * 2**20,
        key_bits: int = 64,
    ) -> ExactDedupIndex:
        """Build an index of the documents in a shared folder that does not already contain one.

        Pages hold up to roughly ``page_bytes``, or less if that size would leave shuffle partitions
        idle. Lowering ``key_bits`` causes more hash collisions but never changes the results.
        """
        keyed_df = _with_hash_key(documents, key_bits)
        _write_pages(
            keyed_df, _write_directory(keyed_df, folder, page_bytes, key_bits), folder
        )
        return cls(documents.sparkSession, folder)

    def insert(self, documents: DataFrame, folder: str) -> ExactDedupIndex:
        """Add documents with the same schema and return a new index equivalent to a full rebuild.

        All output goes to a new shared folder, so this index is unchanged even if the insert
        fails. Inserts are not idempotent: reinserted rows are counted again.
        """
        page_bytes, key_bits = self.directory.select("page_bytes", "key_bits").first()
        keyed_df = _with_hash_key(documents, key_bits)
        directory = _write_directory(keyed_df, folder, page_bytes, key_bits, self)
        split_slots = directory.filter(col("since") == len(self.folders)).select("slot")
        rewrite_df = self.entries.withColumn(
            "slot", _directory_slot(_get_global_depth(directory))
        )
        rewrite_df = _entries_to_rows(rewrite_df.join(broadcast(split_slots), "slot"))
        _write_pages(rewrite_df.unionByName(keyed_df), directory, folder)
        return ExactDedupIndex(documents.sparkSession, *self.folders, folder)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row."""
        return self._settled().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents in their original schema, read from the pages."""
        return self._settled().filter("kept").select("document.*")

    def _settled(self) -> DataFrame:
        """Return all entries, merging duplicate groups across each bucket's overflow pages."""
        overflow_df = self.entries.filter("overflows")
        duplicate_window = Window.partitionBy("key", _normalise_text("document.text"))
        representatives = overflow_df.filter("kept").select(
            "page",
            "key",
            "link",
            F.max("keep_id").over(duplicate_window).alias("keep_id"),
            F.sum("group_size").over(duplicate_window).alias("group_size"),
            max_by("page", struct("keep_id", "page"))
            .over(duplicate_window)
            .alias("winning_page"),
        )
        merged_df = (
            overflow_df.drop("keep_id", "group_size")
            .join(representatives, ["page", "key", "link"])
            .withColumn("kept", expr("kept AND page = winning_page"))
        )
        return union_all([self.entries.filter("NOT overflows"), merged_df])


def _normalise_text(column: str) -> Column:
    """Lowercase A-Z and cast to binary, using the much faster ``lower`` for ASCII-only text."""
    text = coalesce(column, lit(""))
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(translated).cast("binary")


def _directory_slot(depth: int) -> Column:
    return expr(
        f"shiftright(shiftrightunsigned(key, {64 - MAX_DEPTH}), {MAX_DEPTH - depth})"
    )


def _get_global_depth(directory: DataFrame) -> int:
    return directory.selectExpr("max(depth)").first()[0]


def _with_hash_key(documents: DataFrame, key_bits: int) -> DataFrame:
    key = shiftleft(xxhash64(_normalise_text("text")), 64 - key_bits)
    return documents.select(key.alias("key"), struct("*").alias("document"))


def _write_directory(
    keyed_df: DataFrame,
    folder: str,
    page_bytes: int,
    key_bits: int,
    base_index: ExactDedupIndex | None = None,
) -> DataFrame:
    """Write the bytes added per slot at ``MAX_DEPTH``, then a directory sized for all the data."""
    spark = keyed_df.sparkSession
    load_expr = f"sum(coalesce(octet_length(document.text), 0) + {_ENTRY_OVERHEAD_BYTES}) AS load"
    keyed_df.groupBy(_directory_slot(MAX_DEPTH).alias("slot")).agg(
        expr(load_expr)
    ).write.parquet(f"{folder}/loads")
    slot_loads = union_all(
        spark.read.parquet(f"{path}/loads").withColumn("is_new", lit(path == folder))
        for path in (*(base_index.folders if base_index else ()), folder)
    )
    settings = {"page_bytes": lit(page_bytes), "key_bits": lit(key_bits)}
    with scratch_scope():
        directory = _grow_directory(slot_loads, page_bytes, base_index)
        directory.withColumns(settings).write.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory")


def _write_pages(keyed_df: DataFrame, directory: DataFrame, folder: str) -> None:
    with freeing_shuffles(keyed_df.sparkSession):
        entries = _build_collision_chains(_partition_by_page(keyed_df, directory))
        entries.write.options(**WIDE_ROW_OPTIONS).parquet(f"{folder}/pages")


def _grow_directory(
    slot_loads: DataFrame, page_bytes: int, base_index: ExactDedupIndex | None
) -> DataFrame:
    """Map each ``slot`` to its bucket's local ``depth``, key ``prefix`` and newly allocated pages.

    A bucket's entries are stored in the pages of generation ``since`` and all later generations.
    """
    (total_bytes,) = slot_loads.selectExpr("coalesce(sum(load), 0)").first()
    bytes_per_partition = total_bytes // get_shuffle_partitions(slot_loads.sparkSession)
    capacity = min(page_bytes, max(bytes_per_partition, _MIN_PAGE_BYTES))
    max_depth = min(
        ceil(log2(max(total_bytes / capacity, 1))) + _EXTRA_SPLITS, MAX_DEPTH
    )
    oversized, global_depth = materialize_with_metric(
        slot_loads.selectExpr("*", f"explode(sequence(0, {max_depth})) AS depth")
        .groupBy("depth", expr(f"shiftright(slot, {MAX_DEPTH} - depth) AS prefix"))
        .agg(
            expr(f"ceil(sum(load) / {capacity}) AS pages"),
            expr(f"ceil(sum(load) FILTER (WHERE is_new) / {capacity}) AS added_pages"),
        )
        .filter("pages > 1"),
        f"least(coalesce(max(depth) + 1, 0), {max_depth})",
    )

    split_buckets = oversized.select(_BUCKET_COLUMNS)
    buckets = oversized.withColumn("since", expr("int(NULL)"))
    if base_index:
        # Preserve existing splits, even if the page capacity has since increased.
        base_buckets = base_index.directory.select(*_BUCKET_COLUMNS, "since").distinct()
        ancestors = base_buckets.selectExpr(
            "*", "explode(sequence(0, depth)) AS up"
        ).filter("up > 0")
        split_buckets = split_buckets.union(
            ancestors.selectExpr("depth - up", "shiftright(prefix, up)")
        )
        split_buckets = store(split_buckets.distinct())
        buckets = oversized.join(base_buckets, _BUCKET_COLUMNS, "full")
        global_depth = max(global_depth, _get_global_depth(base_index.directory))
    first_slot_pages_expr = (
        f"IF(slot = shiftleft(prefix, {global_depth} - depth), pages, 0)"
    )
    return (
        _double_directory(split_buckets, global_depth)
        .join(buckets, _BUCKET_COLUMNS, "left")
        .selectExpr(
            "slot",
            *_BUCKET_COLUMNS,
            "coalesce(IF(since IS NULL, pages, added_pages), 1) AS pages",
            f"coalesce(since, {len(base_index.folders) if base_index else 0}) AS since",
        )
        .selectExpr(
            "*",
            f"sum({first_slot_pages_expr}) OVER (ORDER BY slot) - pages AS first_page",
        )
    )


def _double_directory(split_buckets: DataFrame, global_depth: int) -> DataFrame:
    """Repeatedly double a one-slot directory. Child slots share a bucket unless it splits."""
    directory = split_buckets.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "id AS slot", "int(id) AS depth", "id AS prefix"
    )
    for _ in range(global_depth):
        directory = (
            directory.join(
                split_buckets.withColumn("splits", lit(True)), _BUCKET_COLUMNS, "left"
            )
            .withColumn("slot", expr("explode(array(2 * slot, 2 * slot + 1))"))
            .selectExpr(
                "slot",
                "IF(splits, depth + 1, depth) AS depth",
                "IF(splits, slot, prefix) AS prefix",
            )
        )
    return directory


def _live(generations: list[DataFrame], directory: DataFrame) -> DataFrame:
    """Return entries not superseded by a split, setting ``overflows`` for keys that span pages."""
    entries = (
        union_all(
            pages.withColumn("page", col("page") + lit(generation << 32))
            for generation, pages in enumerate(generations)
        )
        .withColumn("slot", _directory_slot(_get_global_depth(directory)))
        .join(broadcast(directory.select("slot", "since")), "slot")
        .filter("shiftright(page, 32) >= since")
        .drop("slot", "since", "overflows")
    )
    overflow_flags = entries.groupBy("key").agg(
        expr("min(page) < max(page) AS overflows")
    )
    flagged_df = salted_join(
        entries, store(overflow_flags.filter("overflows")), ["key"], "left"
    )
    return flagged_df.fillna({"overflows": False})


def _entries_to_rows(entries: DataFrame) -> DataFrame:
    """Convert entries back to keyed rows for repartitioning.

    A dropped duplicate can never be kept later, so it reuses its representative's document.
    """
    join_keys = ["page", "key", "link"]
    representatives = entries.filter("kept").select(*join_keys, "document")
    document = col("document").withField("doc_id", col("doc_id")).alias("document")
    return (
        entries.select(*join_keys, "doc_id")
        .join(representatives, join_keys)
        .select("key", document)
    )


def _partition_by_page(keyed_df: DataFrame, directory: DataFrame) -> DataFrame:
    """Repartition by page, salting with the partition id to spread duplicates that share an id."""
    global_depth, num_pages = directory.selectExpr(
        "max(depth)", "max(first_page + pages)"
    ).first()
    page_expr = (
        "int(first_page + pmod(xxhash64(document.doc_id, spark_partition_id()), pages))"
    )
    return (
        keyed_df.withColumn("slot", _directory_slot(global_depth))
        .join(broadcast(directory), "slot", "left")
        .selectExpr(f"{page_expr} AS page", "pages > 1 AS overflows", "key", "document")
        .repartitionById(num_pages, "page")
    )


def _build_collision_chains(paged_df: DataFrame) -> DataFrame:
    """Number each key's distinct texts as ``link``, keeping one document per text and page."""
    chain_window = Window.partitionBy("key", "page").orderBy("bytes")
    duplicate_window = Window.partitionBy("key", "page", "bytes").orderBy(
        desc("doc_id")
    )
    group_window = duplicate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        paged_df.select(
            "*", "document.doc_id", _normalise_text("document.text").alias("bytes")
        )
        .withColumns(
            {
                "keep_id": F.max("doc_id").over(group_window),
                "group_size": count("*").over(group_window),
                "kept": row_number().over(duplicate_window) == 1,
            }
        )
        .withColumn("link", dense_rank().over(chain_window))
        .withColumns(
            {
                "text_sha256": sha2("bytes", 256),
                "document": expr("IF(kept, document, NULL)"),
            }
        )
        .drop("bytes")
    )
