"""Quality rules with thresholds calibrated to bound the false rejection rate in every stratum.

The rule thresholds form a fixed grid of levels from lenient to strict, independent of the labels.
Labelled documents are the holdout set. In each stratum, a level is *certified* if the exact
binomial (Clopper-Pearson) upper bound on its false rejection rate is within the allowed risk.
Fixed-sequence testing stops at the first failing level, so levels need no multiple-testing
correction, and the error probability is split across strata (Bonferroni). The bounds of all
certified levels therefore hold simultaneously, and any of them may be selected. This is the
"Learn then Test" procedure (Angelopoulos et al., 2021).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.arrays import to_record_batch, iter_tuples
from ledgerflow.llm.documents import sanitize_utf8
from ledgerflow.llm.runtime import prepare_workers, store, materialize_with_metric
from ledgerflow.llm.text_signals import SIGNALS, text_signals
from ledgerflow.operators.joins import salted_join

LEVELS = range(1, 11)

# Failure condition of the base rule, which always applies and is not calibrated.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_THRESHOLD_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "level": pa.int32(),
        "risk_bound": pa.float64(),
        "n_good": pa.int64(),
        "n_good_rejected": pa.int64(),
        "n_bad_rejected": pa.int64(),
    }
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text if ``score``, a SQL expression over its signals, exceeds a level's cutoff."""

    name: str
    score: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for ``level``, or null for level 0."""
        step = (self.lenient - self.strict) / (len(LEVELS) - 1)
        return when(level > 0, self.lenient - (level - 1) * step)

    def rejects(self, level: Column) -> Column:
        """Return a boolean column that is true where a text fails this rule at ``level``."""
        return coalesce(expr(self.score) > self.cutoff(level), lit(False))


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.1),
    QualityRule("shouting", "try_divide(n_upper_words, n_words)", 0.9, 0.3),
    QualityRule("stuttering", "try_divide(n_echo_words, n_words)", 0.65, 0.2),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.45),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 65.0, 20.0),
)


def measure(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash`` and the ``SIGNALS`` counts for each row.

    All counts are 0 for null or empty text, and long texts are not truncated. A null stratum
    becomes the empty string. Returns one row per input row; other columns are ignored.
    """
    return _with_signals(documents, stratum).drop("document")


def calibrate_thresholds(
    signals_df: DataFrame,
    labels: DataFrame,
    max_risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the selected ``level``, ``risk_bound`` and holdout counts per labelled stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). With probability
    ``confidence``, no stratum's level rejects more than ``max_risk`` of the good texts that pass
    the base rule, provided the labelled texts are a random sample of them. The certified level
    with the fewest holdout errors is selected, taking the middle one on ties. A stratum with too
    few labels gets level 0, which rejects nothing.

    Duplicate texts are not independent samples, so they count once. A text with conflicting labels
    is treated as good. Null labels and labels with null or unknown ids are ignored. The result is
    empty if there are no labels.
    """
    if not (0 < max_risk < 1 and 0 < confidence < 1):
        raise ValueError("max_risk and confidence must lie between 0 and 1")
    prepare_workers(signals_df.sparkSession)
    labels_by_doc = labels.where("quality IN (0, 1)").groupBy("doc_id")
    levels_passed = sum(
        (~greatest(lit(False), *(rule.rejects(lit(level)) for rule in rules))).cast(
            "int"
        )
        for level in LEVELS
    )
    holdout_df = (
        signals_df.where(f"NOT ({BASE_FAILED})")
        .withColumn("passed", levels_passed)
        .join(labels_by_doc.agg(expr("max(quality) = 1 AS is_good")), "doc_id")
        .groupBy("stratum", "text_hash", "passed")
        .agg(expr("max(is_good) AS is_good"))
    )

    def count_rejections(condition: str) -> Column:
        return array(
            *(expr(f"count_if({condition} AND passed < {level})") for level in LEVELS)
        )

    counts_df, n_strata = materialize_with_metric(
        holdout_df.groupBy("stratum").agg(
            count_if("is_good").alias("n_good"),
            count_rejections("is_good").alias("good_rejected"),
            count_rejections("NOT is_good").alias("bad_rejected"),
        )
    )
    choose_fn = partial(
        _choose_levels, max_risk=max_risk, error=(1 - confidence) / max(n_strata, 1)
    )
    return store(counts_df.mapInArrow(choose_fn, from_arrow_schema(_THRESHOLD_SCHEMA)))


def evaluate_rules(
    signals_df: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules``, ``kept``, ``level`` and ``risk_bound`` columns.

    A score equal to its cutoff passes. A stratum without thresholds defaults to level 0, and null
    or empty text fails the base rule. Returns one row per input row, even for null or duplicate
    ids.
    """
    levels_df = thresholds.select("stratum", "level", "risk_bound")
    failed_rules = (when(rule.rejects(col("level")), rule.name) for rule in rules)
    return (
        salted_join(signals_df, levels_df, ["stratum"], "left")
        .fillna({"level": 0, "risk_bound": 0.0})
        .withColumn("base_failed", expr(BASE_FAILED))
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def filter_by_quality(
    documents: DataFrame,
    thresholds: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_rules`, preserving all input columns."""
    evaluated_df = evaluate_rules(_with_signals(documents, stratum), thresholds, rules)
    return evaluated_df.where("kept").select("document.*")


def binomial_upper_bound(failures: int, trials: int, error: float) -> float:
    """Return the Clopper-Pearson upper bound on the failure rate at confidence ``1 - error``."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_coeffs + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > error else (low, rate)
    return high


def choose_level(
    n_good: int,
    good_rejected: list[int],
    bad_rejected: list[int],
    max_risk: float,
    error: float,
) -> tuple[int, float]:
    """Return a stratum's best certified level and its risk bound, given rejections per level."""
    bounds = (
        binomial_upper_bound(n_rejected, n_good, error) for n_rejected in good_rejected
    )
    certified_bounds = [0.0, *takewhile(lambda bound: bound <= max_risk, bounds)]
    gains = np.array([0, *np.subtract(bad_rejected, good_rejected)])[
        : len(certified_bounds)
    ]
    best_levels = np.flatnonzero(gains == gains.max())
    level = int(best_levels[(len(best_levels) - 1) // 2])
    return level, certified_bounds[level]


def _choose_levels(
    tallies: Iterable[pa.RecordBatch], max_risk: float, error: float
) -> Iterator[pa.RecordBatch]:
    for batch in tallies:
        rows = []
        for stratum, n_good, good_rejected, bad_rejected in iter_tuples([batch]):
            level, bound = choose_level(
                n_good, good_rejected, bad_rejected, max_risk, error
            )
            rows.append(
                (
                    stratum,
                    level,
                    bound,
                    n_good,
                    [0, *good_rejected][level],
                    [0, *bad_rejected][level],
                )
            )
        yield to_record_batch(rows, _THRESHOLD_SCHEMA)


def _with_signals(documents: DataFrame, stratum: str) -> DataFrame:
    prepare_workers(documents.sparkSession)
    signals_udf = arrow_udf(text_signals, ", ".join(f"{name} long" for name in SIGNALS))
    return documents.select(
        struct("*").alias("document"),
        coalesce(col(stratum).cast("string"), lit("")).alias("stratum"),
        # Nondeterministic, so the optimizer won't duplicate the UDF in every filter on its fields.
        signals_udf.asNondeterministic()(sanitize_utf8()).alias("signals"),
    ).selectExpr(
        "document.doc_id",
        "stratum",
        "xxhash64(document.text) AS text_hash",
        "signals.*",
        "document",
    )
