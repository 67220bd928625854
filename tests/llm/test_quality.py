"""Tests for quality rule metrics, risk bounds and filtering on synthetic good and bad texts."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from ledgerflow.llm import quality, queries
from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose

SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 100), (40, 41)])
def test_upper_bound_matches_exact_binomial_bound(failures, trials):
    rate = quality.binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)


def test_risk_bound_holds_when_stricter_levels_always_reject_more_bad_documents():
    risks = np.array([0.01, 0.02, 0.03, 0.04, 0.051, 0.052, 0.053, 0.06, 0.08, 0.1])
    draws = (
        np.random.default_rng(0)
        .multinomial(400, np.diff([0, *risks, 1]), 400)
        .cumsum(axis=1)
    )
    bad_rejected = [1000 * level for level in quality.LEVELS]
    levels = np.array(
        [quality.choose_level(400, d[:-1], bad_rejected, 0.05, 0.05)[0] for d in draws]
    )
    assert np.mean(levels > 4) <= 0.05
    assert np.mean(levels >= 2) > 0.8


def test_only_strata_with_sufficient_evidence_get_thresholds(spark, as_if_large):
    def make_stratum(lang, good_texts):
        return [(text, lang, 1) for text in good_texts] + [
            (prose(0, 30).replace(" ", " | "), lang, 0)
        ]

    clean_texts = [prose(seed, 30) for seed in range(150)]
    rows = [
        *make_stratum("many", clean_texts),
        *make_stratum(None, clean_texts),
        # Enough samples for a single test at 5%, but not after correcting for five tests.
        *make_stratum("few", clean_texts[:70]),
        *make_stratum("copies", clean_texts[:1] * 150),
        *make_stratum("capitals", [text.upper() for text in clean_texts]),
    ]
    edge_cases = [
        (None, clean_texts[0], "new"),
        (-1, None, None),
        (-2, "", "many"),
        (0, clean_texts[0], "many"),
    ]
    docs_df = documents(
        spark, [*((i, *row[:2]) for i, row in enumerate(rows)), *edge_cases], SCHEMA
    )
    labels = [
        *((i, row[2]) for i, row in enumerate(rows)),
        (None, 0),
        (1, None),
        (2, 0),
        (9999, 1),
    ]
    thresholds_df = quality.calibrate_thresholds(
        quality.measure(docs_df), documents(spark, labels, LABEL_SCHEMA)
    )

    calibrated = {row.stratum: row for row in thresholds_df.collect() if row.level}
    assert calibrated.keys() == {"many", ""}
    assert calibrated["many"].n_good == 150
    assert calibrated["many"].risk_bound == pytest.approx(1 - 0.01 ** (1 / 150))
    rejected_df = quality.evaluate_rules(
        quality.measure(docs_df), thresholds_df
    ).filter("NOT kept")
    reasons = {row.doc_id: row.failed_rules for row in rejected_df.collect()}
    assert reasons == {150: ["symbols"], 301: ["symbols"], -1: [], -2: []}
    is_kept = col("doc_id").isNull() | ~col("doc_id").isin(*reasons)
    assert to_multiset(
        quality.filter_by_quality(docs_df, thresholds_df)
    ) == to_multiset(docs_df.filter(is_kept))


def test_base_rule_boundaries_without_labels(spark):
    repeated_ngram = "a b c d e x a b c d e "
    texts = [
        *(prose(1, n) for n in (9, 10, 80_000)),
        repeated_ngram + prose(2, 39),
        repeated_ngram + prose(2, 38),
    ]
    metrics_df = quality.measure(
        documents(spark, [(*row, "en") for row in enumerate(texts)], SCHEMA)
    )
    result_df = quality.evaluate_rules(
        metrics_df,
        quality.calibrate_thresholds(metrics_df, documents(spark, [], LABEL_SCHEMA)),
    )
    assert to_multiset(
        result_df.select("n_words", "n_repeat_words", "kept")
    ) == Counter(
        [
            (9, 0, False),
            (10, 0, True),
            (50, 10, True),
            (49, 10, False),
            (80_000, 0, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], SCHEMA)
    thresholds_df = quality.calibrate_thresholds(
        quality.measure(docs_df), documents(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert quality.filter_by_quality(docs_df, thresholds_df).isEmpty()


def test_rule_results_agree_with_holdout_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    metrics_df = quality.measure(queries.read_table(spark, folder, "documents"))
    labels_df = queries.read_table(spark, folder, "labels")
    result_df = quality.evaluate_rules(
        metrics_df,
        quality.calibrate_thresholds(metrics_df, labels_df.filter("doc_id % 2 = 0")),
    )
    holdout_df = result_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = (
        holdout_df.groupBy("quality", "stratum").agg(expr("avg(int(kept))")).collect()
    )
    assert all(
        rate > 0.95 if is_good else rate < 0.1 for is_good, _, rate in pass_rates
    )
