"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from ledgerflow.llm.components import label_components
from ledgerflow.llm.jaccard import JaccardJoin
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_ids


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1))
    return frozenset(tuple(words[start : start + width]) for start in starts) - {()}


def brute_force_components(rows, width=5, threshold_percent=75):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    edges = set()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            edges.add(frozenset([left, right]))
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return edges, Counter(
        (
            doc_id,
            len(shingle_set),
            min({rows[i][0] for i in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, _), shingle_set, component in zip(
            rows, shingle_sets, components, strict=True
        )
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate texts through small random edits, many with a shared passage."""
    rng = Random(seed)
    texts = [prose(seed + n, 15 + 20 * n).split() for n in range(4)]
    for _ in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            inserted = rng.choices("xyz", k=rng.randrange(3))
            words[position : position + rng.randrange(2)] = inserted
        texts.append(words)
    return [
        " ".join(words) + f" {prose(99, 12)}" * (n % 3 == 0)
        for n, words in enumerate(texts)
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 88)])
def test_finds_all_similar_pairs_near_threshold(spark, as_if_large, width, percent):
    rows = list(enumerate(generate_near_duplicates(width)))
    join = JaccardJoin(
        documents(spark, rows), width, percent / 100, 3, slice_entries=400
    )
    expected_edges, expected_components = brute_force_components(rows, width, percent)
    assert to_multiset(join.components()) == expected_components

    shingle_sets = [shingles(text, width) for _, text in rows]
    actual_edges = [
        frozenset([shingle_sets[left], shingle_sets[right]])
        for left, right, _ in join.links().collect()
    ]
    assert Counter(actual_edges) == Counter(
        edge for edge in expected_edges if len(edge) == 2
    )
    assert to_multiset(join.membership()) == Counter(
        (i, shingle_sets.index(shingle_set))
        for i, shingle_set in enumerate(shingle_sets)
    )


def test_connects_large_clusters_without_verifying_all_pairs(spark, monkeypatch):
    words = prose(1, 120).split()
    texts = [
        " ".join([*words[:60], f"family{n % 12}", *words[60:], str(n)])
        for n in range(3000)
    ]
    excerpts = [" ".join(words[start : start + 6]) for start in range(115)]
    pair_counts = []
    original_verify = JaccardJoin._linked

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_linked", count_and_verify)
    components = JaccardJoin(documents(spark, enumerate(texts + excerpts))).components()
    assert to_multiset(components.select("component_size")) == Counter(
        {(3000,): 3000, (1,): 115}
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = prose(1, 104).split()
    long_text = prose(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "two words more",
        "É",
        "é",
        long_text,
        f"{long_text} END",
    ]
    texts += [
        " ".join(part)
        for part in (words, words[:79], words[26:], words[::-1], words[::2])
    ]
    rows = with_edge_case_ids(texts)
    df = documents(spark, rows)
    join, (_, expected_components) = JaccardJoin(df), brute_force_components(rows)
    assert to_multiset(join.components()) == expected_components

    deduplicated = to_multiset(join.survivors())
    assert deduplicated <= to_multiset(df) and join.survivors().columns == df.columns
    assert deduplicated.total() == round(
        sum(n / size for (*_, size), n in expected_components.items())
    )
    assert {row[0] for row in deduplicated} == {
        component for _, _, component, _ in expected_components
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert (
        to_multiset(JaccardJoin(documents(spark, rows)).components())
        == brute_force_components(rows)[1]
    )


def test_components_are_merged_across_tasks(spark):
    edges = spark.range(299).filter("id % 100 != 99").selectExpr("id + 1", "id")
    labels = label_components(edges, links_per_task=120)
    assert to_multiset(labels) == Counter(
        (node, node // 100 * 100) for node in range(300)
    )
