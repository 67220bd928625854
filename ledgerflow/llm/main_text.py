"""Extract the main text of web pages using a minimum cut over their blocks.

A logistic classifier scores each block with its log-odds of being content. The scores become edge
capacities from the source (content) or to the sink (boilerplate). Edges between adjacent blocks and
between DOM siblings penalize giving them different labels. The minimum cut is the most probable
labelling of the whole page. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from ledgerflow.llm.documents import sanitize_utf8
from ledgerflow.llm.html_blocks import split_blocks
from ledgerflow.llm.min_cut import source_side
from ledgerflow.llm.runtime import prepare_workers


class Feature(NamedTuple):
    """A classifier feature: a SQL expression over ``block`` and its prior weight."""

    sql: str
    prior: float


_NOTICE_PATTERN = "(?i)©|all rights reserved|uses? cookies|privacy policy"
_AD_LABEL_PATTERN = "(?i)^(advertisement|sponsored( content| links?)?)$"

FEATURES = {
    "bias": Feature("1", -4.0),
    "length": Feature("ln(1 + length(block.text))", 0.5),
    "links": Feature("block.link_share * block.link_share", -7.0),
    "paragraph": Feature("block.tag IN ('p', 'pre', 'blockquote')", 0.5),
    "title": Feature("block.tag = 'h1'", 3.0),
    "sentence": Feature("right(block.text, 1) IN ('.', '!', '?', '。')", 0.3),
    "notice": Feature(
        f"length(block.text) < 200 AND block.text RLIKE '{_NOTICE_PATTERN}'", -3.0
    ),
    "core": Feature("block.in_core", 3.5),
}

# Training labels come from the markup, so markup signals have fixed weights and are added after
# classification. Explicit boilerplate markup outweighs the classifier and all neighbours combined.
_MAX_LOG_ODDS = 8
_MARKUP_LOG_ODDS = f"""CASE
    WHEN block.in_furniture OR block.text RLIKE '{_AD_LABEL_PATTERN}' THEN -15
    WHEN block.in_article THEN 4.5
    WHEN block.has_article THEN -7
    WHEN block.in_content THEN 1
    ELSE 0 END"""

# Capacities are log-odds scaled by 100. The capacity between adjacent blocks halves for each unit
# of DOM tree distance beyond 2, the distance between siblings.
_UNIT = 100
_NEIGHBOUR_CAPACITY = 100
_SIBLING_CAPACITY = 50

_BLOCK_LIST_TYPE = pa.list_(
    pa.struct(
        {"text": pa.string(), "tag": pa.string(), "link_share": pa.float64()}
        | dict.fromkeys(["parent", "steps"], pa.int32())
        | dict.fromkeys(
            ["in_furniture", "in_article", "in_content", "in_core"], pa.bool_()
        )
        | {"has_article": pa.bool_()}
    )
)


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, one block per line.

    ``weights`` come from :func:`fit_classifier` and default to the priors. Character references
    are decoded, and whitespace within a block, including ``<br>``, collapses to a single space.

    Null or empty HTML, or a page with no content, yields empty text. Malformed markup is parsed on
    a best-effort basis, and long pages are not truncated. Ties are labelled as boilerplate. Each
    input row yields one output row, even with null or duplicate ids. Other columns are ignored.
    """
    weights = weights or {name: feature.prior for name, feature in FEATURES.items()}
    score_sql = " + ".join(
        f"{weights[name]}D * double({f.sql})" for name, f in FEATURES.items()
    )
    log_odds = f"greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, {score_sql})) + {_MARKUP_LOG_ODDS}"
    terminals = expr(f"transform(blocks, block -> int({_UNIT} * ({log_odds})))")
    label_udf = arrow_udf(_label_pages, "array<boolean>")
    text_sql = "array_join(zip_with(blocks, labels, (block, on) -> IF(on, block.text, NULL)), '\n')"
    return (
        _with_blocks(pages)
        .withColumn("labels", label_udf(terminals, "blocks.parent", "blocks.steps"))
        .selectExpr("page_id", "url", f"{text_sql} AS text")
    )


def fit_classifier(
    pages: DataFrame,
    sample_pages: int = 2_000,
    sample_blocks: int = 50_000,
    l2_penalty: float = 0.05,
) -> dict[str, float]:
    """Fit feature weights on pages with article markup, for use on pages without it.

    About ``sample_pages`` pages are sampled by hash. Their blocks are labelled by whether they are
    inside the article, and at most ``sample_blocks`` are used for training. ``l2_penalty``
    regularizes the weights towards the priors, which are returned if no page has an article.
    """
    sample_modulus = max(pages.count() // sample_pages, 1)
    sampled_df = pages.where(pmod(xxhash64("page_id"), sample_modulus) == 0)
    training_data = (
        _with_blocks(sampled_df)
        .selectExpr("page_id", "posexplode(blocks) AS (place, block)")
        .where("block.has_article")
        .selectExpr(
            "xxhash64(page_id, place) AS draw",
            "double(block.in_article AND NOT block.in_furniture) AS label",
            *(f"double({feature.sql}) AS {name}" for name, feature in FEATURES.items()),
        )
        .orderBy("draw")
        .limit(sample_blocks)
        .toArrow()
    )
    features = np.column_stack([training_data[name].to_numpy() for name in FEATURES])
    priors = np.array([feature.prior for feature in FEATURES.values()])
    weights = _fit_ridge_logistic(
        features, training_data["label"].to_numpy(), priors, l2_penalty
    )
    return dict(zip(FEATURES, weights.round(4).tolist(), strict=True))


def _fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, priors: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit by Newton's method, using a fixed upper bound on the Hessian to prevent overshooting."""
    weights = priors.copy()
    n_samples = max(len(labels), 1)
    hessian_bound = features.T @ features / (4 * n_samples) + l2_penalty * np.eye(
        len(priors)
    )
    for _ in range(200):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (predicted - labels) @ features / n_samples + l2_penalty * (
            weights - priors
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return weights


def _with_blocks(pages: DataFrame) -> DataFrame:
    prepare_workers(pages.sparkSession)
    # Marked nondeterministic so the optimizer does not inline the UDF into every filter on blocks.
    split_udf = arrow_udf(
        _split_pages, from_arrow_type(_BLOCK_LIST_TYPE)
    ).asNondeterministic()
    return pages.select(
        "page_id", "url", split_udf(sanitize_utf8("html")).alias("blocks")
    )


def _split_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        (split_blocks(html.as_py()) for html in pages),
        _BLOCK_LIST_TYPE,
        size=len(pages),
    )


def _label_pages(terminals: pa.Array, parents: pa.Array, steps: pa.Array) -> pa.Array:
    pages = zip(
        terminals.to_pylist(), parents.to_pylist(), steps.to_pylist(), strict=True
    )
    labels = [
        source_side(capacities, _smoothness_edges(*layout))
        for capacities, *layout in pages
    ]
    return pa.array(labels, pa.list_(pa.bool_()))


def _smoothness_edges(
    parents: list[int], steps: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block and to its previous sibling, however far."""
    last_child: dict[int, int] = {}
    for block_idx, (parent, distance) in enumerate(zip(parents, steps, strict=True)):
        if block_idx:
            yield block_idx - 1, block_idx, _NEIGHBOUR_CAPACITY >> max(distance - 2, 0)
        if parent in last_child:
            yield last_child[parent], block_idx, _SIBLING_CAPACITY
        last_child[parent] = block_idx
