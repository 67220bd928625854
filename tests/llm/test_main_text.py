"""Tests for main-text extraction on synthetic pages, and for the minimum cut against brute force."""

import html
import re
from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import regexp_replace

from ledgerflow.llm import queries
from ledgerflow.llm.main_text import FEATURES, extract_main_text, fit_classifier
from ledgerflow.llm.min_cut import source_side
from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose

PAGE_SCHEMA = "page_id long, url string, html string"
A, B, C, OTHER = (f"{prose(seed, 45)}." for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))

CASES = [
    (None, ""),
    ("", ""),
    (f"<nav><ul>{LINKS}</ul></nav>", ""),
    (A, A),
    ("<p>Hello &amp; welcome.</p>", "Hello & welcome."),
    (
        f"""<title>T</title><style>p {{}}</style><header><h1>Site</h1></header>
        <div id="cookieNotice"><p>{OTHER}</div><main><article><header><h1>A &lt;b&gt;
        title</h1></header><p><b>{A}<br><p>No.<div class="ad-slot">{OTHER}</div>
        <script>"</p>{OTHER}"</script><!-- {OTHER} --><h2>Part</h2><ul><li>one<li>t<i>w</i>o</ul>
        <p hidden>{OTHER}<p>See <a href=x>this</a>,&nbsp; caf&#233;<br>too.
        <form><p>{OTHER}</p><button>Send</button></form></article>
        <section class="comments"><article><p>{OTHER} {OTHER} {OTHER}</article></section></main>
        <aside><p>{OTHER}</aside><div><p>{OTHER}</div><footer>© 2020</footer>""",
        f"A <b> title\n{A}\nNo.\nPart\none\ntwo\nSee this, café too.",
    ),
    (
        f"""<div><ul>{LINKS}</ul></div><div><div><h1>Title</h1><p>{A}<p>Yes<p>{B}<p>{C}</div>
        <div><h3>More</h3><ul>{LINKS}</ul></div></div><div>© 2020. All rights reserved.</div>""",
        f"Title\n{A}\nYes\n{B}\n{C}",
    ),
    (
        f"""<div><h1>Site</h1></div><main><article><h1>Title</h1><div><p>{A}<p>Advertisement<p>{B}
        </div><h2 id="social-life">Life</h2><table><tr><td>1<td>2</table><ul>{LINKS}</ul></article>
        <article><p>{OTHER} {OTHER}</article><div><p>{OTHER}</div></main>""",
        f"Title\n{A}\n{B}\nLife\n1\n2",
    ),
    (
        f"<h1>Title</h1><article><p>{A}</article><article><p>Teaser.</article>",
        f"Title\n{A}",
    ),
    (f"<table><tr><td><ul>{LINKS}</ul><td><p>{A}<p>{B}</table>", f"{A}\n{B}"),
    (
        f'<form><div class="sidebar-layout"><h1>Title</h1><p>{A}</div></form>',
        f"Title\n{A}",
    ),
    (
        f'<article class="post has-comments tag-social"><p>Short.</article><aside>{OTHER}',
        "Short.",
    ),
    (f'</div><![x]><article><p>{A}</span></p></p><a href="cut off', A),
    (f"<p>{A}&#{'9' * 5000};", f"{A}\ufffd"),
    ("<article>" + f"<div><p>{A}" * 5000, "\n".join([A] * 5000)),
    ("<p>A short line." * 50_000, "\n".join(["A short line."] * 50_000)),
]


@pytest.fixture(scope="module")
def sample(spark, larger_folder):
    return queries.read_table(spark, larger_folder, "pages")


def get_expected_articles(pages):
    def extract_article_text(page_html):
        blocks = re.split(
            "<p>|</p>|</?h1>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, cleaned))

    return Counter(
        (row.page_id, row.url, extract_article_text(row.html))
        for row in pages.collect()
    )


def test_min_cut_minimizes_cost_and_breaks_ties_by_smallest_source_side():
    rng = Random(0)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(9)]

        def cost(labels):
            terminal_cost = sum(
                abs(t) for t, label in zip(terminals, labels) if (t > 0) != label
            )
            return terminal_cost + sum(
                capacity for u, v, capacity in edges if labels[u] != labels[v]
            ), sum(labels)

        assert source_side(terminals, edges) == list(
            min(product([0, 1], repeat=7), key=cost)
        )


@pytest.mark.parametrize("is_fitted", [False, True])
def test_handles_varied_layouts_malformed_html_and_edge_case_rows(
    spark, sample, is_fitted
):
    ids = [*range(len(CASES)), None, 3]
    cases = list(zip(ids, [*CASES, CASES[3], CASES[3]], strict=True))
    pages = documents(
        spark,
        [(page_id, None, page_html) for page_id, (page_html, _) in cases],
        PAGE_SCHEMA,
    )
    extracted = extract_main_text(
        pages, fit_classifier(sample) if is_fitted else None
    ).collect()
    for row, (page_id, (_, expected_text)) in zip(extracted, cases, strict=True):
        assert tuple(row) == (page_id, None, expected_text)


def test_query_extracts_all_sample_articles(spark, larger_folder, sample):
    result = queries.main_texts(spark, larger_folder)
    assert to_multiset(result) == Counter(
        (*row, len(row[-1])) for row in get_expected_articles(sample)
    )


def test_classifier_generalizes_to_held_out_pages_without_semantic_markup(sample):
    held_out = sample.filter("page_id % 2 = 1")
    generic_html = regexp_replace(
        "html", '<(/?)(article|nav|footer|div class="ad")>', "<$1div>"
    )
    weights = fit_classifier(sample.filter("page_id % 2 = 0"))
    matches = to_multiset(
        extract_main_text(held_out.withColumn("html", generic_html), weights)
    ) & get_expected_articles(held_out)
    assert matches.total() > 0.9 * held_out.count()


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages = documents(spark, [], PAGE_SCHEMA)
    assert fit_classifier(pages) == {
        name: feature.prior for name, feature in FEATURES.items()
    }
    assert extract_main_text(pages).isEmpty()
