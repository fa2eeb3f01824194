"""Tests for extracting main text from HTML. All pages are synthetic."""

import html
import re
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsync.llm.corpus import read_corpus
from shelfsync.llm.html_blocks import split_blocks
from shelfsync.llm.html_text import (
    FEATURES,
    example_labels,
    extract_main_text,
    fit_block_tree,
    grow_tree,
    label_by_markup,
)
from shelfsync.llm.queries import main_texts
from tests.llm.support import (
    collect_by_id,
    prose,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir

FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 40)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
STORY = f"<h1>The news</h1><p>{FIRST}<p>{SECOND}</p>"
LAYOUTS = [
    f"<header>{MENU}</header><main><article>{STORY}<div class=ad-slot>{OTHER}</div></article>"
    f"<section id=comments><article><p>{OTHER}</article></section></main><footer>{OTHER}</footer>",
    f"<div class=cookieBar>{OTHER}</div><div class='page with-sidebar'><div id=content>{STORY}"
    f"<form><label>{OTHER}</label></form></div><div class=sidebar><p>{OTHER}</div></div>",
    f"<form>{MENU}<article><header><h1>The news</h1>By me</header><p>{FIRST}<p hidden>{OTHER}"
    f"<p>{SECOND}<p><a href=x>Share this</a></article><p>{OTHER}</form>",
    f"{MENU}<h1 class=post-title>The news</h1><div id=main><p>{FIRST}<p>{SECOND}</div>"
    f"<div class=post><a href=n>Next story</a> now</div><div>{OTHER}</div>",
    f"<header><h1>Our site</h1><p>{OTHER}</header><article>{STORY}</article><div class=comments>"
    f"<h2>Comments</h2><p>{OTHER}</div><div><h3>More from us</h3><p>{OTHER}</div>",
    f"<title>T</title><div>{MENU}</div><div>{STORY}</div><div><a href=i>Imprint</a></div>",
]


def make_pages_df(spark, sources):
    rows = [(page_id, None, source) for page_id, source in enumerate(sources)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def extract_article_text(source):
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@pytest.fixture(scope="module")
def tree(spark):
    labelled_df = label_by_markup(read_corpus(spark, sample_dir(), "pages"))
    return fit_block_tree(example_labels(spark).unionByName(labelled_df))


def test_split_blocks_flattens_markup_decodes_entities_and_computes_features():
    source = "<p>Caf&eacute; <b>bo</b>ld<br>\n x &lt;3 <a href=u>a link</a>"
    source += "<script>'</p>'</script><h2>Up"
    blocks = [
        (b["text"], b["words"], b["linked"], b["heading"]) for b in split_blocks(source)
    ]
    assert blocks == [("Café bold x <3 a link", 6, 2, 0), ("Up", 1, 0, 2)]


@given(
    st.lists(
        st.sampled_from([*"<>/&;#!-[]'= pa", "<p>", "</", "<![", "<nav>", "script"])
    )
)
def test_split_blocks_handles_arbitrary_markup(fragments):
    assert all(block["words"] for block in split_blocks("".join(fragments)))


def test_removes_boilerplate_and_comments_in_every_layout(spark, tree):
    actual = collect_by_id(
        extract_main_text(make_pages_df(spark, LAYOUTS), tree), "page_id"
    )
    assert [row["text"] for row in actual.values()] == [
        f"The news {FIRST} {SECOND}"
    ] * len(LAYOUTS)


def test_keeps_article_text_with_boilerplate_like_ids_classes_and_tags(spark, tree):
    paragraphs = f"<p>{FIRST}</p><p>{SECOND}</p>"
    sidebar = f"<div class=sidebar-right>{OTHER}</div>"
    attributes = (
        "id=side-effects",
        "id=related-work",
        "class=market-share",
        "id=cookie-dough",
    )
    sources = [
        *(
            f"<article><h1>The news</h1><p>{FIRST}<section {attr}><p>{SECOND}"
            for attr in attributes
        ),
        f"{MENU}<article class='post comments-open'><h2>The news</h2>{paragraphs}</article>{sidebar}",
        f"<h1>The news</h1><div class='layout sidebar-right'><article>{paragraphs}</article>{sidebar}",
        f"<h1>The news</h1><div class='layout sidebar-right'>{paragraphs}</div>",
        f"<form>{MENU}<article><h2>The news</h2>{paragraphs}</article><footer>{OTHER}</footer></form>",
        f"<form><h2>The news</h2>{paragraphs}</form>",
    ]
    actual = collect_by_id(
        extract_main_text(make_pages_df(spark, sources), tree), "page_id"
    )
    assert [row["text"] for row in actual.values()] == [
        f"The news {FIRST} {SECOND}"
    ] * len(sources)


@pytest.mark.parametrize("seed", range(20))
def test_tree_selects_first_split_with_lowest_gini_impurity(seed):
    def build_reference_tree(rows, max_depth):
        def weighted_gini(subset):
            num_positive = sum(label for _, label in subset)
            return Fraction(num_positive * (len(subset) - num_positive), len(subset))

        candidate_splits = []
        for feature in range(len(FEATURES)):
            for bounds in pairwise(sorted({values[feature] for values, _ in rows})):
                subsets = [
                    [r for r in rows if (r[0][feature] > bounds[0]) == is_right]
                    for is_right in (0, 1)
                ]
                if max_depth and weighted_gini(rows) and min(map(len, subsets)) >= 2:
                    candidate_splits.append(
                        (
                            sum(map(weighted_gini, subsets)),
                            feature,
                            sum(bounds) / 2,
                            subsets,
                        )
                    )
        if not candidate_splits:
            return 2 * sum(label for _, label in rows) >= len(rows)
        _, feature, threshold, subsets = min(candidate_splits)
        left, right = (
            build_reference_tree(subset, max_depth - 1) for subset in subsets
        )
        return (
            left if left == right else (list(FEATURES)[feature], threshold, left, right)
        )

    rng = np.random.default_rng(seed)
    examples = rng.integers(0, 4, (40, len(FEATURES)))
    labels = rng.random(40) < 0.5
    assert grow_tree(examples, labels, 4, 2) == build_reference_tree(
        [*zip(examples.tolist(), labels.tolist())], 4
    )


def test_shallow_features_extract_held_out_articles_without_semantic_markup(
    spark, tree
):
    sources = [row["html"] for row in load_sample_rows("pages", "sf0.01")[50:]]
    non_semantic_sources = [
        re.sub(r'<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", s)
        for s in sources
    ]
    actual = collect_by_id(
        extract_main_text(make_pages_df(spark, non_semantic_sources), tree), "page_id"
    )
    num_correct = sum(
        actual[page_id]["text"] == extract_article_text(source)
        for page_id, source in enumerate(sources)
    )
    assert num_correct / len(sources) > 0.9


def test_handles_edge_case_pages(spark, tree):
    long_html, oversized_char_ref = (
        f"<div><p>{FIRST}" * 3000,
        f"<article><p>{FIRST} &#{'9' * 5000};",
    )
    pages_df = make_pages_df(
        spark,
        [None, "", "<style>p{}</style>", f"<article>{long_html}", oversized_char_ref],
    )
    result_df = extract_main_text(
        pages_df.union(pages_df.withColumn("page_id", pages_df.url.cast("long"))), tree
    )
    expected_lengths = [0, 0, 0, 3000 * (len(FIRST) + 1) - 1, len(FIRST) + 2]
    assert [row.n_chars for row in result_df.collect()] == expected_lengths * 2


def test_job_extracts_article_from_each_page(spark):
    actual = collect_by_id(main_texts(spark, sample_dir("sf0.01")), "page_id")
    for page in load_sample_rows("pages", "sf0.01"):
        row = actual[page["page_id"]]
        expected_text = extract_article_text(page["html"])
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected_text,
            len(expected_text),
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages_df(spark, [])
    assert (
        extract_main_text(empty_df, fit_block_tree(label_by_markup(empty_df))).collect()
        == []
    )
