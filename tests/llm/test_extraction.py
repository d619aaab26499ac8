"""Tests for DOM parsing, message passing and main text extraction. All pages are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from snapwatch.llm.dom import HINTS, page_nodes
from snapwatch.llm.extraction import extract_main_text, label_by_markup, train_extractor
from snapwatch.llm.queries import read_corpus_table
from snapwatch.llm.tree_model import FRAME, ForestFeatures, Forest, TreeModel
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import collect_multiset

LABELLED_PAGES_SCHEMA = "html string, text string"
PARENTS = np.array([-1, 0, 1, 1, 0, -1])


@pytest.fixture
def model_and_evidence():
    rng = np.random.default_rng(0)
    model = TreeModel(6)
    for weights in (model.node_weights, model.edge_weights):
        weights += rng.normal(size=weights.shape)
    features = rng.integers(3, size=(6, 2)) + [0, 3]
    forest = Forest(PARENTS, depths=np.array([0, 1, 2, 2, 1, 0]))
    return model, ForestFeatures(forest, features, rng.random(6))


def enumerate_assignment_probabilities(
    model: TreeModel, features: ForestFeatures
) -> dict[tuple, float]:
    node_potentials, edge_potentials = model.potentials(features)
    states = np.array(list(product(range(3), repeat=6)))
    nodes = np.arange(6)
    parent_states = np.where(PARENTS < 0, FRAME, states[:, PARENTS])
    weights = np.exp(
        (
            node_potentials[nodes, states]
            + edge_potentials[nodes, parent_states, states]
        ).sum(axis=1)
    )
    return dict(zip(map(tuple, states), weights / weights.sum()))


def test_message_passing_marginals_match_brute_force(model_and_evidence):
    model, features = model_and_evidence
    probabilities = enumerate_assignment_probabilities(model, features)
    expected = sum(
        probability * np.eye(3)[list(states)]
        for states, probability in probabilities.items()
    )
    assert model.marginals(features) == pytest.approx(expected)


def test_gradients_equal_finite_differences(model_and_evidence):
    model, features = model_and_evidence
    states = (0, 1, 1, 2, 2, 1)
    rng = np.random.default_rng(1)
    gradients = model.gradients(features, np.array(states))

    def compute_loss() -> float:
        parent_states = np.where(PARENTS < 0, FRAME, np.take(states, PARENTS))
        edge_score = model.potentials(features)[1][
            range(6), parent_states, states
        ].sum()
        return (
            -np.log(enumerate_assignment_probabilities(model, features)[states])
            - edge_score
        )

    for weights, gradient in zip((model.node_weights, model.edge_weights), gradients):
        step = rng.normal(0, 1e-6, weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (None, []),
        ("bare &amp; <b>bo</b>ld\n &#233;&nbsp; a < b", ["bare & bold é a < b"]),
        (
            "<p><b>one<br>two<p>three</b> more</p></div>four</p>five",
            "one|two|three more|four|five",
        ),
        (
            '<title>t</title><script>var p = "</p>";</script><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "<div><button>x</div>a<p hidden>x<p>b <i style='display:none'>x</i><svg/>c",
            ["a", "b c"],
        ),
        ("<![if x]><![odd]>a<p title='>'>b", ["a", "b"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    actual = [node.text for node in page_nodes(page) if node.text]
    assert actual == (blocks.split("|") if isinstance(blocks, str) else blocks)


@pytest.mark.parametrize(
    "element, hint",
    [
        ("<div id=usercomments>", "comments"),
        ("<div class=commentary>", "none"),
        ("<div class='post has-comments tag-social'>", "content"),
        ("<p class='margin-top border-bottom'>", "none"),
        ("<h2 id=related-work>", "none"),
        ("<div aria-label=Advertisement>", "advert"),
        ("<div aria-label='The search for life'>", "none"),
        ("<div data-ad-slot=3>", "advert"),
        ("<ins class=adsbygoogle>", "advert"),
    ],
)
def test_hints_match_only_attributes_that_name_page_sections(element, hint):
    assert HINTS[page_nodes(element)[1].hint] == hint


def test_inline_advert_closes_at_end_tag_without_splitting_sentence():
    nodes = page_nodes("<a class=ad><p>buy</a><p>one <a class=ad>two</a> three")
    blocks = [(node.text, nodes[node.parent].parent) for node in nodes if node.text]
    assert blocks == [("buy", 1), ("one two three", 0)]


def make_plain_div_page(
    rng: random.Random, n_paragraphs: int, n_comments: int
) -> tuple[str, str]:
    """Return the HTML and expected main text of a page built from plain `div`s.

    Only the DOM structure distinguishes the article from the comments.
    """
    lines = [
        prose(rng, 5),
        *(f"{prose(rng, rng.randint(1, 60))}." for _ in range(n_paragraphs)),
    ]
    paragraphs = [f"<p>{line}</p>" for line in lines[1:]]
    paragraphs.insert(
        rng.randrange(n_paragraphs), f"<div class=ad><p>{prose(rng, 30)}.</div>"
    )
    comment_template = "<div><div>{}</div><p>{}.</div>"
    comments = (
        comment_template.format(prose(rng, 2), prose(rng, 30))
        for _ in range(n_comments)
    )
    sections = [
        f"<a href=/>{prose(rng, 6)}</a>",
        f"<h1>{lines[0]}</h1>{''.join(paragraphs)}",
    ]
    sections += ["".join(comments), f"&copy; {prose(rng, 9)}."]
    return "".join(f"<div>{section}</div>" for section in sections), "\n".join(lines)


def test_extracts_held_out_pages_including_long_pages_and_edge_cases(spark):
    rng = random.Random(9)
    pages = [
        make_plain_div_page(rng, rng.randint(2, 9), rng.randint(0, 5))
        for _ in range(160)
    ]
    train_df = table(
        spark, LABELLED_PAGES_SCHEMA, [*pages[:120], pages[0], (None, ""), ("", "")]
    )
    model = train_extractor(with_conflicting_columns(train_df))
    held_out = [
        *pages[120:],
        make_plain_div_page(rng, 8000, 2),
        make_plain_div_page(rng, 5, 300),
    ]
    held_out += [held_out[0], (None, ""), ("", ""), ("<div>" * 3000, "")]
    expected_df = with_conflicting_columns(
        table(spark, LABELLED_PAGES_SCHEMA, held_out)
    )
    assert collect_multiset(extract_main_text(expected_df, model)) == collect_multiset(
        expected_df.drop("html")
    )
    assert extract_main_text(expected_df.limit(0), model).collect() == []


def test_untrained_model_returns_empty_text(spark):
    pages_df = table(spark, "html string", [("<article><p>Text.</p></article>",)])
    model = train_extractor(label_by_markup(pages_df.limit(0)))
    assert collect_multiset(extract_main_text(pages_df, model)) == {("",): 1}


def test_model_trained_on_markup_labels_generalises_to_held_out_pages(
    spark, sample_dir
):
    def extract_article_text(page_html: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages_df = read_corpus_table(spark, sample_dir, "pages")
    model = train_extractor(label_by_markup(pages_df.filter("page_id % 2 = 0")))
    held_out_df = pages_df.filter("page_id % 2 = 1")
    expected = Counter(
        (page.page_id, extract_article_text(page.html))
        for page in held_out_df.collect()
    )
    assert (
        collect_multiset(extract_main_text(held_out_df, model), "page_id", "text")
        == expected
    )
