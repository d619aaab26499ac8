"""Extract the main text of web pages with a tree-structured model trained on labelled pages.

`dom` parses a page into a tree, this module computes node features, and `tree_model` predicts the
probability that each text block is content. The model has a few thousand weights, is fitted on a
bounded sample and is broadcast. Extraction is a single scan with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, make_valid_utf8, octet_length, xxhash64

from snapwatch.llm.dom import HINTS, KINDS, page_nodes
from snapwatch.llm.learning import take_within_limits
from snapwatch.llm.ragged import (
    lengths_to_offsets,
    factorize_keys,
    offsets_to_row_indices,
)
from snapwatch.llm.tree_model import (
    BOILERPLATE,
    CONTENT,
    FRAME,
    ForestFeatures,
    Forest,
    TreeModel,
)
from snapwatch.llm.words import make_text_udf
from snapwatch.session import materialize_to_table

_N_COLUMNS, _VALUES_PER_COLUMN = 17, 24
_BATCH_PAGES = 40
_SHARE_BANDS = (0.02, 0.1, 0.3, 0.6, 1, 1.5)
_BODY_TEXT_KINDS = ("title", "heading", "paragraph", "quote", "list", "item")
_BOILERPLATE_KINDS = ("header", "footer", "menu", "aside", "form")
# Phrases typical of legal notices, ads and calls to action. Only matched in short blocks.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of use|advertisement|sponsored|"
    r"newsletter|subscribe|sign in|log in|share this|read more|comments|leave a reply",
    re.IGNORECASE,
)
_MAX_NOTICE_CHARS = 160


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2_000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> TreeModel:
    """Fit a model on a hash-based sample of at most `max_pages` distinct rows and `max_bytes`.

    `labelled_pages` has each page's `html` and its main `text`, one block per line. Rows with a
    null in either column are ignored. With no training rows, the model finds no content on any page.
    """
    pages = labelled_pages.select(
        "html", "text", xxhash64("html", "text").alias("key")
    ).dropna()
    sizes = pages.select(
        "key", (octet_length("html") + octet_length("text")).alias("n_bytes")
    )
    selected = take_within_limits(sizes.distinct(), max_pages, max_bytes)
    keys = broadcast(
        labelled_pages.sparkSession.createDataFrame(selected.select(["key"]))
    )
    sample = pages.join(keys, "key", "left_semi").distinct().toArrow().sort_by("key")
    batches = []
    for batch in sample.to_batches(_BATCH_PAGES):
        trees = _PageBatch(batch["html"].to_pylist())
        batches.append((trees.evidence(), trees.states(batch["text"].to_pylist())))
    model = TreeModel(_N_COLUMNS * _VALUES_PER_COLUMN)
    model.fit(batches, seed)
    return model


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Replace `html` with `text`, keeping blocks whose content probability exceeds `threshold`.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines in document order. A `<br>` ends a block. Null, empty and contentless pages
    produce an empty string. All rows and other columns are kept; an existing `text` is overwritten.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        trees = _PageBatch(htmls.to_pylist())
        return trees.joined(model.marginals(trees.evidence())[:, CONTENT] > threshold)

    text = make_text_udf(extract_batch, "string")(make_valid_utf8("html"))
    return pages.withColumn("text", text).drop("html")


def label_by_markup(pages: DataFrame, max_pages: int = 500) -> DataFrame:
    """Sample up to `max_pages` pages and auto-label those with a single dominant `<article>`.

    Returns `html` and `text`, the article's text without the elements marked up as boilerplate.
    """

    def extract_articles(htmls: pa.Array) -> pa.Array:
        trees = _PageBatch(htmls.to_pylist())
        return trees.joined(trees.marked_article())

    keyed = pages.select(
        make_valid_utf8("html").alias("html"), xxhash64("html").alias("key")
    )
    keys = keyed.select("key").distinct().orderBy("key").limit(max_pages)
    sample = keyed.join(broadcast(keys), "key", "left_semi").select("html").distinct()
    text = make_text_udf(extract_articles, "string")("html")
    return materialize_to_table(sample.withColumn("text", text)).filter("text <> ''")


class _PageBatch:
    """The nodes of a batch of pages and their derived features, stored in flat arrays."""

    def __init__(self, htmls: Sequence[str | None]):
        trees = list(map(page_nodes, htmls))
        self.bounds = lengths_to_offsets(list(map(len, trees)))
        *numeric_fields, self.texts = list(zip(*chain.from_iterable(trees))) or [()] * 6
        parents, depths, self.kinds, self.hints, link_chars = np.array(
            numeric_fields, np.int64
        )
        self.roots = self.bounds[offsets_to_row_indices(self.bounds)]
        self.forest = Forest(np.where(parents < 0, -1, parents + self.roots), depths)
        self.above = np.maximum(self.forest.parents, self.roots)

        own_chars = np.fromiter(map(len, self.texts), np.int64)
        self.own_prose = own_chars - link_chars
        self.chars, self.prose = map(self.forest.sum_below, (own_chars, self.own_prose))
        self.shares = self.prose / np.maximum(self.prose[self.roots], 1)
        self.titles = self.forest.sum_below(self._is("title") * self.prose)
        is_flagged = self._is(*_BOILERPLATE_KINDS) | (
            (self.hints > 0) & (self.hints != HINTS.index("content"))
        )
        # Not every flagged element is boilerplate: one containing the title and most of the text
        # is a page wrapper, and an article's own header is not the site header.
        flagged_with_title = is_flagged & (self.titles > 0)
        self.promising = self._is("article", "main") | (
            self.hints == HINTS.index("content")
        )
        self.wraps = (
            flagged_with_title & (self.shares > 0.5) & (self.prose > 2 * self.titles)
        )
        # Some frameworks wrap the whole page, including its landmark elements, in a single form.
        n_landmarks = self.forest.sum_below(
            self._is("article", "main", "menu", "footer")
        )
        self.wraps |= self._is("form") & (n_landmarks > 0) & (self.shares > 0.5)
        self.heads = flagged_with_title & self.forest.any_above(self.promising)
        self.furniture = is_flagged & ~self.wraps & ~self.heads
        self.in_furniture = self.forest.any_above(self.furniture)

    def _is(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kinds, list(map(KINDS.index, kinds)))

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's top-scoring node (the first on ties)."""
        return np.lexsort((-scores, self.roots))[self.roots]

    def _relation_to(self, anchors: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to its page's anchor node (the root if none)."""
        nodes = np.arange(len(anchors))
        is_anchor = nodes == anchors
        is_after = nodes > anchors
        is_sibling = self.above == self.above[anchors]
        relations = [
            is_anchor,
            anchors == self.roots,
            nodes == self.above[anchors],
            self.forest.sum_below(is_anchor) > 0,
            self.forest.any_above(is_anchor),
            is_sibling & is_after,
            is_sibling,
            is_after,
        ]
        return np.select(relations, range(1, len(relations) + 1))

    def _with_headline(
        self, bodies: np.ndarray, content_chars: np.ndarray
    ) -> np.ndarray:
        """Replace each body node with its parent if it has no title and follows a sibling headline."""
        headlines = self._is("title", "heading") | (content_chars <= 2 * self.titles)
        headlines = np.flatnonzero(headlines & (content_chars > 0))
        first_headline = np.full(len(bodies), len(bodies))
        np.minimum.at(first_headline, self.above[headlines], headlines)
        use_parent = (first_headline[self.above[bodies]] < bodies) & (
            self.titles[bodies] == 0
        )
        return np.where(use_parent, self.above[bodies], bodies)

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield the categorical feature columns, each encoded as small integers."""
        is_body_text = self._is(*_BODY_TEXT_KINDS)
        is_text = self._is("text")
        own_content_chars = self.own_prose * ~self.in_furniture
        containers = np.where(
            is_body_text[self.above], self.above[self.above], self.above
        )
        direct_chars = np.bincount(containers, own_content_chars, len(containers))
        is_candidate = self.promising
        densest = self._best_of_page(
            direct_chars * (1 + 3 * (self.titles > 0)) * (1 + 3 * is_candidate)
        )
        title = self._best_of_page(self._is("title") * ~self.in_furniture * self.prose)
        content_chars = self.forest.sum_below(own_content_chars)
        best_candidate = self._best_of_page(
            is_candidate
            * (content_chars + direct_chars)
            * (1 + 99 * self._is("article"))
        )
        sibling_groups, _ = factorize_keys(self.above, self.kinds, self.hints)
        in_densest_group = sibling_groups == sibling_groups[densest]
        is_notice = [
            len(text) < _MAX_NOTICE_CHARS and bool(_NOTICE_PATTERN.search(text))
            for text in self.texts
        ]
        is_sentence = [text.endswith((".", "!", "?")) for text in self.texts]
        n_blocks = self.forest.sum_below(is_text)
        node_type = np.select([is_text, is_body_text], [1, 2])

        def in_most_blocks(mask: list[bool]) -> np.ndarray:
            return 2 * self.forest.sum_below(np.array(mask)) > n_blocks

        def bucketize_by_type(values: np.ndarray, bins: Sequence[float]) -> np.ndarray:
            return 3 * np.digitize(values, bins) + node_type

        kinds = np.where(self.wraps, KINDS.index("box"), self.kinds)
        yield kinds
        yield self.hints * ~self.wraps
        yield kinds[self.above]
        yield np.select(
            [self.furniture, self.wraps, self.heads, is_candidate], [1, 2, 3, 4]
        )
        yield self._relation_to(densest) * 2 + (node_type > 0)
        yield self._relation_to(self._with_headline(densest, content_chars)) * 2 + (
            node_type > 0
        )
        yield self._relation_to(best_candidate) * 2 + (node_type > 0)
        yield np.select(
            [in_densest_group, self.above == densest], [1 + is_candidate, 3 + node_type]
        )
        yield self._relation_to(title) * 2 + (node_type > 0)
        yield bucketize_by_type(
            1 - (self.prose + 1) / (self.chars + 1), (0.02, 0.3, 0.6, 0.85)
        )
        yield bucketize_by_type(self.chars, (1, 20, 60, 200, 1000))
        yield bucketize_by_type(
            content_chars / np.maximum(content_chars[densest], 1), _SHARE_BANDS
        )
        yield bucketize_by_type(n_blocks, (2, 3, 6))
        yield bucketize_by_type(np.bincount(sibling_groups)[sibling_groups], (2, 4))
        yield bucketize_by_type(in_most_blocks(is_notice), (1,))
        yield bucketize_by_type(in_most_blocks(is_sentence), (1,))
        yield bucketize_by_type(
            self.forest.sum_below(is_candidate & ~self.in_furniture) - is_candidate,
            (1,),
        )

    def evidence(self) -> ForestFeatures:
        features = np.stack(list(self._columns()), axis=1)
        features += np.arange(_N_COLUMNS) * _VALUES_PER_COLUMN
        return ForestFeatures(self.forest, features, self.shares)

    def states(self, main_texts: Sequence[str]) -> np.ndarray:
        """Derive each node's target state from the labelled main texts.

        The content subtree is rooted at the deepest element that contains all of the content.
        """
        lines = [set(text.split("\n")) - {""} for text in main_texts]
        page_indices = offsets_to_row_indices(self.bounds)
        is_content = np.array(
            [text in lines[page] for text, page in zip(self.texts, page_indices)], bool
        )
        # A menu or ad may duplicate a line of the article, so prefer matches outside boilerplate.
        text_groups, _ = factorize_keys(
            page_indices, np.fromiter(map(hash, self.texts), np.int64)
        )
        is_content &= ~self.in_furniture | (
            np.bincount(text_groups, ~self.in_furniture)[text_groups] == 0
        )
        n_content = self.forest.sum_below(is_content)
        states = np.where(n_content > 0, CONTENT, BOILERPLATE)
        has_all_content = (n_content > 0) & (n_content == n_content[self.roots])
        has_all_content &= ~self._is("page", "text", *_BODY_TEXT_KINDS)
        states[self.forest.sum_below(has_all_content) > has_all_content] = FRAME
        return states

    def marked_article(self) -> np.ndarray:
        """Return a mask of the non-boilerplate nodes in each page's only `<article>`.

        The article must contain most of the page's non-boilerplate text.
        """
        is_article = self._is("article") & ~self.in_furniture
        content_chars = self.forest.sum_below(self.own_prose * ~self.in_furniture)
        has_one_article = self.forest.sum_below(is_article)[self.roots] == 1
        is_main_article = (
            is_article
            & has_one_article
            & (2 * content_chars > content_chars[self.roots])
        )
        return self.forest.any_above(is_main_article) & ~self.in_furniture

    def joined(self, mask: np.ndarray) -> pa.StringArray:
        """Join the text blocks selected by `mask` with newlines, returning one string per page."""
        mask = (mask & self._is("text")).tolist()
        blocks = (
            compress(self.texts[start:end], mask[start:end])
            for start, end in pairwise(self.bounds)
        )
        return pa.array(map("\n".join, blocks), pa.string())
