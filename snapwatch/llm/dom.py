"""Parse HTML pages into trees of block elements whose leaves are blocks of visible text."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags that start a new block, grouped by structural role.
ELEMENT_KINDS = {
    "article": "article",
    "main": "main",
    "box": "div section center details",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary caption legend",
    "paragraph": "p",
    "quote": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption",
    "header": "header hgroup",
    "footer": "footer address",
    "menu": "nav menu",
    "aside": "aside dialog",
    "form": "form fieldset",
}
# Keywords in an element's class, id or role that hint at its purpose. Earlier entries take priority.
HINT_WORDS = {
    "comments": "comment comments reply replies respond responses discussion thread reactions",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert banner popup modal overlay dialog paywall",
    "form": "form search login signin signup register subscribe subscription newsletter",
    "links": "related recommended popular trending teaser share sharing social tags more",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager skip",
    "aside": "sidebar side aside rail widget widgets complementary",
    "footer": "footer foot bottom copyright legal contentinfo colophon",
    "header": "header head masthead topbar top logo",
    "byline": "byline author meta date timestamp",
    "content": "article articlebody content main post entry story text body prose",
}
KINDS = ("page", "text", *ELEMENT_KINDS)
HINTS = ("none", *HINT_WORDS)

_TAG_TO_KIND = {
    tag: KINDS.index(kind)
    for kind, tags in ELEMENT_KINDS.items()
    for tag in tags.split()
}
_WORD_TO_HINT = {
    word: HINTS.index(hint)
    for hint, words in HINT_WORDS.items()
    for word in words.split()
}
_PAGE, _TEXT, _BOX = map(KINDS.index, ("page", "text", "box"))
_ADVERT_HINT = HINTS.index("advert")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content a browser does not render as page text.
_SKIPPED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas video audio "
    "select textarea button datalist".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open `<p>`.
_IMPLICIT_CLOSE_RULES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Hint keywords that are distinctive enough to match as substrings, as in `commentlist`.
_HINT_STEM = re.compile(
    "comment(?!a)|advert|sponsor|cookie|newsletter|breadcrumb|sidebar|footer"
)
# Modifier classes describe state, topic or spacing rather than purpose: `has-comments`, `tag-ads`.
_MODIFIER = re.compile(
    r"(?<!\S)(has|with|no|tag|category|margin|padding|border|align)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """An element or a `text` block. Nodes are stored in document order, after their `parent`."""

    parent: int
    depth: int
    kind: int
    hint: int = 0
    n_link_chars: int = 0
    text: str = ""


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. `node` is the index of the parent for its text."""

    tag: str
    node: int
    block_at: int
    in_link: bool
    unseen: bool


def page_nodes(html: str | None) -> list[Node]:
    """Parse a page into a list of tree nodes, tolerating malformed HTML. Node 0 is the root."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but some make the standard library parser fail.
    builder.feed((html or "").removeprefix("\ufeff").replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, _PAGE)]
        self._open = [_OpenElement("", 0, 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._closing_blocks = {*_TAG_TO_KIND, *_SKIPPED_TAGS}
        self._pieces: list[str] = []
        self._n_link_chars = 0

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unseen:
            self._pieces.append(data)
            if current.in_link:
                self._n_link_chars += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self.end_block()
            return
        kind = _TAG_TO_KIND.get(tag, _BOX if "-" in tag else None)
        if kind is not None:
            tags_to_close = ("p", *_IMPLICIT_CLOSE_RULES.get(tag, ()))
            while self._open[index := self._open[-1].block_at].tag in tags_to_close:
                self._close_from(index)
        parent = self._open[-1]
        hint, is_hidden = _read_attributes(tag, attrs) if attrs else (0, False)
        # An ad between blocks gets its own box node, even if it is an inline link or `<ins>`.
        if (
            kind is None
            and hint == _ADVERT_HINT
            and not any(map(str.strip, self._pieces))
        ):
            kind = _BOX
            self._closing_blocks.add(tag)
        is_skipped = parent.unseen or is_hidden or tag in _SKIPPED_TAGS
        node = parent.node
        if kind is not None and not is_skipped:
            self.end_block()
            node = len(self.nodes)
            self.nodes.append(
                Node(parent.node, self.nodes[parent.node].depth + 1, kind, hint)
            )
        block_index = (
            parent.block_at
            if kind is None and tag not in _SKIPPED_TAGS
            else len(self._open)
        )
        is_link = tag == "a" and any(name == "href" for name, _ in attrs)
        self._open.append(
            _OpenElement(tag, node, block_index, parent.in_link or is_link, is_skipped)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element and its open descendants. Inline tags never close a block."""
        if self._n_open[tag]:
            is_inline = tag not in self._closing_blocks and "-" not in tag
            for index in range(
                len(self._open) - 1, self._open[-1].block_at if is_inline else 0, -1
            ):
                if self._open[index].tag == tag:
                    self._close_from(index)
                    break
        elif tag in ("p", "br") and not self._open[-1].unseen:
            self.end_block()

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = self._open[-1].node
                depth = self.nodes[parent].depth + 1
                n_link_chars = min(self._n_link_chars, len(text))
                self.nodes.append(Node(parent, depth, _TEXT, 0, n_link_chars, text))
            self._pieces, self._n_link_chars = [], 0

    def _close_from(self, index: int) -> None:
        if self._open[index - 1].node != self._open[-1].node:
            self.end_block()
        for element in self._open[index:]:
            self._n_open[element.tag] -= 1
        del self._open[index:]


def _read_attributes(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the element's highest-priority hint and whether the element is hidden."""
    hints, is_hidden = [], False
    for name, value in attrs:
        if value and _is_structural_attribute(tag, name, value):
            cleaned = _MODIFIER.sub("", value)
            words = [
                *map(str.lower, _NAME_WORD.findall(cleaned)),
                *_HINT_STEM.findall(cleaned.lower()),
            ]
            hints += filter(None, map(_WORD_TO_HINT.get, words))
        elif name == "data-ad" or name.startswith("data-ad-"):
            hints.append(_ADVERT_HINT)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value or "")
        ):
            is_hidden = True
    return min(hints, default=0), is_hidden


def _is_structural_attribute(tag: str, attribute: str, value: str) -> bool:
    """Return whether the attribute should be searched for hint keywords.

    Heading ids and long ARIA labels are excluded because they repeat arbitrary page text.
    """
    if attribute == "aria-label":
        return len(value.split()) <= 2
    return attribute in _HINT_ATTRIBUTES and not (
        attribute == "id" and tag in _HEADING_TAGS
    )
