"""Array-based DOM forest representing the block structure of a batch of HTML pages.

A node is a block element or a run of text between two block boundaries. Inline markup does not create nodes, and
text that a browser never renders as prose is skipped. Malformed markup gets browser-style error recovery at the
block level.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

TEXT, PARAGRAPH, HEADING, LISTING, CONTAINER = range(5)
KINDS = {
    "#text": TEXT,
    **dict.fromkeys(
        "p pre blockquote li dd dt th caption figcaption address summary legend".split(),
        PARAGRAPH,
    ),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("ul ol dl table tr menu figure".split(), LISTING),
    **dict.fromkeys(
        "#page div section article main header footer nav aside form".split(), CONTAINER
    ),
    **dict.fromkeys(
        "center details dialog fieldset hgroup search td".split(), CONTAINER
    ),
}
TAGS = {tag: tag_id for tag_id, tag in enumerate(KINDS)}

# Bit flags for hints derived from an element's class, id or role. They can be combined.
SAYS_CONTENT = 1
SAYS_BOILERPLATE = 2
SAYS_HEADER = 4
_HINTS = {
    **dict.fromkeys(
        "article body content entry main post prose story text".split(), SAYS_CONTENT
    ),
    **dict.fromkeys("head header masthead top topbar".split(), SAYS_HEADER),
    **dict.fromkeys(
        """ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
        complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr legal
        login menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended related
        replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe
        tags teaser thread toolbar trending widget""".split(),
        SAYS_BOILERPLATE,
    ),
}
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
# Match a name such as "has-sidebar" as a single token, since it describes a page wrapper rather than a sidebar.
_NAME_PARTS = re.compile(r"(?:has|no|with|without)[-_][\w-]+|[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it. Any block closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "p": KINDS.keys(),
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}


class Forest:
    """DOM nodes stored in preorder. ``end`` is the exclusive end index of each subtree, and page roots have parent -1.

    ``hint`` holds the ``SAYS_`` flags and ``twins`` the number of siblings with the same tag and class. ``chars``,
    ``link_chars`` and ``controls`` are per-node counts that exclude descendants. ``texts`` holds each text node's text.
    """

    def __init__(self, pages: Iterable[str]):
        rows, self.texts, classes = [], [], []
        for html in pages:
            _ForestBuilder(rows, self.texts, classes).read(html)
        columns = np.array(rows, np.int64).reshape(-1, 8).T
        (
            self.end,
            self.controls,
            self.parent,
            self.depth,
            self.tag,
            self.hint,
            self.chars,
            self.link_chars,
        ) = columns
        self.nodes = np.arange(len(rows))
        self.kind = np.array(list(KINDS.values()))[self.tag]
        self.roots = np.flatnonzero(self.parent < 0)
        self.page = np.cumsum(self.parent < 0) - 1
        sibling_keys = list(zip(self.parent.tolist(), self.tag.tolist(), classes))
        self.twins = np.fromiter(
            map(Counter(sibling_keys).get, sibling_keys), np.int64, len(sibling_keys)
        )

    def has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self.tag, [TAGS[tag] for tag in tags])

    def total_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node, or any of its ancestors, is selected by ``mask``."""
        return np.maximum.accumulate(self.end * mask) > self.nodes

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return one string per page, joining the text nodes selected by ``mask`` with newlines."""
        lines = [[] for _ in self.roots]
        nodes = np.flatnonzero(mask & (self.kind == TEXT))
        for node, page in zip(nodes.tolist(), self.page[nodes].tolist()):
            lines[page].append(self.texts[node])
        return list(map("\n".join, lines))


class _ForestBuilder(HTMLParser):
    """HTML parser that appends one page's nodes to a forest's backing lists."""

    _END, _CONTROL_COUNT = 0, 1

    def __init__(self, rows: list[list[int]], texts: list[str], classes: list[str]):
        super().__init__()
        self._rows = rows
        self._texts = texts
        self._classes = classes
        self._open: list[tuple[str, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[tuple[str, int]] = []
        self._run: list[str] = []
        self._linked = self._hidden = 0

    def read(self, html: str) -> None:
        self.handle_starttag("#page", [])
        # Marked sections are not HTML, and the standard parser can raise on them. Browsers treat them as comments.
        self.feed(html.replace("<![", "<?["))
        self.close()
        self.handle_endtag("#page")

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed and takes 10% of parse time."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self._rows[self._blocks[-1][1]][self._CONTROL_COUNT] += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_run()
        if tag in _NON_NESTING_TAGS:
            return
        is_block = tag in KINDS and not (
            self._hidden and any(map(self._open_tags.get, _SKIPPED_TAGS))
        )
        if is_block:
            self._end_run()
            while self._blocks and tag in _IMPLICITLY_CLOSED_BY.get(
                self._blocks[-1][0], ()
            ):
                self.handle_endtag(self._blocks[-1][0])
            self._blocks.append((tag, self._add(tag, dict(attrs))))
        is_hidden = tag in _SKIPPED_TAGS or any(map(_is_hidden_attribute, attrs))
        self._hidden += is_hidden
        self._open.append((tag, is_block, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in KINDS and not self._hidden:
            self._end_run()
        while self._open_tags[tag]:
            open_tag, is_block, is_hidden = self._open[-1]
            if is_block and tag not in KINDS and tag != "a" and not self._hidden:
                return
            self._open.pop()
            self._open_tags[open_tag] -= 1
            self._hidden -= is_hidden
            if is_block:
                self._end_run()
                self._rows[self._blocks.pop()[1]][self._END] = len(self._rows)
            if open_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._run.append(data)
            if self._open_tags["a"]:
                self._linked += len(data.strip())

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._add("#text", {}, text)
        self._run, self._linked = [], 0

    def _add(self, tag: str, attributes: dict[str, str | None], text: str = "") -> int:
        hint = 0
        for name in _NAMING_ATTRIBUTES.intersection(attributes):
            for part in _NAME_PARTS.findall(attributes[name] or ""):
                hint |= _HINTS.get(part.lower(), 0)
        node = len(self._rows)
        parent = self._blocks[-1][1] if self._blocks else -1
        link_chars = min(self._linked, len(text))
        self._rows.append(
            [
                node + 1,
                0,
                parent,
                len(self._blocks),
                TAGS[tag],
                hint,
                len(text),
                link_chars,
            ]
        )
        self._texts.append(text)
        self._classes.append(attributes.get("class") or "")
        return node


def _is_hidden_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_HIDDEN_STYLE.search(value or ""))
    )
