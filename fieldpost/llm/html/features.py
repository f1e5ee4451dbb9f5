"""Language-independent DOM node features for the tree model."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from fieldpost.llm.html.dom import (
    CONTAINER,
    HEADING,
    SAYS_BOILERPLATE,
    SAYS_CONTENT,
    SAYS_HEADER,
    TAGS,
    TEXT,
    Forest,
)

# Cardinality of each categorical node signal. Signals not listed here are boolean.
_SIGNAL_CARDINALITIES = {
    "tag": len(TAGS),
    "kind": 5,
    "hint": 8,
    "links": 5,
    "length": 6,
    "blocks": 4,
    "central": 3,
    "prose_share": 7,
    "twin_links": 20,
    "repeats_below": 3,
    "by_headline": 7,
    "by_story": 7,
    "by_bulk": 6,
    **dict.fromkeys(["by_article", "by_main", "by_name", "by_content"], 4),
}

# Each feature is a cross of signals, with a weight for every combination of their values.
_FEATURES = (
    ("tag",),
    ("hint", "central", "is_container"),
    ("is_marked", "is_core"),
    ("kind", "links"),
    ("kind", "length"),
    ("prose_share",),
    ("kind", "blocks"),
    ("by_headline", "by_bulk", "is_container"),
    ("has_controls", "central"),
    ("twin_links",),
    ("by_article", "by_main"),
    ("by_article", "is_suspect", "is_header"),
    ("by_name", "is_suspect", "is_header"),
    ("by_content", "is_suspect", "is_aside", "kind"),
    ("by_story", "is_suspect", "kind"),
    ("by_story", "by_bulk", "is_aside"),
    ("by_story", "is_repeated", "repeats_below"),
)
_FEATURE_SHAPES = [
    [_SIGNAL_CARDINALITIES.get(signal, 2) for signal in feature]
    for feature in _FEATURES
]
*_FIRST_WEIGHTS, N_WEIGHTS = accumulate(map(math.prod, _FEATURE_SHAPES), initial=0)


def marked_as_boilerplate(forest: Forest) -> np.ndarray:
    """Return a mask of the elements whose own tag or attribute hints mark them as boilerplate."""
    return forest.has_tag("nav", "aside", "footer", "form", "menu", "dialog") | (
        forest.hint & SAYS_BOILERPLATE > 0
    )


def marked_as_header(forest: Forest) -> np.ndarray:
    return forest.has_tag("header") | (forest.hint & SAYS_HEADER > 0)


def node_features(forest: Forest) -> np.ndarray:
    """Return indices into the weight table, with one row per feature and one column per node."""
    signals = _compute_signals(forest)
    indices = [
        np.ravel_multi_index([signals[signal] for signal in feature], shape)
        for feature, shape in zip(_FEATURES, _FEATURE_SHAPES)
    ]
    return np.array(indices) + np.array(_FIRST_WEIGHTS)[:, None]


def _compute_signals(forest: Forest) -> dict[str, np.ndarray]:
    kind = forest.kind
    page = forest.page
    root = forest.roots[forest.page]
    node_prose_chars = forest.chars - forest.link_chars
    chars = forest.total_below(forest.chars)
    prose_chars = forest.total_below(node_prose_chars)
    link_density_bin = np.digitize(
        1 - prose_chars / np.maximum(chars, 1), (0.01, 0.25, 0.5, 0.8)
    )
    is_boilerplate = marked_as_boilerplate(forest)
    in_boilerplate = forest.within(
        is_boilerplate & (forest.total_below(forest.has_tag("h1", "main")) == 0)
    )

    is_article = forest.has_tag("article") & ~in_boilerplate
    headline = _find_headline(forest, in_boilerplate, prose_chars)
    has_headline = forest.kind[headline] == HEADING
    headline_relation = np.where(has_headline, _relative_position(forest, headline), 6)
    # If one article contains the headline, treat the others as teasers or comments.
    is_main_article = is_article & (headline_relation == 1)
    is_article &= is_main_article | (forest.total_below(is_main_article)[root] == 0)

    # "by_bulk" is relative to the container with the most non-link text, excluding text in nested containers.
    is_downweighted = in_boilerplate | (
        (forest.total_below(is_main_article)[root] > 0)
        & ~forest.within(is_main_article)
    )
    container_scores = np.bincount(
        _nearest_marked_ancestor(forest, kind == CONTAINER),
        node_prose_chars * np.where(is_downweighted, 0.01, 1),
        len(page),
    )
    best_container_relation = _relative_position(
        forest, _argmax_per_page(forest, container_scores)
    )

    def encode_landmark_relation(mask: np.ndarray) -> np.ndarray:
        """Return 0 if the page has no such element, else whether each node is outside (1), above (2) or in (3) one."""
        subtree_counts = forest.total_below(mask & ~in_boilerplate)
        return (subtree_counts[root] > 0) * np.where(
            forest.within(mask & ~in_boilerplate), 3, 1 + (subtree_counts > 0)
        )

    centrality = np.isin(headline_relation, (1, 2)) + np.isin(
        best_container_relation, (1, 2)
    ).astype(int)
    article_relation = encode_landmark_relation(is_article)
    content_hint_relation = encode_landmark_relation(forest.hint == SAYS_CONTENT)
    has_controls = forest.total_below(forest.controls) > 0
    is_likely_boilerplate = is_boilerplate | has_controls | (link_density_bin > 2)
    # "by_story" is relative to the innermost container that holds both the headline and other non-link text.
    is_story_candidate = (
        (kind == CONTAINER)
        & (headline_relation == 1)
        & (prose_chars > prose_chars[headline])
    )
    story_relation = np.where(
        has_headline,
        _relative_position(
            forest, _argmax_per_page(forest, is_story_candidate * forest.depth)
        ),
        6,
    )
    is_repeated = (
        (kind == CONTAINER)
        & (forest.twins > 1)
        & (forest.total_below(kind == TEXT) > 1)
    )
    prose_share_bin = 1 + np.digitize(
        prose_chars / np.maximum(prose_chars[root], 1), (0.05, 0.2, 0.5, 0.8, 0.999)
    )
    return {
        "tag": forest.tag,
        "kind": kind,
        "hint": forest.hint,
        "links": link_density_bin,
        "length": np.digitize(chars, (1, 25, 80, 250, 1000)),
        "blocks": np.digitize(forest.total_below(kind == TEXT), (2, 3, 6)),
        "central": centrality,
        "prose_share": (kind == CONTAINER) * prose_share_bin,
        "twin_links": (kind == CONTAINER)
        * (np.minimum(forest.twins, 3) * 5 + link_density_bin),
        "repeats_below": np.minimum(forest.total_below(is_repeated), 2),
        "by_headline": headline_relation,
        "by_story": story_relation,
        "by_bulk": best_container_relation,
        "by_article": article_relation,
        "by_main": encode_landmark_relation(forest.has_tag("main")),
        "by_name": content_hint_relation,
        "by_content": np.maximum(article_relation, content_hint_relation),
        "has_controls": has_controls,
        "is_aside": in_boilerplate,
        "is_container": kind == CONTAINER,
        "is_core": centrality == 2,
        "is_header": marked_as_header(forest),
        "is_marked": is_boilerplate,
        "is_repeated": forest.within(is_repeated),
        "is_suspect": is_likely_boilerplate,
    }


def _find_headline(
    forest: Forest, in_boilerplate: np.ndarray, prose_chars: np.ndarray
) -> np.ndarray:
    """Return the most likely headline of each node's page, or the root if none. Site header headings are ignored."""
    in_content = forest.within(
        forest.has_tag("article", "main") | (forest.hint & SAYS_CONTENT > 0)
    )
    in_site_header = forest.within(marked_as_header(forest)) & ~in_content
    scores = 1 + (prose_chars > 0) + 2 * in_content + 3 * forest.has_tag("h1")
    return _argmax_per_page(
        forest,
        scores * (forest.has_tag("h1", "h2") & ~in_boilerplate & ~in_site_header),
    )


def _argmax_per_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest-scoring node on each node's page, taking the first on ties."""
    is_max = scores == np.maximum.reduceat(scores, forest.roots)[forest.page]
    return np.minimum.reduceat(
        np.where(is_max, forest.nodes, len(scores)), forest.roots
    )[forest.page]


def _relative_position(forest: Forest, reference: np.ndarray) -> np.ndarray:
    """Encode each node's position relative to ``reference``.

    The codes are preceding (0), ancestor (1), self (2), descendant (3), following sibling (4) and other following (5).
    """
    nodes = forest.nodes
    is_sibling = forest.parent == forest.parent[reference]
    conditions = [
        forest.end <= reference,
        nodes < reference,
        nodes == reference,
        nodes < forest.end[reference],
        is_sibling,
    ]
    return np.select(conditions, range(5), 5)


def _nearest_marked_ancestor(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor-or-self selected by ``mask``. The mask must include all roots."""
    nearest = np.where(mask, forest.nodes, forest.parent)
    while not mask[nearest].all():
        nearest = nearest[nearest]
    return nearest
