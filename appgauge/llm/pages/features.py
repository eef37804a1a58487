"""Language-independent DOM node features, vectorized over a batch of pages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np

from appgauge.llm.pages.cues import BOILERPLATE_MASK, CUE_BITS, LOOSE_CLASS, LOOSE_ID
from appgauge.llm.pages.dom import HEADING_TAGS, PHRASE, TEXT, Node, parse_page
from appgauge.llm.words import lengths_to_offsets

# Text formatting tags by category. All other elements are treated as layout containers.
_TAG_CATEGORIES = {
    "text": {TEXT},
    "phrase": {PHRASE},
    "paragraph": {"p"},
    "title": {"h1"},
    "heading": HEADING_TAGS - {"h1"},
    "list": {"ul", "ol", "li", "dl", "dt", "dd"},
    "inset": {
        "blockquote",
        "pre",
        "figure",
        "figcaption",
        "caption",
        "details",
        "summary",
    },
    "table": {"table", "thead", "tbody", "tfoot", "tr", "td", "th"},
}
_CATEGORY_INDEX_BY_TAG = {
    tag: index for index, tags in enumerate(_TAG_CATEGORIES.values()) for tag in tags
}


class DomForest:
    """The DOM trees of a batch of pages, stored as flat per-node arrays in document order.

    Nodes are in pre-order, so each subtree is contiguous and its sum is the difference of two
    prefix sums.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[Node] = []
        for html in pages:
            parse_page(html, nodes)
        columns = Node(*zip(*nodes))
        self.texts = columns.text
        self.node = np.arange(len(nodes))
        self.parent = np.array(columns.parent)
        self.depth = np.array(columns.depth)
        self.cues = np.array(columns.cues)
        self.link_chars = np.array(columns.link_chars)
        self.pieces = columns.pieces
        self.naming = np.array(columns.naming)
        self.is_section = np.array([tag == "section" for tag in columns.tag])
        self.is_article = np.array([tag in ("article", "main") for tag in columns.tag])
        self.chars = np.array([*map(len, columns.text)])
        self.tags = np.array(columns.inline_tags) + (self.chars == 0)
        self.kind = np.array(
            [_CATEGORY_INDEX_BY_TAG.get(tag, -1) for tag in columns.tag]
        )
        style_ids: dict[str, int] = {}
        self.style = np.array(
            [style_ids.setdefault(style, len(style_ids)) for style in columns.style]
        )
        self.page = np.cumsum(self.depth == 0) - 1
        self.root = np.flatnonzero(self.depth == 0)[self.page]

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        by_depth = np.argsort(self.depth, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depth)))[1:-1]

    @cached_property
    def end(self) -> np.ndarray:
        """The exclusive end index of each node's subtree."""
        end = self.node + 1
        for level in reversed(self.levels):
            np.maximum.at(end, self.parent[level], end[level])
        return end

    def is_a(self, category: str) -> np.ndarray:
        return self.kind == list(_TAG_CATEGORIES).index(category)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def gather(self, targets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by target node index (scatter-add)."""
        return np.bincount(targets, values, len(self.node))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.node, self.parent)
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node of each node's page, breaking ties by document order."""
        return np.lexsort((-scores, self.page))[self.root]

    def holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        return (ancestor <= descendant) & (descendant < self.end[ancestor])


def extract_node_features(forest: DomForest) -> np.ndarray:
    """Return one feature row per node. Text nodes share most features with their parent element."""
    element = np.where(forest.is_a("text"), forest.parent, forest.node)
    chars = forest.below(forest.chars)
    link_chars = forest.below(forest.link_chars)
    block_counts = forest.below(forest.chars > 0)
    # Treat table cells with multiple text blocks as layout containers and the rest as data cells.
    own_block_counts = forest.gather(
        forest.parent, block_counts * ~forest.is_a("table")
    )
    container = forest.nearest(
        (forest.kind < 0) | (forest.is_a("table") & (own_block_counts > 1))
    )
    link_density = _safe_ratio(link_chars, chars)
    page_share = _safe_ratio(chars, chars[forest.root])
    paragraph_counts = forest.below(forest.is_a("paragraph"))
    density_features = [
        chars,
        block_counts,
        link_density,
        page_share,
        _safe_ratio(chars, forest.below(forest.tags)),
    ]
    char_offsets = lengths_to_offsets(forest.chars)[:-1]
    sibling_features = _compute_sibling_features(forest, chars)
    # Comments and widgets start with an author or caption, and their outer container repeats.
    first_text_node = np.minimum(
        np.searchsorted(char_offsets, char_offsets, "right") - 1, forest.end - 1
    )
    outer_container = container[forest.parent[container]]
    columns = [
        *density_features,
        *(values[first_text_node[container]] for values in (chars, link_density)),
        forest.kind[element[first_text_node[container]]],
        *(values[outer_container] for values in (*density_features, *sibling_features)),
        *(
            values[container]
            for values in (
                *density_features,
                paragraph_counts,
                forest.depth,
                *sibling_features,
            )
        ),
        *(values[element] for values in sibling_features),
        *(
            values[forest.parent[element]]
            for values in (link_density, paragraph_counts)
        ),
        *(
            forest.is_a(category)[element]
            for category in _TAG_CATEGORIES
            if category != "text"
        ),
        *(
            forest.is_a(category)[forest.parent[element]]
            for category in ("list", "inset")
        ),
        forest.is_a("text"),
        element == container,
        _safe_ratio(char_offsets - char_offsets[forest.root], chars[forest.root]),
        *_compute_landmark_features(forest, container, link_density, page_share),
    ]
    return np.stack(columns, axis=1, dtype=np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_sibling_features(forest: DomForest, chars: np.ndarray) -> list[np.ndarray]:
    """Compute sibling counts and text shares, per node and per style, plus first/last child flags."""
    _, style_group = np.unique(
        forest.parent * len(forest.node) + forest.style, return_inverse=True
    )
    return [
        np.bincount(forest.parent)[forest.parent],
        _safe_ratio(chars, chars[forest.parent]),
        np.bincount(style_group)[style_group],
        _safe_ratio(np.bincount(style_group, chars)[style_group], chars[forest.parent]),
        forest.node == forest.parent + 1,
        forest.end == forest.end[forest.parent],
    ]


def _compute_landmark_features(
    forest: DomForest,
    container: np.ndarray,
    link_density: np.ndarray,
    page_share: np.ndarray,
) -> list[np.ndarray]:
    """Compute node positions relative to cue-marked regions, the headline and the densest prose."""
    node = forest.node
    has_content_cue = forest.cues & CUE_BITS["content"] > 0
    region = forest.nearest(forest.cues & BOILERPLATE_MASK > 0)
    content = forest.nearest(has_content_cue)
    has_title = forest.below(forest.is_a("title")) > 0
    # Avoid false positives: a page wrapper may be named after its sidebar, and articles have headers.
    is_page_wrapper = has_title[region] & (page_share[region] > 0.5)
    in_content = content[region] != forest.root
    is_header_candidate = (
        has_title | (forest.below(forest.is_a("heading")) > 0) | (forest.kind >= 0)
    )
    is_article_header = (
        in_content
        & (
            is_header_candidate & (forest.cues & BOILERPLATE_MASK == CUE_BITS["header"])
        )[region]
    )
    # On a titled section or a single block, a name like "side-effects" is a topic, not boilerplate.
    has_heading = forest.is_a("heading")[np.minimum(node + 1, forest.end - 1)]
    is_anchor = (forest.naming == LOOSE_ID) & (has_heading | (forest.kind >= 0))
    is_comment_or_ad = forest.cues & (CUE_BITS["comments"] | CUE_BITS["advert"]) > 0
    is_anchor |= (
        (forest.naming == LOOSE_CLASS)
        & has_heading
        & forest.is_section
        & ~is_comment_or_ad
    )
    is_topic_anchor = in_content & (is_anchor & (link_density < 0.5))[region]
    is_boilerplate = (
        (region != forest.root)
        & ~is_page_wrapper
        & ~is_article_header
        & ~is_topic_anchor
    )

    heading_rank = np.select([forest.is_a("title"), forest.is_a("heading")], [2, 1], 0)
    headline = forest.best_of_page(
        heading_rank * ~is_boilerplate * (link_density < 0.5)
    )
    prose_chars = (forest.chars - forest.link_chars) * ~is_boilerplate
    prose_score = forest.gather(container, np.sqrt(prose_chars))
    densest_container = forest.best_of_page(prose_score)
    # Find the smallest element that contains the headline and enough additional prose.
    has_enough_prose = (
        forest.below(prose_chars) - forest.below(prose_chars)[headline] > 60
    )
    article_root = forest.nearest(has_enough_prose)[headline]

    columns = [
        *(forest.cues[region] & cue > 0 for cue in CUE_BITS.values()),
        is_boilerplate,
        is_topic_anchor,
        in_content,
        forest.is_article[forest.nearest(forest.is_article)],
        forest.naming[region],
        *(
            values[indices]
            for values in (has_heading, forest.is_section)
            for indices in (region, container)
        ),
        forest.kind[region] < 0,
        region != forest.root,
        page_share[region],
        content != forest.root,
        forest.depth[content] - forest.depth[region],
        forest.depth[container] - forest.depth[content],
        forest.below(has_content_cue) > 0,
        forest.below(has_content_cue)[forest.root] > 0,
        _safe_ratio(prose_score, prose_score[densest_container])[container],
        _safe_ratio(forest.below(prose_chars), forest.below(prose_chars)[forest.root]),
        heading_rank[headline],
    ]
    for landmark in (headline, article_root, densest_container):
        common_ancestor = forest.nearest(forest.holds(node, landmark))
        columns += [
            forest.holds(node, landmark),
            forest.holds(content, landmark),
            np.sign(node - landmark) + (node >= forest.end[landmark]),
            forest.depth[landmark] - forest.depth[common_ancestor],
            forest.depth[container] - forest.depth[common_ancestor],
        ]
    return columns
