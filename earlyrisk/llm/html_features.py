"""Per-node features for the extraction model: text density, tags and attributes, position, siblings and page context."""

from __future__ import annotations

import numpy as np

from earlyrisk.llm.html_tree import CUE_WORDS, KIND_CODES, BlockTrees
from earlyrisk.llm.ragged import sizes_to_offsets

_CUE_BITS = {group: 1 << bit for bit, group in enumerate(CUE_WORDS)}
_NAMED_KINDS = [
    "text",
    "article",
    "main",
    "paragraph",
    "headline",
    "heading",
    "quotation",
    "item",
    "cell",
    "box",
]


class NodeFeatures:
    """Features for every node in a batch. ``chars`` is the character count of each node's subtree."""

    def __init__(self, trees: BlockTrees):
        self._trees, self._levels = trees, trees.levels()
        self._nodes = np.arange(len(trees.parents))
        self._pages = np.repeat(trees.roots, trees.stops[trees.roots] - trees.roots)
        self._own_chars = np.fromiter(map(len, trees.texts), np.int64)
        self.chars = self._in_subtree(self._own_chars)
        self._link_chars = self._in_subtree(trees.link_chars)
        self._prose = self.chars - self._link_chars
        self._prose_share = _safe_ratio(self._prose, self._prose[self._pages])
        self._headlines = self._in_subtree(trees.kinds == KIND_CODES["headline"])
        self._is_clutter = trees.cues & ~_CUE_BITS["content"] != 0

    def matrix(self) -> np.ndarray:
        groups = [
            self._density(),
            self._names(),
            self._place(),
            self._siblings(),
            self._relation_to_core(),
        ]
        return np.column_stack(
            [feature.astype(np.float32) for group in groups for feature in group]
        )

    def holding(self, leaf_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose subtree contains a leaf in ``leaf_mask``."""
        return self._in_subtree(leaf_mask) > 0

    def _density(self) -> list[np.ndarray]:
        trees = self._trees
        n_texts = self._in_subtree(self._own_chars > 0)
        link_density = _safe_ratio(self._link_chars, self.chars)
        n_controls = self._in_subtree(trees.controls)
        return [
            np.log1p(self.chars),
            self._prose_share,
            link_density,
            link_density[trees.parents],
            _safe_ratio(self.chars, trees.stops - self._nodes),
            _safe_ratio(self.chars, n_texts),
            n_texts,
            _safe_ratio(n_controls, n_texts),
            _safe_ratio(
                self._in_subtree(np.array(["©" in text for text in trees.texts])),
                n_texts,
            ),
        ]

    def _names(self) -> list[np.ndarray]:
        """Compute features from each node's tag, attribute cues and nearest content and boilerplate ancestors."""
        trees = self._trees
        is_content = self._trees.cues & _CUE_BITS["content"] != 0
        inherited_cues = self._passed_down(trees.cues, np.bitwise_or)
        content = self._nearest(is_content & ~self._is_clutter)
        boilerplate = self._nearest(self._is_clutter)
        article = self._nearest(trees.kinds == KIND_CODES["article"])
        content_chars = self._in_subtree(self._own_chars * (content > boilerplate))
        return [
            *[trees.kinds == KIND_CODES[kind] for kind in _NAMED_KINDS],
            *[inherited_cues & bit != 0 for bit in _CUE_BITS.values()],
            is_content,
            self._is_clutter,
            trees.depths[content] - trees.depths[boilerplate],
            np.where(self._is_clutter[boilerplate], self._prose_share[boilerplate], 2),
            self._is_clutter[boilerplate] & (self._headlines[boilerplate] == 0),
            _safe_ratio(
                self._in_subtree(self._own_chars * (boilerplate > content)), self.chars
            ),
            _safe_ratio(content_chars, self.chars),
            _safe_ratio(content_chars, self.chars)[self._pages],
            np.where(article == self._pages, -1, self._headlines[article] > 0),
        ]

    def _place(self) -> list[np.ndarray]:
        char_offsets = sizes_to_offsets(self._own_chars)[:-1]
        start = _safe_ratio(
            char_offsets - char_offsets[self._pages], self.chars[self._pages]
        )
        return [
            self._trees.depths,
            start,
            start + _safe_ratio(self.chars, self.chars[self._pages]),
            self._headlines > 0,
        ]

    def _siblings(self) -> list[np.ndarray]:
        trees, parents = self._trees, self._trees.parents
        max_child_prose = np.zeros(len(parents), np.int64)
        np.maximum.at(max_child_prose, parents, self._prose * (trees.depths > 0))
        n_children = self._in_children(np.ones(len(parents)))
        n_paragraphs = self._in_children(trees.kinds == KIND_CODES["paragraph"])
        _, group_ids, group_sizes = np.unique(
            parents * len(KIND_CODES) + trees.kinds,
            return_inverse=True,
            return_counts=True,
        )
        return [
            n_children,
            n_children[parents],
            _safe_ratio(group_sizes[group_ids], n_children[parents]),
            _safe_ratio(n_paragraphs, n_children)[parents],
            _safe_ratio(self._prose, max_child_prose[parents]),
            self._prose_share[parents],
            self._headlines[parents] > 0,
        ]

    def _relation_to_core(self) -> list[np.ndarray]:
        """Compute each node's position relative to the likely article body and the last headline in or before it.

        The body is the element with the most non-link text in its child blocks, with boilerplate heavily down-weighted.
        """
        trees, page_roots = self._trees, self._pages
        boilerplate = self._nearest(self._is_clutter & (self._headlines == 0))
        weighted_chars = (self._own_chars - trees.link_chars) * np.where(
            boilerplate == page_roots, 1, 0.01
        )
        body_scores = (
            self._in_children(self._in_children(weighted_chars))
            + self._in_children(weighted_chars) / 2
        )
        order = np.lexsort([-body_scores, page_roots])
        bodies = order[page_roots]
        is_headline = trees.kinds == KIND_CODES["headline"]
        headlines = np.maximum(
            np.maximum.accumulate(self._nodes * is_headline)[trees.stops[bodies] - 1],
            page_roots,
        )

        features = []
        for anchor in (bodies, headlines):
            is_ancestor = (self._nodes <= anchor) & (anchor < trees.stops)
            lca = self._nearest(is_ancestor)
            relation = np.select(
                [is_ancestor, self._nodes < anchor, self._nodes < trees.stops[anchor]],
                [3, 0, 2],
                1,
            )
            features += [
                relation,
                trees.depths[anchor] - trees.depths[lca],
                trees.depths - trees.depths[lca],
            ]
        return [
            *features,
            np.where(
                headlines == page_roots, 0, np.sign(trees.stops - 0.5 - headlines)
            ),
        ]

    def _in_subtree(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self._trees.stops] - prefix_sums[:-1]

    def _in_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._trees.parents, values * (self._trees.depths > 0), len(values)
        )

    def _passed_down(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        values = values.copy()
        for level in self._levels:
            values[level] = combine(values[level], values[self._trees.parents[level]])
        return values

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor in ``mask`` (including itself), falling back to the page root."""
        return self._passed_down(np.where(mask, self._nodes, self._pages), np.maximum)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
