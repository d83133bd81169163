"""Extract a page's main text by pruning low-importance subtrees using a site style tree."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from acquaint.arguments import require_share
from acquaint.llm.html_outline import Node, Outline, Role

# A node on fewer than this many pages, and on at most half of its host's pages, is too rare to be
# treated as part of a template.
MIN_PAGES = 5


class NodeImportance(NamedTuple):
    """Statistics for one node across a host's pages; see ``site_style.build_style_tree``."""

    pages: int
    styles: int
    presentation: float
    content: float
    mean_chars: float


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning subtrees with less than ``least_share`` of the main text's importance.

    A subtree's importance is the mean content importance of its text, with link text scored as
    zero. Each style after the first raises it by ``1 - attenuation`` of the remaining distance to
    the presentation importance.

    Entropy cannot distinguish an article from other content that varies by page, such as rotating
    adverts and reader comments, and gives no signal for a single page. With ``trusts_markup``,
    nodes that the markup identifies as boilerplate or as outside the article are also pruned.
    """

    least_share: float = 0.5
    attenuation: float = 0.9
    trusts_markup: bool = True

    def __post_init__(self) -> None:
        require_share(least_share=self.least_share, attenuation=self.attenuation)

    def main_text(
        self, outline: Outline, style_tree: Mapping[int, NodeImportance]
    ) -> str:
        """Return the retained text blocks, joined by spaces.

        Nodes missing from ``style_tree`` default to full importance.
        """
        nodes = outline.nodes
        node_stats = _resolve_importances(outline.nodes, style_tree)
        scores = [
            stats.content * _non_link_ratio(node)
            for node, stats in zip(nodes, node_stats)
        ]
        is_excluded = (
            flag_boilerplate(nodes) if self.trusts_markup else [False] * len(nodes)
        )
        candidates = [
            n for n, node in enumerate(nodes) if node.chars and not is_excluded[n]
        ]
        if not candidates:
            return ""
        headline_ancestors = _collect_ancestors(
            nodes, [n for n in candidates if nodes[n].has_headline]
        )
        if self.trusts_markup:
            candidates = _filter_semantic_candidates(
                nodes, candidates, headline_ancestors
            )
        main_node = max(candidates, key=lambda n: scores[n] * node_stats[n].mean_chars)
        threshold = self.least_share * scores[main_node]

        if self.trusts_markup:
            headlines = [
                n
                for n in headline_ancestors
                if nodes[n].has_headline and node_stats[n].content >= threshold
            ]
            article_nodes = _find_enclosing_article(
                nodes, main_node, _collect_ancestors(nodes, headlines)
            )
            is_excluded = [
                excluded or n not in article_nodes
                for n, excluded in enumerate(is_excluded)
            ]
            for n in headlines:
                scores[n] = node_stats[n].content
        subtree_scores = self._composite(nodes, node_stats, scores, is_excluded)
        main_path = _collect_ancestors(nodes, [main_node])
        pruned_nodes = _collect_descendants(
            nodes,
            {n for n, score in enumerate(subtree_scores) if score < threshold}
            - main_path,
        )
        is_retained = [
            not is_excluded[n]
            and n not in pruned_nodes
            and self._raised(scores[n], node_stats[n]) >= threshold
            for n in range(len(nodes))
        ]
        return " ".join(text for node, text in outline.blocks if is_retained[node])

    def _composite(
        self,
        nodes: list[Node],
        node_stats: list[NodeImportance],
        scores: list[float],
        is_excluded: list[bool],
    ) -> list[float]:
        """Compute the composite importance of each node's subtree, bottom-up."""
        chars = [
            0 if excluded else node.chars for node, excluded in zip(nodes, is_excluded)
        ]
        weighted_sums = [size * score for size, score in zip(chars, scores)]
        subtree_scores = [0.0] * len(nodes)
        for n in reversed(range(len(nodes))):
            subtree_scores[n] = self._raised(
                weighted_sums[n] / max(chars[n], 1), node_stats[n]
            )
            if n:
                chars[nodes[n].parent] += chars[n]
                weighted_sums[nodes[n].parent] += chars[n] * subtree_scores[n]
        return subtree_scores

    def _raised(self, content_score: float, stats: NodeImportance) -> float:
        presentation_weight = 1 - self.attenuation ** (stats.styles - 1)
        return content_score + presentation_weight * max(
            stats.presentation - content_score, 0
        )


def flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Return whether each node is in a subtree that the markup identifies as boilerplate.

    A ``Role.SUSPECT`` node is exempt if it is a page wrapper, meaning it contains the main element,
    an article with a headline, or a headline and most of the text.
    """
    definite_boilerplate = _collect_descendants(
        nodes, {n for n, node in enumerate(nodes) if node.role is Role.FURNITURE}
    )
    chars = [
        0 if n in definite_boilerplate else node.chars for n, node in enumerate(nodes)
    ]
    for n in reversed(range(1, len(nodes))):
        chars[nodes[n].parent] += chars[n]
    headline_ancestors = _collect_ancestors(
        nodes, [n for n, node in enumerate(nodes) if node.has_headline]
    )
    content_roots = [
        n
        for n in headline_ancestors
        if nodes[n].role is Role.ARTICLE or 2 * chars[n] > chars[0]
    ]
    content_roots += [n for n, node in enumerate(nodes) if node.role is Role.MAIN]
    suspected_boilerplate = {
        n for n, node in enumerate(nodes) if node.role is Role.SUSPECT
    }
    boilerplate = definite_boilerplate | _collect_descendants(
        nodes, suspected_boilerplate - _collect_ancestors(nodes, content_roots)
    )
    return [n in boilerplate for n in range(len(nodes))]


def _resolve_importances(
    nodes: list[Node], style_tree: Mapping[int, NodeImportance]
) -> list[NodeImportance]:
    defaults = [NodeImportance(1, 1, 1.0, 1.0, node.chars) for node in nodes]
    node_stats = [
        style_tree.get(node.key, default) for node, default in zip(nodes, defaults)
    ]
    min_pages = min(MIN_PAGES, node_stats[0].pages // 2 + 1)
    return [
        stats if stats.pages >= min_pages else default
        for stats, default in zip(node_stats, defaults)
    ]


def _filter_semantic_candidates(
    nodes: list[Node], candidates: list[int], headline_ancestors: set[int]
) -> list[int]:
    """Prefer candidates in an article with a headline, then in any article or the main element."""
    article_nodes = {n for n, node in enumerate(nodes) if node.role is Role.ARTICLE}
    main_nodes = {n for n, node in enumerate(nodes) if node.role is Role.MAIN}
    for roots in (article_nodes & headline_ancestors, article_nodes | main_nodes):
        descendants = _collect_descendants(nodes, roots)
        if matches := [
            n for n in candidates if n in descendants and _non_link_ratio(nodes[n])
        ]:
            return matches
    return candidates


def _find_enclosing_article(
    nodes: list[Node], main_node: int, headline_ancestors: set[int]
) -> set[int]:
    """Return the nodes of the article element that encloses ``main_node``.

    Fall back to the smallest enclosing subtree that contains a headline, is the main element or is
    the whole page. The fallback includes siblings with the same label, except for ``div`` and ``td``.
    """
    path = sorted(_collect_ancestors(nodes, [main_node]), reverse=True)
    if articles := [n for n in path if nodes[n].role is Role.ARTICLE]:
        return _collect_descendants(
            nodes,
            {next((n for n in articles if n in headline_ancestors), articles[-1])},
        )
    container = next(
        n
        for n in path
        if n in headline_ancestors or nodes[n].role is Role.MAIN or not n
    )
    if nodes[container].label in ("div", "td"):
        return _collect_descendants(nodes, {container})
    sibling_key = nodes[container].parent, nodes[container].label
    return _collect_descendants(
        nodes,
        {n for n, node in enumerate(nodes) if (node.parent, node.label) == sibling_key},
    )


def _non_link_ratio(node: Node) -> float:
    return max(1 - node.link_chars / max(node.chars, 1), 0)


def _collect_ancestors(nodes: list[Node], start_nodes: list[int]) -> set[int]:
    """Return the indices of the given nodes and all their ancestors."""
    ancestors = set()
    for n in start_nodes:
        while n >= 0 and n not in ancestors:
            ancestors.add(n)
            n = nodes[n].parent
    return ancestors


def _collect_descendants(nodes: list[Node], roots: set[int]) -> set[int]:
    """Return the indices of the given nodes and all their descendants."""
    descendants = set(roots)
    for n, node in enumerate(nodes):
        if node.parent in descendants:
            descendants.add(n)
    return descendants
