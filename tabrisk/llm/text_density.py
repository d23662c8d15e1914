"""Main-text extraction using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each element is scored by its link-adjusted density and by its
density sum, the total density of its children. The element with the highest sum is the primary content node. The
minimum density on its path to the body is the threshold for other subtrees, and within each subtree that meets it, the
element with the highest sum is also content.

Density alone cannot distinguish an article from a long notice or a user comment, so three heuristics are added:

- Elements that the markup identifies as boilerplate count as link text and are never returned.
- A secondary dense subtree must be substantial or be a sibling that continues the primary node.
- Content is restricted to the ``article`` elements that contain dense subtrees if one of them contains the primary
  node, or if a separate article contains the title and substantial text. A short teaser does not trigger this rule.
"""

import math
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabrisk.llm.corpus import map_slices, sanitize_text
from tabrisk.llm.html_tree import HEADING_TAGS, Element, Page, parse_html

# A secondary subtree is substantial if it reaches this fraction of both the primary node's density sum and density.
_MIN_CONTENT_RATIO = 1 / 3

# Elements that contain text blocks rather than being one. A container is a menu if its link text exceeds this ratio.
_CONTAINER_TAGS = frozenset(
    "article center div dl figure main ol section table tbody td tr ul".split()
)
_MENU_LINK_RATIO = 0.7


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalised by the proportion of link text and link tags. Zero counts are set to one."""
    if chars == link_chars:
        return 0.0
    non_link_chars = chars - link_chars
    tags = tags or 1
    link_chars = link_chars or 1
    links = links or 1
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / links, base)


class _SubtreeStats:
    """Statistics for the subtree of each element, indexed so that parents precede their children."""

    def __init__(self, page: Page):
        self.tags = [element.tag for element in page.elements]
        self.parents = [element.parent for element in page.elements]
        own_chars = [0] * len(self.tags)
        for element, _, text in page.runs:
            own_chars[element] += len(text.strip())
        self.chars = self._totals(own_chars)
        has_title = self._totals([tag in ("h1", "main") for tag in self.tags])
        markup_flags = (element.is_furniture for element in page.elements)
        confirmed = [
            flag and not (has_title[node] and self._is_wrapper(node))
            for node, flag in enumerate(markup_flags)
        ]
        self.is_furniture = self.inherited(confirmed)
        is_link = [
            tag == "a" or boilerplate
            for tag, boilerplate in zip(self.tags, self.is_furniture, strict=True)
        ]
        self.link_chars = self._totals(
            [
                n * in_link
                for n, in_link in zip(own_chars, self.inherited(is_link), strict=True)
            ]
        )
        self.links = [
            total - link
            for total, link in zip(self._totals(is_link), is_link, strict=True)
        ]
        descendant_counts = [total - 1 for total in self._totals([1] * len(own_chars))]
        page_link_ratio = self.link_chars[0] / (self.chars[0] or 1)
        counts = zip(
            self.chars, descendant_counts, self.link_chars, self.links, strict=True
        )
        self.density = [
            composite_density(*node_counts, page_link_ratio) for node_counts in counts
        ]
        sums = [0.0] * len(own_chars)
        for parent, density in zip(self.parents[1:], self.density[1:], strict=True):
            sums[parent] += density
        # An element's direct text is not counted in any child's density, so use its own density as a lower bound.
        self.sums = list(map(max, sums, self.density))

    def _is_wrapper(self, node: int) -> bool:
        """Detect content wrappers, which some sites mark up as a form or name after the sidebar or comments."""
        has_most_text = (
            self.tags[node] != "header" and 2 * self.chars[node] > self.chars[0]
        )
        return has_most_text or self.tags[node] in ("article", "main")

    def _totals(self, values: list) -> list[int]:
        totals = list(values)
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += totals[node]
        return totals

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Return whether the flag is set on each element or any of its ancestors."""
        flags = list(flags)
        for node in range(1, len(flags)):
            flags[node] = flags[node] or flags[self.parents[node]]
        return flags

    def largest_sums(self) -> list[int]:
        """Return the node with the highest density sum in each element's subtree, preferring the outermost on ties."""
        sums = self.sums
        best_nodes = list(range(len(self.sums)))
        for node in range(len(sums) - 1, 0, -1):
            parent = self.parents[node]
            if (sums[best_nodes[node]], -best_nodes[node]) > (
                sums[best_nodes[parent]],
                -best_nodes[parent],
            ):
                best_nodes[parent] = best_nodes[node]
        return best_nodes

    def is_menu(self, node: int) -> bool:
        """Check for a link-heavy container. Tables are evaluated as a whole, since a cell may be just a link."""
        is_container = self.tags[node] in _CONTAINER_TAGS and self.tags[node] not in (
            "td",
            "tr",
        )
        return (
            is_container and self.link_chars[node] > _MENU_LINK_RATIO * self.chars[node]
        )

    def path(self, node: int) -> list[int]:
        """Return the element and its ancestors, up to the body."""
        path = [node]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path


def _is_content_sibling(element: Element, primary: Element) -> bool:
    """Check whether an element is a sibling of the primary node and is either a text block or a matching container."""
    is_distinctive = bool(primary.attributes.strip()) or primary.tag == "section"
    matches_primary = is_distinctive and (element.tag, element.attributes) == (
        primary.tag,
        primary.attributes,
    )
    return element.parent == primary.parent and (
        element.tag not in _CONTAINER_TAGS or matches_primary
    )


def _find_dense_subtrees(page: Page, stats: _SubtreeStats) -> tuple[int, set[int]]:
    """Return the primary content node and the roots of all subtrees that qualify as content by density."""
    best_nodes = stats.largest_sums()
    nodes = range(len(page.elements))
    primary = best_nodes[0]
    threshold = min(stats.density[node] for node in stats.path(primary))
    is_sparse = stats.inherited(
        [density < threshold or not density for density in stats.density]
    )
    roots = {
        root
        for root in {best_nodes[node] for node in nodes if not is_sparse[node]}
        if all(
            metric[root] >= _MIN_CONTENT_RATIO * metric[primary]
            for metric in (stats.sums, stats.density)
        )
        or _is_content_sibling(page.elements[root], page.elements[primary])
    }
    # Headings are too short to be dense, so include those that are siblings of a content root.
    root_parents = {stats.parents[root] for root in roots}
    headings = (
        node
        for node in nodes
        if stats.tags[node] in HEADING_TAGS and stats.density[node]
    )
    return primary, roots | {
        node for node in headings if stats.parents[node] in root_parents
    }


def _restrict_to_articles(
    stats: _SubtreeStats, primary: int, title: int, roots: set[int]
) -> set[int]:
    """Return the articles containing dense subtrees if the main content is an article, otherwise ``roots``."""
    articles = [None] * len(stats.tags)
    for node in range(1, len(articles)):
        articles[node] = (
            node if stats.tags[node] == "article" else articles[stats.parents[node]]
        )
    dense_articles = {
        articles[root]
        for root in roots
        if root == primary or stats.tags[root] not in HEADING_TAGS
    } - {None}
    if articles[primary]:
        return dense_articles
    title_article = articles[title]
    is_substantial = (
        title_article
        and stats.chars[title_article] >= _MIN_CONTENT_RATIO * stats.chars[primary]
    )
    return (
        dense_articles | {title_article}
        if is_substantial and primary not in stats.path(title)
        else roots
    )


def _content_mask(page: Page) -> list[bool]:
    """Return whether each element's direct text is part of the main text."""
    stats = _SubtreeStats(page)
    nodes = range(len(page.elements))
    primary, roots = _find_dense_subtrees(page, stats)
    title = next(
        (node for node in nodes if stats.tags[node] == "h1" and stats.density[node]),
        primary,
    )
    ancestors = dict.fromkeys(stats.path(primary) + stats.path(title))
    roots = _restrict_to_articles(stats, primary, title, roots)
    is_selected = stats.inherited([node in roots for node in nodes])
    in_menu = stats.inherited(
        [node not in ancestors and stats.is_menu(node) for node in nodes]
    )
    return [
        is_selected[node] and not in_menu[node] and not stats.is_furniture[node]
        for node in nodes
    ]


def main_text(html: str) -> str:
    """Return the page's main text blocks in document order, one per line and separated by blank lines."""
    page = parse_html(html)
    is_content = _content_mask(page)
    runs = groupby(
        (run for run in page.runs if is_content[run[0]]), key=lambda run: run[1]
    )
    blocks = (
        " ".join("".join(text for _, _, text in block).split()) for _, block in runs
    )
    return "\n\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` in code points, without a shuffle.

    Every input row produces an output row, including duplicates and rows with a null id or URL. Null, empty and
    boilerplate-only pages yield an empty string, and a page without markup is one block. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> tuple:
        texts = [main_text(html) for html in batch["text"].to_pylist()]
        return batch["page_id"], batch["url"], texts, [len(text) for text in texts]

    id_columns = col("page_id").cast("bigint").alias("page_id"), col("url").cast(
        "string"
    ).alias("url")
    html_df = pages.select(*id_columns, sanitize_text("html").alias("text"))
    return map_slices(
        html_df,
        extract_batch,
        "page_id bigint, url string, text string, n_chars bigint",
    )
