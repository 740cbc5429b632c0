"""Extract the main text of web pages using composite text density.

Article content has many characters per tag and few links. Each node is scored by this density, and
the node with the highest sum of child densities is the core of the article. The minimum density on
the path from the body to the core is the threshold for additional sections. See Sun, Song and Liao,
"DOM Based Content Extraction via Text Density" (SIGIR 2011).
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.frames import limit_arrow_batch_size, sanitized_text
from minutebook.llm.html_blocks import Block, parse_blocks

_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# Elements that are never the article container, no matter how much of its text they hold.
_ARTICLE_TAGS = _HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dd",
    "figure",
}
# Minimum density sum for an additional section, as a fraction of the core's density sum.
_EXTRA_SECTION_RATIO = 0.3
# Minimum link count and link text ratio for classifying an element as a menu.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7
_BYLINE_CHARS = 60


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from each row's full ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed to a single
    space, and blocks are joined with newlines in document order.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no length or depth limit. Rows are processed independently, so duplicates
    are preserved and there is no shuffle. Existing columns with the output names are overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html.to_pylist()), pa.string())

    extracted = limit_arrow_batch_size(pages).withColumn(
        "text", extract_text(sanitized_text("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the article text from one page. If density sums tie, the first subtree is the core."""
    page = _Page(parse_blocks(html))
    roots = page.content_roots()
    is_content: list[bool] = []
    for node, block in enumerate(page.blocks):
        parent_is_content = node > 0 and is_content[block.parent]
        is_content.append(
            (parent_is_content or node in roots) and not page.is_noise[node]
        )
    content_blocks = (
        block for block, keep in zip(page.blocks, is_content, strict=True) if keep
    )
    return "\n".join(block.text for block in content_blocks if block.text)


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by the fractions of characters and tags that are links."""
    if chars <= link_chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = chars / (chars - link_chars) * link_chars + page_link_ratio * chars
    base = math.log(max(link_weight, 1) + math.e)
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


class _Page:
    """The blocks of a page, indexed in document order, with metrics for each subtree."""

    def __init__(self, blocks: list[Block]) -> None:
        self.blocks = blocks
        self._chars = self._totals([len(block.text) for block in blocks])
        self._links = self._totals([block.links for block in blocks])
        self._runs, self._headlines = self._count(""), self._count("h1")
        self.is_noise = self._noise()
        tags = self._totals([bool(block.tag) + block.links for block in blocks])
        # Count all boilerplate text as link text, so that it lowers the density of its ancestors.
        link_chars = self._totals(
            [
                len(b.text) if self.is_noise[node] else b.link_chars
                for node, b in enumerate(blocks)
            ]
        )
        page_link_ratio = link_chars[0] / max(self._chars[0], 1)
        node_metrics = zip(self._chars, tags, link_chars, self._links, strict=True)
        self._density = [
            composite_density(*metrics, page_link_ratio) for metrics in node_metrics
        ]
        self._density_sum = [0.0] * len(blocks)
        for node in range(1, len(blocks)):
            self._density_sum[blocks[node].parent] += self._density[node]

    def content_roots(self) -> set[int]:
        """Return the roots of the subtrees that make up the article."""
        blocks = self.blocks
        density = self._density
        density_sum = self._density_sum
        candidates = self._titled_articles() or range(len(blocks))
        core = max(candidates, key=density_sum.__getitem__)
        path = [core]
        while path[-1] > 0:
            path.append(blocks[path[-1]].parent)
        threshold = min(density[node] for node in path)
        containers = [node for node in path if blocks[node].tag not in _ARTICLE_TAGS]
        article = next(
            (n for n in containers if blocks[n].tag == "article"), containers[0]
        )
        article = min(
            node for node in containers if self._chars[node] == self._chars[article]
        )

        dense_nodes = set(path)
        for node in candidates:
            if blocks[node].parent in dense_nodes and density[node] >= threshold:
                dense_nodes.add(node)
        extra_sections = (
            n
            for n in dense_nodes - set(path)
            if self._is_further_part(n, article, core)
        )
        return {
            article,
            *extra_sections,
            *self._sections_of(article, dense_nodes),
            *self._top_of(article),
        }

    def _titled_articles(self) -> list[int]:
        """Return nodes in ``<article>`` elements with a headline and other text, in document order."""
        article_nodes: set[int] = set()
        for node, block in enumerate(self.blocks):
            is_titled = (
                block.tag == "article" and self._runs[node] > self._headlines[node] > 0
            )
            if block.parent in article_nodes or (is_titled and self._density[node] > 0):
                article_nodes.add(node)
        return sorted(article_nodes)

    def _is_further_part(self, node: int, article: int, core: int) -> bool:
        """Check if a dense node is an extra section. A single distant block is treated as a notice."""
        is_sibling = self.blocks[node].parent == self.blocks[article].parent > 0
        is_large = (
            self._density_sum[node] >= _EXTRA_SECTION_RATIO * self._density_sum[core]
        )
        return is_large and (
            self._runs[node] > 1 or (is_sibling and not self._links[node])
        )

    def _sections_of(self, article: int, dense_nodes: set[int]) -> list[int]:
        """Return siblings with the same markup as the article, from the first dense one to the last."""
        article_block = self.blocks[article]
        matching_siblings = [
            node for node, block in enumerate(self.blocks) if block == article_block
        ]
        if article_block.tag == "section":
            return matching_siblings
        range_nodes = (
            dense_nodes.intersection(matching_siblings)
            if article_block.style_class
            else {article}
        )
        first, last = min(range_nodes), max(range_nodes)
        return [node for node in matching_siblings if first <= node <= last]

    def _top_of(self, article: int) -> list[int]:
        """Find the headline and lead, which are too short to be dense and often precede the article."""
        blocks, intro_nodes = self.blocks, []
        if self._headlines[article]:
            return intro_nodes
        for node in range(article - 1, 0, -1):
            if self.is_noise[node]:
                if self._links[node] and node < blocks[article].parent:
                    break
            elif self._density[node] > 0 and blocks[node].tag in _HEADINGS | {"p"}:
                intro_nodes.append(node)
                if blocks[node].tag == "h1":
                    return intro_nodes
        siblings = (
            node
            for node in intro_nodes
            if blocks[node].parent == blocks[article].parent
        )
        return [node for node in siblings if blocks[node].tag in _HEADINGS]

    def _noise(self) -> list[bool]:
        """Flag nodes in boilerplate, menus or comment threads, except wrappers around the article."""
        blocks = self.blocks
        chars = self._chars
        links = self._links
        link_chars = self._totals([block.link_chars for block in blocks])
        main_counts = self._count("main")
        article_counts = self._count("article")
        comments = self._posts()
        plain_paragraphs = self._totals(
            [block.tag == "p" and not links[node] for node, block in enumerate(blocks)]
        )
        is_noise = [False]
        for node, block in enumerate(blocks[1:], start=1):
            has_most_text = (
                2 * (chars[node] - link_chars[node]) > chars[0] - link_chars[0]
            )
            has_article = self._headlines[node] or (
                article_counts[node] and not block.is_comment
            )
            can_wrap_article = block.tag not in ("aside", "footer", "nav")
            is_wrapper = main_counts[node] or (
                can_wrap_article and has_most_text and has_article
            )
            is_untitled_div = block.tag == "div" and not self._headlines[node]
            is_menu = (
                links[node] >= (1 if is_untitled_div else _MENU_LINKS)
                and link_chars[node] >= _MENU_LINK_SHARE * chars[node]
                and not plain_paragraphs[node]
            )
            is_comment = node in comments and not has_most_text
            is_boilerplate = (
                block.is_furniture or is_menu or is_comment
            ) and not is_wrapper
            is_noise.append(is_noise[block.parent] or is_boilerplate)
        return is_noise

    def _posts(self) -> set[int]:
        """Detect unmarked comments: siblings with the same structure, each a byline plus more text."""
        blocks = self.blocks
        sibling_groups = defaultdict(list)
        first_text_node = 0
        for node in range(len(blocks) - 1, 0, -1):
            block = blocks[node]
            if block.text:
                first_text_node = node
            elif block.tag in ("div", "article") and self._runs[node] > 1:
                byline = blocks[first_text_node].text
                byline_parent = blocks[blocks[first_text_node].parent]
                is_byline = len(byline) <= _BYLINE_CHARS and byline[-1] not in ".!?"
                if (
                    is_byline
                    and byline_parent.tag not in _HEADINGS
                    and not self._headlines[node]
                ):
                    signature = (
                        block.style_class,
                        byline_parent.tag,
                        first_text_node - node,
                        self._links[node],
                    )
                    sibling_groups[block.parent, signature].append(node)
        return {
            node
            for nodes in sibling_groups.values()
            if len(nodes) > 1
            for node in nodes
        }

    def _count(self, tag: str) -> list[int]:
        return self._totals([block.tag == tag for block in self.blocks])

    def _totals(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each node's subtree in place, and return the list."""
        for node in range(len(values) - 1, 0, -1):
            values[self.blocks[node].parent] += values[node]
        return values
