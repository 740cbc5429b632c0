"""Parse HTML into a tree of block elements, with the counts needed to compute text density.

Inline markup such as ``<b>`` carries no layout information and is often left unclosed, so it does
not create a node. All text between two block boundaries becomes a single leaf.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: block-level elements, void elements (no end tag) and elements whose text is skipped.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "related share sidebar social subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Block:
    """A block element, or a text node if ``tag`` is empty. Counts exclude descendants."""

    parent: int
    tag: str = ""
    text: str = ""
    link_chars: int = 0
    links: int = 0
    style_class: str = ""
    is_furniture: bool = False
    is_comment: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Parse a page into blocks in document order, starting with the body. Accepts any string."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but Python's parser may reject it.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    parser.close()
    parser.end_text()
    return parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_unread: bool
    is_link: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks = [Block(-1, "body")]
        self._stack = [_OpenElement("body", 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._stack[-1].is_unread:
            self.end_text()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._close_implied_by(tag)
        parent, attributes = self._stack[-1], dict(attrs)
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(attribute_text)}
        block = parent.block
        is_skipped = parent.is_unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not parent.is_unread:
            self.end_text()
            block = len(self.blocks)
            self.blocks.append(
                self._element(parent.block, tag, attributes.get("class"), words)
            )
        elif not words.isdisjoint(_ADVERT_WORDS):
            is_skipped = True
        is_link = tag == "a" and "href" in attributes and not is_skipped
        self._links += is_link
        self._stack.append(
            _OpenElement(tag, block, is_skipped, parent.is_link or is_link)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            current, parent = self._stack[-1], self._stack[-2]
            if current.block != parent.block:
                if tag not in _BLOCK_TAGS:
                    return
                self.end_text()
            self._n_open[self._stack.pop().tag] -= 1
            if current.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.is_unread:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if current.is_link else 0

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self._parts).split()):
            parent = self._stack[-1].block
            self.blocks.append(Block(parent, "", text, self._link_chars, self._links))
        self._parts.clear()
        self._link_chars = self._links = 0

    def _close_implied_by(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS and not any(map(self._n_open.get, _SKIPPED_TAGS)):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, set()) | {"p"}
            while (
                innermost := self.blocks[self._stack[-1].block].tag
            ) in tags_to_close:
                self.handle_endtag(innermost)

    def _element(
        self, parent: int, tag: str, style_class: str | None, words: set[str]
    ) -> Block:
        boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        if self._n_open["article"] or not words.isdisjoint(_ARTICLE_WORDS):
            boilerplate_markers.discard("header")
        element = Block(parent, tag, style_class=style_class or "")
        element.is_comment = not words.isdisjoint(_COMMENT_WORDS)
        element.is_furniture = bool(boilerplate_markers) or element.is_comment
        return element


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
