"""Split an HTML page into text blocks annotated with context from the enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "a": {"a"},
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sharing sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_NAMES = frozenset("article articlebody entry main post story".split())
# Names with these prefixes describe the surrounding layout, not the element, e.g. "has-sidebar".
_LAYOUT_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """Properties that text inherits from its enclosing elements."""

    unseen: bool = False
    furniture: int = (
        0  # sequence number of the innermost boilerplate element; 0 if there is none
    )
    article: bool = False
    heading: int = 0  # heading level
    link: bool = False


class Block(NamedTuple):
    """A block of text with character references decoded and whitespace collapsed."""

    text: str
    link_density: float
    context: ElementContext


def extract_blocks(html: str) -> list[Block]:
    """Return non-empty text blocks in document order, tolerating unclosed and unmatched tags."""
    parser = _BlockParser()
    # Marked sections are comments in HTML, but the standard parser fails on unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._n_open: Counter[str] = Counter()
        self._parts: list[tuple[str, ElementContext]] = []
        self._after_line_break = False
        self._numbers = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1][0])
        if tag == "br":
            if self._after_line_break:
                self.end_block()
            self.handle_data(" ")
            self._after_line_break = True
        elif tag not in _VOID_TAGS:
            context = _build_child_context(
                self._open[-1][1], tag, dict(attrs), next(self._numbers)
            )
            self._open.append((tag, context))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if not context.unseen:
            self._parts.append((data, context))
            self._after_line_break &= data.isspace()

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        outermost = min(
            (context.furniture for text, context in parts if text.strip()), default=0
        )
        parts = [part for part in parts if part[1].furniture <= outermost]
        words = "".join(text for text, _ in parts).split()
        if words:
            link_words = "".join(
                text for text, context in parts if context.link
            ).split()
            link_density = sum(map(len, link_words)) / sum(map(len, words))
            context = next(context for text, context in parts if text.strip())
            self.blocks.append(Block(" ".join(words), link_density, context))


def _build_child_context(
    parent: ElementContext,
    tag: str,
    attributes: dict[str, str | None],
    element_number: int,
) -> ElementContext:
    names, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        raw_names = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        names = set(
            map(
                str.lower,
                _NAME_PART_PATTERN.findall(_LAYOUT_NAME_PATTERN.sub("", raw_names)),
            )
        )
        style = attributes.get("style") or ""
        is_hidden = "hidden" in attributes or bool(_HIDDEN_STYLE_PATTERN.search(style))
    is_page_header = not parent.article and (tag == "header" or "header" in names)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not names.isdisjoint(_BOILERPLATE_NAMES)
    )
    boilerplate_number = element_number if is_boilerplate else parent.furniture
    return ElementContext(
        unseen=parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        furniture=0 if tag == "main" else boilerplate_number,
        article=parent.article
        or tag in _ARTICLE_NAMES
        or not names.isdisjoint(_ARTICLE_NAMES),
        heading=int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        link=parent.link or (tag == "a" and "href" in attributes),
    )
