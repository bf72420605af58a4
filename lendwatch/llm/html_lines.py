"""Parse HTML into lines of visible text, one per block, and classify each line by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BLOCK_TAGS = (_PROSE_TAGS | _BOILERPLATE_TAGS) - {"button"} | frozenset(
    "address article body center details div dl fieldset figure hr main ol section summary table tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe
    """.split())
# Prefixes of names that describe the layout rather than the element, such as "has-sidebar".
_LAYOUT_KEYWORDS = frozenset("category has is layout no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MENU_LINK_DENSITY = 0.8


class LineRole(IntEnum):
    """Markup-based line classification: boilerplate (``FURNITURE``), undetermined (``OPEN``) or ``ARTICLE``."""

    FURNITURE = 0
    OPEN = 1
    ARTICLE = 2


class Page(NamedTuple):
    headline: str
    lines: list[str]
    roles: list[LineRole]


class _ElementContext(NamedTuple):
    """State derived from the elements enclosing a text node.

    ``furniture`` is the id of the innermost enclosing boilerplate element, or zero if there is none.
    """

    tag: str = ""
    block: str = ""
    unseen: bool = False
    furniture: int = 0
    furniture_around_article: int = 0
    link: bool = False
    in_main: bool = False
    in_article: bool = False


class _Block(NamedTuple):
    text: str
    context: _ElementContext
    mostly_links: bool


def read_page(html: str) -> Page:
    """Parse possibly malformed HTML into lines, decoding character references and collapsing whitespace.

    Boilerplate such as menus, footers and ads is classified as ``FURNITURE`` if its tag or attributes identify it,
    or if it lies outside an ``<article>`` or ``<main>`` that contains the heading or most of the text. Paragraphs
    inside that element are ``ARTICLE``. All other lines are ``OPEN`` (undetermined).
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = _unmark_page_wrappers(parser.blocks)
    content = [block for block in blocks if not block.context.furniture]
    scope = next(
        (
            scope
            for scope in ("in_article", "in_main")
            if _contains_article(content, scope)
        ),
        None,
    )
    headings = [block.text for block in blocks if block.context.block == "h1"]
    roles = [_classify_block(block, scope) for block in blocks]
    return Page(
        " ".join([*parser.title, *headings]), [block.text for block in blocks], roles
    )


def _unmark_page_wrappers(blocks: list[_Block]) -> list[_Block]:
    """Clear the boilerplate marker from an element that itself contains the heading and most of the text.

    Such an element, for example a form or a "sidebar-left" container, is a page wrapper rather than boilerplate.
    """
    text_lengths: Counter[int] = Counter()
    for block in blocks:
        text_lengths[block.context.furniture] += len(block.text)
    ids_with_h1 = (
        block.context.furniture for block in blocks if block.context.block == "h1"
    )
    wrapper_id = next(
        (
            element_id
            for element_id in ids_with_h1
            if 2 * text_lengths[element_id] > text_lengths.total()
        ),
        0,
    )
    if not wrapper_id:
        return blocks
    return [
        (
            block._replace(context=block.context._replace(furniture=0))
            if block.context.furniture == wrapper_id
            else block
        )
        for block in blocks
    ]


def _contains_article(content: list[_Block], scope: str) -> bool:
    in_scope = [block for block in content if getattr(block.context, scope)]
    has_heading = any(block.context.block == "h1" for block in in_scope)
    return has_heading or 2 * sum(len(block.text) for block in in_scope) > sum(
        len(block.text) for block in content
    )


def _classify_block(block: _Block, scope: str | None) -> LineRole:
    if block.context.furniture or (scope and not getattr(block.context, scope)):
        return LineRole.FURNITURE
    if block.mostly_links and block.context.block not in _HEADING_TAGS:
        return LineRole.OPEN if scope else LineRole.FURNITURE
    return (
        LineRole.ARTICLE
        if scope and block.context.block in _PROSE_TAGS
        else LineRole.OPEN
    )


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if (
            words
            and words[0] not in _LAYOUT_KEYWORDS
            and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        ):
            return True
    return False


class _BlockParser(HTMLParser):
    """HTML parser that collects the text between block boundaries, along with its enclosing element context."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.title: list[str] = []
        self._stack = [_ElementContext()]
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[str, _ElementContext]] = []
        self._after_break = False
        self._furniture_numbers = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
                self.handle_endtag(self._stack[-1].block)
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._stack.append(self._inner_context(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self._stack[-1]
        if context.tag == "title":
            self.title.append(data)
        elif not context.unseen:
            self._runs.append((data, context))
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class implementation may raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _inner_context(
        self, tag: str, attributes: dict[str, str | None]
    ) -> _ElementContext:
        parent = self._stack[-1]
        is_main = tag == "main" or attributes.get("role") == "main"
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        # Attributes on <html> and <body> describe the whole page, so they never mark it as hidden or boilerplate.
        is_root = tag in ("html", "body")
        if is_main or is_root:
            boilerplate_id = 0
        elif tag == "h1" and parent.in_article:
            boilerplate_id = parent.furniture_around_article
        elif tag in _BOILERPLATE_TAGS or (
            attributes and _has_boilerplate_attributes(attributes)
        ):
            boilerplate_id = next(self._furniture_numbers)
        else:
            boilerplate_id = parent.furniture
        return _ElementContext(
            tag=tag,
            block=tag if tag in _BLOCK_TAGS else parent.block,
            unseen=parent.unseen
            or tag in _NON_TEXT_TAGS
            or (is_hidden and not is_root),
            furniture=boilerplate_id,
            furniture_around_article=(
                boilerplate_id if tag == "article" else parent.furniture_around_article
            ),
            link=parent.link or (tag == "a" and "href" in attributes),
            in_main=parent.in_main or is_main,
            in_article=parent.in_article or tag == "article",
        )

    def _end_block(self) -> None:
        if not self._runs:
            return
        content_runs = [run for run in self._runs if not run[1].furniture]
        runs = (
            content_runs
            if any(data.strip() for data, _ in content_runs)
            else self._runs
        )
        self._runs = []
        if text := " ".join("".join(data for data, _ in runs).split()):
            context = next(context for data, context in runs if data.strip())
            link_chars = sum(
                _count_alphanumeric(data) for data, context in runs if context.link
            )
            self.blocks.append(
                _Block(
                    text,
                    context,
                    link_chars > 0
                    and link_chars >= _MENU_LINK_DENSITY * _count_alphanumeric(text),
                )
            )


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))
