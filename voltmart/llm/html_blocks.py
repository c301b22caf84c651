"""Single-pass, fault-tolerant parser that flattens an HTML page into a list of text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# Match a comment, raw text element, tag or declaration. Any of these may be truncated at the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+(?:>|\Z)"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/>)|(.*?)(?:</\1\b[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_LEVEL_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hgroup "
    "hr html legend li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion recommended related replies reply respond responses search share sharing "
    "side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_NAMES = set("article entry hentry post story".split())

# A name with one of these qualifiers, such as "has-sidebar", describes the element's context, not the element.
_QUALIFIERS = set("category free has no tag topic with without".split())


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks ``[start, stop)``. ``box`` is the tag of the nearest block-level element.

    ``frame_id`` is the element's id when only the id marks it as boilerplate.
    """

    tag: str = ""
    classes: str = ""
    frame_id: str = ""
    box: str = ""
    container: "Element | None" = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False
    start: int = 0
    stop: int = 0

    @property
    def blocks(self) -> range:
        return range(self.start, self.stop)

    @property
    def nearest_container(self) -> "Element":
        return (
            self
            if self.tag in _CONTAINER_TAGS or self.container is None
            else self.container
        )


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.box in _HEADING_TAGS

    @property
    def group(self) -> Element:
        """The innermost container that also holds at least one other block."""
        group = self.element.nearest_container
        while group.stop - group.start < 2 and group.container is not None:
            group = group.container
        return group


@dataclass
class Page:
    """A parsed page. ``frames`` holds elements marked as boilerplate, ``articles`` those marked as content."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    frames: list[Element] = field(default_factory=list)
    articles: list[Element] = field(default_factory=list)

    def article_around(self, block_index: int) -> Element | None:
        return next(
            (
                element
                for element in reversed(self.articles)
                if block_index in element.blocks
            ),
            None,
        )


class _AttributeFlags(NamedTuple):
    """Names and flags derived from an element's attributes."""

    classes: str = ""
    frame_id: str = ""
    hides: bool = False
    is_frame: bool = False
    is_article: bool = False


_NO_FLAGS = _AttributeFlags()


def read_page(markup: str) -> Page:
    """Split the visible text into blocks at block-level tags, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    position = int(markup.startswith("\N{BYTE ORDER MARK}"))
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        raw_tag, raw_text, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_text and not parser.page.title and raw_tag.lower() == "title":
            parser.page.title = " ".join(_unescape_html(raw_text).split())
    parser.add_text(markup[position:])
    parser.close("")
    return parser.page


class _BlockParser:
    def __init__(self):
        self.page = Page()
        self._open = [Element()]
        self._open_tags = defaultdict(int, {"": 1})
        self._pieces, self._linked_characters = [], 0

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not element.hidden and (self._pieces or not raw_text.isspace()):
            self._pieces.append(text := _unescape_html(raw_text))
            if element.in_link:
                self._linked_characters += len(text)

    def open(self, tag: str, attributes: str) -> None:
        classes, boilerplate_id, is_hidden, is_boilerplate, is_article = (
            _parse_attributes("" if tag in ("html", "body") else attributes)
        )
        # An inline element with a boilerplate name gets its own block when it sits directly in a container.
        is_inline = tag not in _BLOCK_LEVEL_TAGS and not (
            is_boilerplate
            and not self._pieces
            and self._open[-1].box in _CONTAINER_TAGS
        )
        if not is_inline and not self._open[-1].hidden:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes == "/>"
            or attributes.endswith(('"/>', "'/>", " />"))
        ):
            return
        if tag == "a":
            self.close("a")
        while not is_inline and self._open[-1].box in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, "").split(),
        ):
            self.close(self._open[-1].box)

        parent = self._open[-1]
        element = Element(
            tag,
            classes,
            "" if tag in _BOILERPLATE_TAGS else boilerplate_id,
            box=parent.box if is_inline else tag,
            container=parent.nearest_container,
            depth=parent.depth + (tag in _CONTAINER_TAGS),
            in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
            hidden=parent.hidden or is_hidden or tag in _NON_TEXT_TAGS,
            start=len(self.page.blocks),
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if not is_inline and (is_boilerplate or tag in _BOILERPLATE_TAGS):
            self.page.frames.append(element)
        if tag in _ARTICLE_TAGS or (is_article and tag in _CONTAINER_TAGS):
            self.page.articles.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        if (tag in _BLOCK_LEVEL_TAGS or self._open[-1].box == tag) and not self._open[
            -1
        ].hidden:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag == self._open[-1].box:
                self._end_block()
            element = self._open.pop()
            element.stop = len(self.page.blocks)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            # Also estimate from byte length, or languages written without spaces would count one word per block.
            word_count = max(len(words), len(text.encode()) // 12)
            self.page.blocks.append(
                Block(
                    text,
                    word_count,
                    min(self._linked_characters / len(text), 1.0),
                    self._open[-1],
                )
            )
        self._pieces, self._linked_characters = [], 0


def _unescape_html(text: str) -> str:
    """Decode character references, truncating numeric ones first to stay within Python's integer parsing limit."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> _AttributeFlags:
    """Parse attributes into flags. ``aria-label`` is free text, so it only counts as a name if it is one word."""
    if len(attributes) < 3:
        return _NO_FLAGS
    values = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            attributes
        )
    }
    is_hidden = "hidden" in values or (
        "style" in values and bool(_HIDDEN_STYLE.search(values["style"]))
    )
    classes, element_id, role, itemprop, label = (
        values.get(name, "")
        for name in ("class", "id", "role", "itemprop", "aria-label")
    )
    has_boilerplate_name = any(
        map(
            _is_boilerplate_name,
            f"{classes} {role} {itemprop} {label if label.isalpha() else ''}".split(),
        )
    )
    boilerplate_id = (
        element_id
        if not has_boilerplate_name and _is_boilerplate_name(element_id)
        else ""
    )
    is_article = role in _ARTICLE_TAGS or not _ARTICLE_NAMES.isdisjoint(
        [element_id, *classes.split()]
    )
    return _AttributeFlags(
        classes,
        boilerplate_id,
        is_hidden,
        has_boilerplate_name or bool(boilerplate_id),
        is_article and not has_boilerplate_name,
    )


@lru_cache(4096)
def _is_boilerplate_name(name: str) -> bool:
    parts = {part.lower() for part in _NAME_PART.findall(name)}
    return parts.isdisjoint(_QUALIFIERS) and not parts.isdisjoint(_BOILERPLATE_WORDS)
