"""Detect boilerplate regions such as menus, ads and comments from a page's markup and headings."""

import re
from collections.abc import Iterator
from itertools import accumulate

from voltmart.llm.html_blocks import Block, Element, Page

# Comment section headings in English, German, French and Spanish.
_COMMENTS = "(?:comments?|kommentare?|commentaires?|comentarios?)"
_REPLIES = f"(?:{_COMMENTS}|repl(?:y|ies)|responses?)"
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"""(?:(?P<bare>{_COMMENTS})|(?:\d+|no) {_REPLIES}(?: (?:on|to) ["“].*)?|{_REPLIES} ?\(\d+\)"""
    rf"|(?:reader|user)s?['’]? comments(?: ?\(\d+\))?|(?:add|leave|post) a (?:comment|reply)):?",
    re.IGNORECASE,
)
_WORD = re.compile(r"[^\W_]+")


def find_boilerplate(
    page: Page, headline_index: int, non_link_word_counts: list[float]
) -> list[Element]:
    """Return boilerplate regions, given the headline's block index (-1 if none) and non-link words per block."""
    article = page.article_around(headline_index)
    return [
        *_find_marked_boilerplate(
            page,
            article,
            headline_index,
            list(accumulate(non_link_word_counts, initial=0)),
        ),
        *_find_comment_articles(page, article, headline_index),
        *_find_comment_sections(page.blocks, headline_index),
    ]


def _find_marked_boilerplate(
    page: Page,
    article: Element | None,
    headline_index: int,
    cumulative_words: list[float],
) -> Iterator[Element]:
    """Yield elements marked as boilerplate, skipping article wrappers such as a page-wide form or sidebar layout."""
    for element in page.frames:
        wraps_article = (
            article is not None
            and element.start <= article.start
            and article.stop <= element.stop
        )
        covers_most_of_page = (
            2 * (cumulative_words[element.stop] - cumulative_words[element.start])
            > cumulative_words[-1]
        )
        is_article_section = (
            article is not None
            and element.start in article.blocks
            and _is_content_section(page, element)
        )
        if not (
            wraps_article
            or (covers_most_of_page and headline_index in element.blocks)
            or is_article_section
        ):
            yield element


def _is_content_section(page: Page, element: Element) -> bool:
    """Check whether an id such as "side-effects" is just the anchor of a matching subheading followed by body text."""
    id_words = _WORD.findall(element.frame_id.lower())
    if len(id_words) < 2 or element.start + 2 > len(page.blocks):
        return False
    heading, next_block = page.blocks[element.start : element.start + 2]
    return (
        heading.is_heading
        and _WORD.findall(heading.text.lower()) == id_words
        and next_block.link_density < 0.5
    )


def _find_comment_articles(
    page: Page, article: Element | None, headline_index: int
) -> list[Element]:
    """Find comments marked up as nested ``<article>`` elements that follow the main article's text."""
    if article is None or article.tag != "article":
        return []
    nested_articles = [
        element
        for element in page.articles
        if element.tag == "article" and headline_index < element.start < article.stop
    ]
    body_blocks = (
        page.blocks[headline_index + 1 : nested_articles[0].start]
        if nested_articles
        else []
    )
    return (
        nested_articles
        if sum(block.element.box == "p" for block in body_blocks) > 1
        else []
    )


def _find_comment_sections(
    blocks: list[Block], headline_index: int
) -> Iterator[Element]:
    """Yield sections from a heading like "3 comments" to the next same- or higher-level non-comment heading or group end.

    A bare "Comments" heading followed by more sections is treated as part of the article.
    """
    stop = headline_index + 2
    for start, block in enumerate(blocks):
        if (
            start >= stop
            and block.is_heading
            and (heading_match := _COMMENTS_HEADING_PATTERN.fullmatch(block.text))
        ):
            group_end = block.group.stop
            stop = next(
                (
                    i
                    for i in range(start + 1, group_end)
                    if _ends_section(blocks[i], block)
                ),
                group_end,
            )
            if stop == group_end or not heading_match["bare"]:
                yield Element(start=start, stop=stop)


def _ends_section(block: Block, heading: Block) -> bool:
    return (
        block.is_heading
        and block.element.box <= heading.element.box
        and not _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    )
