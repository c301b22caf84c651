"""Features for classifying text blocks: position, plus word count and link density of each block and its neighbors."""

from collections.abc import Iterable
from itertools import accumulate, compress
from typing import NamedTuple

from voltmart.llm.html_blocks import Block, Element, Page
from voltmart.llm.page_frames import find_boilerplate

_ITEM_TAGS = {"dd", "dt", "li", "td", "th"}

# The lead is the first block after the headline with at least this many words outside links and boilerplate.
LEAD_WORDS = 12

_EMPTY_BLOCK = Block("", 0, 0.0, Element())


class BlockFeatures(NamedTuple):
    """Classifier features for a single text block.

    A block's group is the smallest enclosing container that also holds another block.
    The body consists of the headline, the lead's group and any sibling groups with the same markup.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_paragraph: bool
    is_heading: bool
    is_item: bool
    in_frame: bool
    in_article: bool
    is_headline: bool
    before_headline: bool
    with_headline: bool
    in_lead_group: bool
    in_body: bool
    after_body: bool
    depth_below_lead: int
    on_flat_page: bool
    group_opening_words: int
    group_link_density: float


def describe_blocks(page: Page) -> list[BlockFeatures]:
    blocks = page.blocks
    if not blocks:
        return []
    non_link_words = [block.words * (1 - block.link_density) for block in blocks]
    groups = [block.group for block in blocks]
    group_words = _sum_by_group(groups, (block.words for block in blocks))
    group_non_link_words = _sum_by_group(groups, non_link_words)

    headline_idx = _find_headline(page, non_link_words)
    boilerplate_mask = _coverage_mask(
        find_boilerplate(page, headline_idx, non_link_words), len(blocks)
    )
    content_words = [
        0 if is_boilerplate else words
        for words, is_boilerplate in zip(non_link_words, boilerplate_mask)
    ]
    headline_idx, lead_idx = _find_headline_and_lead(
        page, content_words, groups, headline_idx
    )
    article = page.article_around(headline_idx) or page.article_around(lead_idx)
    content_root = (
        article
        if article is not None and article.tag == "article"
        else groups[lead_idx]
    )
    while headline_idx >= 0 and headline_idx not in content_root.blocks:
        content_root = content_root.container
    body_indices = {
        i
        for i, group in enumerate(groups)
        if _group_signature(group) == _group_signature(groups[lead_idx])
    }
    last_body_idx = max(body_indices)
    lacks_structure = article is None and not any(
        block.link_density for block in compress(blocks, boilerplate_mask)
    )

    block_contexts = zip(
        [_EMPTY_BLOCK, *blocks], blocks, [*blocks[1:], _EMPTY_BLOCK], groups
    )
    return [
        BlockFeatures(
            words=block.words,
            link_density=block.link_density,
            previous_words=previous_block.words,
            previous_link_density=previous_block.link_density,
            next_words=next_block.words,
            next_link_density=next_block.link_density,
            is_paragraph=block.element.box == "p",
            is_heading=block.is_heading,
            is_item=block.element.box in _ITEM_TAGS,
            in_frame=boilerplate_mask[i] and i != headline_idx,
            in_article=article is not None and article.start <= i < article.stop,
            is_headline=i == headline_idx,
            before_headline=i < headline_idx,
            with_headline=content_root.start <= i < content_root.stop,
            in_lead_group=group is groups[lead_idx],
            in_body=i in body_indices or i == headline_idx,
            after_body=i > last_body_idx,
            depth_below_lead=group.depth - groups[lead_idx].depth,
            on_flat_page=lacks_structure and group.stop - group.start == len(blocks),
            group_opening_words=blocks[group.start].words,
            group_link_density=1 - group_non_link_words[group] / group_words[group],
        )
        for i, (previous_block, block, next_block, group) in enumerate(block_contexts)
    ]


def _group_signature(group: Element) -> tuple:
    """Return a key shared by sections of the same text: siblings with the same tag and classes.

    A div or cell without classes matches only itself.
    """
    return (
        group.container,
        group.tag,
        group.classes if group.tag == "section" or group.classes else group,
    )


def _sum_by_group(
    groups: list[Element], values: Iterable[float]
) -> dict[Element, float]:
    totals = dict.fromkeys(groups, 0.0)
    for group, value in zip(groups, values):
        totals[group] += value
    return totals


def _find_headline(page: Page, non_link_words: list[float]) -> int:
    """Return the block index of the most likely article headline, or -1 if there is none.

    Scoring favors an h1 that appears in the page title and is followed by prose.
    """
    boilerplate_mask = _coverage_mask(page.frames, len(page.blocks))
    article_mask = _coverage_mask(page.articles, len(page.blocks))
    best_idx, best_score = -1, 0.0
    for i, block in enumerate(page.blocks):
        is_h1 = block.element.box == "h1"
        title_coverage = block.is_heading and _title_coverage(page, block)
        if is_h1 or title_coverage:
            following_words = sum(
                non_link_words[j]
                for j in range(i + 1, min(i + 4, len(non_link_words)))
                if not boilerplate_mask[j]
            )
            score = (
                is_h1
                + 2 * article_mask[i]
                + 2 * title_coverage
                + min(following_words / 20, 2)
            )
            if (
                score := score
                - 2 * (boilerplate_mask[i] and not article_mask[i])
                - 2 * block.link_density
            ) > best_score:
                best_idx, best_score = i, score
    return best_idx


def _find_headline_and_lead(
    page: Page, content_words: list[float], groups: list[Element], headline_idx: int
) -> tuple[int, int]:
    """Return the block indices of the headline (-1 if there is none) and the lead.

    The lead comes shortly after the headline or, without a headline, from the group with the most content words.
    A heading followed by little text is treated as the site name, unless the page title or article markup confirms it.
    """
    group_totals = _sum_by_group(groups, content_words)
    fallback_idx = max(
        range(len(content_words)),
        key=lambda i: (group_totals[groups[i]], content_words[i] > 0),
    )
    if headline_idx < 0:
        return headline_idx, fallback_idx
    article = page.article_around(headline_idx)
    candidates = [
        i
        for i in range(
            headline_idx + 1, article.stop if article else len(content_words)
        )
        if content_words[i] >= LEAD_WORDS
    ]
    if len(candidates) > 1 and _is_summary(
        groups[candidates[0]], groups[candidates[1]], headline_idx, content_words
    ):
        return headline_idx, candidates[1]
    lead_idx = candidates[0] if candidates else headline_idx
    is_confirmed = (
        article is not None or _title_coverage(page, page.blocks[headline_idx]) > 0.5
    )
    return (
        (headline_idx, lead_idx)
        if is_confirmed
        or 4 * group_totals[groups[lead_idx]] >= group_totals[groups[fallback_idx]]
        else (-1, fallback_idx)
    )


def _title_coverage(page: Page, block: Block) -> float:
    return len(block.text) / len(page.title) if block.text in page.title else 0.0


def _is_summary(
    group: Element, next_group: Element, headline_idx: int, content_words: list[float]
) -> bool:
    """Check whether ``group`` is just the headline and a summary, directly followed by a longer body group."""
    is_adjacent = (
        next_group.start == group.stop and next_group.stop <= group.container.stop
    )
    is_longer = sum(content_words[next_group.start : next_group.stop]) > sum(
        content_words[group.start : group.stop]
    )
    return (
        headline_idx in group.blocks
        and is_adjacent
        and is_longer
        and content_words[next_group.start] >= LEAD_WORDS
    )


def _coverage_mask(elements: Iterable[Element], block_count: int) -> list[bool]:
    depth_deltas = [0] * (block_count + 1)
    for element in elements:
        depth_deltas[element.start] += 1
        depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas)]
