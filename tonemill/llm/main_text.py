"""Main text extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block by its length, link density and stop-word density. The second
resolves ambiguous blocks from their nearest good or bad neighbours (Pomikalek, "Removing
Boilerplate and Duplicate Content from Web Corpora", 2011). Markup that identifies boilerplate or
the article adjusts these labels; pages without such markup are classified by their text alone.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from tonemill.llm.frames import map_text_batches
from tonemill.llm.html_blocks import Block, extract_blocks


class BlockLabel(Enum):
    BAD = "bad"
    SHORT = "too short to tell"
    NEAR_GOOD = "good if next to a good block"
    GOOD = "good"


@dataclass(frozen=True)
class BlockRules:
    """Spark stop-word languages and thresholds (lengths in characters, densities as fractions)."""

    languages: tuple[str, ...] = ("english", "french", "german", "spanish")
    short_below: int = 70
    long_from: int = 200
    few_stop_words: float = 0.10
    many_stop_words: float = 0.18
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the content blocks of each page's full ``html``, in order and one per line.

    Overwrites any existing ``text`` column. Null, empty and boilerplate-only pages yield an empty
    string. Rows are processed independently, with no shuffle, and duplicate rows get the same text.
    """
    stop_word_lists = map(StopWordsRemover.loadDefaultStopWords, rules.languages)
    stop_words = frozenset(word for words in stop_word_lists for word in words)

    def extract_batch(html: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(page or "", stop_words, rules)
            for page in html.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", map_text_batches(extract_batch, "string", "html"))


def extract_page_text(
    html: str, stop_words: frozenset[str], rules: BlockRules = BlockRules()
) -> str:
    """Extract the main text from a single page."""
    blocks = _unmark_wrapper_boilerplate(extract_blocks(html), rules)
    content = [block for block in blocks if not block.context.furniture]
    article = [block for block in content if block.context.article]
    # Teasers also use article markup, so only trust it if it covers at least a third of the prose.
    use_article = bool(article) and 3 * _prose_length(article, rules) >= _prose_length(
        content, rules
    )
    candidates = article if use_article else blocks
    labels = [
        _classify_block(block, stop_words, rules, use_article) for block in candidates
    ]
    boundary = BlockLabel.GOOD if use_article else BlockLabel.BAD
    keep_mask = _classify_by_context(
        _ensure_good_block(labels, candidates), candidates, boundary
    )
    return "\n".join(block.text for block, keep in zip(candidates, keep_mask) if keep)


def _unmark_wrapper_boilerplate(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Clear the boilerplate marker on a wrapper element, such as a form around the whole page.

    An element is a wrapper if it contains a top-level heading and prose, and the page has no
    article or prose outside boilerplate. Boilerplate nested in the wrapper stays marked.
    """
    content = [block for block in blocks if not block.context.furniture]
    if _prose_length(content, rules) or any(block.context.article for block in content):
        return blocks
    ids_with_h1 = {
        block.context.furniture for block in blocks if block.context.heading == 1
    }
    prose_lengths: Counter[int] = Counter({0: 0})
    for block in blocks:
        if block.context.furniture in ids_with_h1:
            prose_lengths[block.context.furniture] += _prose_length([block], rules)
    wrapper_id = max(prose_lengths, key=prose_lengths.get)

    def unmark(block: Block) -> Block:
        return block._replace(context=block.context._replace(furniture=0))

    return [
        unmark(block) if block.context.furniture == wrapper_id else block
        for block in blocks
    ]


def _prose_length(blocks: list[Block], rules: BlockRules) -> float:
    lengths = (len(block.text) * (1 - block.link_density) for block in blocks)
    return sum(length for length in lengths if length >= rules.long_from)


def _classify_block(
    block: Block, stop_words: frozenset[str], rules: BlockRules, in_article: bool
) -> BlockLabel:
    """Label a block (first pass). Within a marked article, only link density can reject it."""
    if block.context.furniture:
        return BlockLabel.BAD
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.link_density > max_link_density:
        return (
            BlockLabel.SHORT if in_article and block.context.heading else BlockLabel.BAD
        )
    if len(block.text) < rules.short_below:
        return BlockLabel.NEAR_GOOD if in_article else BlockLabel.SHORT

    words = block.text.lower().split()
    density = sum(
        [word.strip(string.punctuation) in stop_words for word in words]
    ) / len(words)
    if density >= rules.many_stop_words and len(block.text) >= rules.long_from:
        return BlockLabel.GOOD
    return (
        BlockLabel.NEAR_GOOD
        if in_article or density >= rules.few_stop_words
        else BlockLabel.BAD
    )


def _ensure_good_block(
    labels: list[BlockLabel], blocks: Sequence[Block]
) -> list[BlockLabel]:
    """Promote the longest near-good block if none is good, as on a page of short paragraphs."""
    near_good = [k for k, label in enumerate(labels) if label is BlockLabel.NEAR_GOOD]
    if BlockLabel.GOOD in labels or not near_good:
        return labels
    longest = max(near_good, key=lambda k: len(blocks[k].text))
    return [*labels[:longest], BlockLabel.GOOD, *labels[longest + 1 :]]


def _classify_by_context(
    labels: list[BlockLabel], blocks: Sequence[Block], boundary: BlockLabel
) -> list[bool]:
    """Return whether to keep each block (second pass), padding both ends with ``boundary``.

    A near-good block needs one good neighbour, and a short heading needs a good block after it.
    Other short blocks need a good neighbour on one side and a good or near-good one on the other.
    """
    final_labels = {BlockLabel.GOOD, BlockLabel.BAD}
    final_neighbours = zip(*_nearest_labels(labels, final_labels, boundary))
    non_short_neighbours = zip(
        *_nearest_labels(labels, final_labels | {BlockLabel.NEAR_GOOD}, boundary)
    )
    keep_mask = []
    for label, block, final, non_short in zip(
        labels, blocks, final_neighbours, non_short_neighbours
    ):
        if label in final_labels:
            keep_mask.append(label is BlockLabel.GOOD)
        elif label is BlockLabel.NEAR_GOOD:
            keep_mask.append(BlockLabel.GOOD in final)
        else:
            is_content_heading = block.context.heading and final[1] is BlockLabel.GOOD
            keep_mask.append(
                is_content_heading
                or (BlockLabel.GOOD in final and BlockLabel.BAD not in non_short)
            )
    return keep_mask


def _nearest_labels(
    labels: list[BlockLabel], eligible: set[BlockLabel], boundary: BlockLabel
) -> tuple[list[BlockLabel], list[BlockLabel]]:
    """Return the nearest preceding and following ``eligible`` labels for each block."""

    def forward_fill(sequence: list[BlockLabel]) -> list[BlockLabel]:
        filled = [boundary]
        for label in sequence:
            filled.append(label if label in eligible else filled[-1])
        return filled[:-1]

    return forward_fill(labels), forward_fill(labels[::-1])[::-1]
