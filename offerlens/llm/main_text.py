"""Extracts the main text of web pages with a two-pass, rule-based block classifier that requires no shuffle.

Based on Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011). The first pass labels each
block by its length, stop-word density and link density. The second resolves ambiguous blocks from their nearest good
or bad neighbours. Only page segmentation runs in Python; the rules are column expressions.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    col,
    concat,
    flatten,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from offerlens.llm.html_blocks import ARTICLE, BLOCK_SCHEMA, MAIN, page_blocks
from offerlens.llm.tasks import Columns, map_batches
from offerlens.llm.words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near-good"
AMBIGUOUS = "ambiguous"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds of the first pass. Lengths are characters; inside a marked article, links are tolerated more."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.10
    high_stop_density: float = 0.20
    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text`` (one block per line) and ``n_chars``.

    Character references are decoded and whitespace is collapsed. Elements identified by markup or a heading as menus,
    ads, comments or similar boilerplate are labelled bad. So is everything outside a reliably marked-up article or,
    if the page has none, outside the element containing both the headline and the body text. A headline within that
    body is labelled good, so an article is retained even if it is short or in a language without known stop words.

    Null or empty HTML yields empty text. Malformed or very long HTML is parsed to the end, and a truncated tag or
    comment yields no text. Each input row produces one output row, including duplicates and rows with a null id or
    URL. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def segment_pages(batch: pa.RecordBatch) -> Columns:
        return batch["page"], list(map(page_blocks, batch["html"].to_pylist()))

    df = pages.select(struct("page_id", "url").alias("page"), "html")
    df = map_batches(
        df, segment_pages, f"page {df.dtypes[0][1]}, blocks ARRAY<{BLOCK_SCHEMA}>"
    )
    df = df.withColumn("region", _select_content_region(col("blocks")))

    region = col("region")
    candidates = F.filter(
        "blocks",
        lambda block: (region == 0) | ((block.region >= region) & ~block.furniture),
    )
    labelled = transform(
        candidates,
        lambda block: _block_struct(
            block.text,
            _classify_block(block, region > 0, rules),
            block.container,
            block.heading,
        ),
    )
    # Pad with sentinel blocks: an article boundary counts as a good neighbour, and a page boundary as a bad one.
    sentinel = array(
        _block_struct(lit(None), when(region > 0, GOOD).otherwise(BAD), lit(-1), lit(0))
    )
    df = df.withColumn("blocks", concat(sentinel, labelled, sentinel))
    decided_indices = transform(
        "blocks", lambda block, index: when(block.label.isin(GOOD, BAD), index)
    )
    df = df.withColumn("decided", array_compact(decided_indices))

    span_texts = zip_with(
        "decided", F.slice("decided", 2, size("decided")), _resolve_ambiguous_blocks
    )
    df = df.select(
        "page.*", array_join(flatten(array_compact(span_texts)), "\n").alias("text")
    )
    return df.withColumn("n_chars", length("text").cast("BIGINT"))


def _block_struct(
    text: Column, label: Column, container: Column, heading: Column
) -> Column:
    return struct(
        text.alias("text"),
        label.alias("label"),
        container.alias("container"),
        heading.alias("heading"),
    )


def _select_content_region(blocks: Column) -> Column:
    """Return the narrowest marked-up region that qualifies as the main content, or 0 if none does.

    A region qualifies if it contains both the headline and body text, or over a third of the non-link text.
    """

    def get_content_blocks(region: int) -> Column:
        return F.filter(
            blocks, lambda block: (block.region >= region) & ~block.furniture
        )

    def count_non_link_chars(region: int) -> Column:
        return aggregate(
            get_content_blocks(region),
            lit(0.0),
            lambda total, block: total + length(block.text) * (1 - block.link_density),
        )

    def is_main_content(region: int) -> Column:
        has_headline_and_body = array_contains(
            get_content_blocks(region).heading, 1
        ) & array_contains(get_content_blocks(region).heading, 0)
        return has_headline_and_body | (
            3 * count_non_link_chars(region) > count_non_link_chars(0)
        )

    return (
        when(is_main_content(ARTICLE), ARTICLE)
        .when(is_main_content(MAIN), MAIN)
        .otherwise(0)
    )


def _classify_block(block: Column, in_article: Column, rules: BlockRules) -> Column:
    """Label a block in isolation (first pass). Text without stop words, such as code, is left ambiguous."""
    words = regexp_extract_all(lower(block.text), lit(r"[\p{L}\p{N}]+"), 0)
    is_long = length(block.text) >= rules.long_length

    def update_word_counts(counts: Column, word: Column) -> Column:
        return array(
            counts[0] + 1, counts[1] + word.isin(sorted(rules.stop_words)).cast("INT")
        )

    def classify_by_density(counts: Column) -> Column:
        stop_density = try_divide(counts[1], counts[0])
        label = when(is_long & (stop_density >= rules.high_stop_density), GOOD)
        return label.when(stop_density >= rules.low_stop_density, NEAR_GOOD).otherwise(
            AMBIGUOUS
        )

    max_link_density = when(in_article, rules.max_article_link_density).otherwise(
        rules.max_link_density
    )
    is_link_heavy = (block.link_density > max_link_density) & ~(
        in_article & (block.heading == 1)
    )
    return (
        when(
            block.furniture
            | is_link_heavy
            | (~in_article & (~block.in_story | block.text.contains("©"))),
            BAD,
        )
        .when(block.leads_body, GOOD)
        .when(length(block.text) < rules.short_length, AMBIGUOUS)
        .otherwise(
            aggregate(
                words, array(lit(0), lit(0)), update_word_counts, classify_by_density
            )
        )
    )


def _resolve_ambiguous_blocks(left_place: Column, right_place: Column) -> Column:
    """Resolve the undecided blocks between the good or bad blocks at two indices (second pass).

    Returns the texts of the retained blocks, followed by the right neighbour's text if it is good, or null otherwise.

    Blocks inherit their neighbours' label when both agree. If only one neighbour is good, its label propagates to
    near-good blocks, blocks in the same container or article, and headings that precede it. Between two bad
    neighbours, only prose containers are retained: those with two near-good blocks, or one and the headline.
    """
    blocks = col("blocks")
    left = blocks[left_place]
    right = blocks[right_place]
    undecided_blocks = F.slice(blocks, left_place + 2, right_place - left_place - 1)

    def inherits_good(block: Column) -> Column:
        def inherits_from(neighbour: Column) -> Column:
            can_inherit = (
                (block.label == NEAR_GOOD)
                | (block.container == neighbour.container)
                | (col("region") > 0)
            )
            return (neighbour.label == GOOD) & can_inherit

        introduces_content = (right.label == GOOD) & (
            (left.label == GOOD) | (block.heading > 0)
        )
        return inherits_from(left) | inherits_from(right) | introduces_content

    def get_retained_texts(container_ids: Column) -> Column:
        def in_prose_container(block: Column) -> Column:
            return (
                size(container_ids) - size(array_remove(container_ids, block.container))
                >= 2
            )

        return F.filter(
            undecided_blocks,
            lambda block: inherits_good(block) | in_prose_container(block),
        ).text

    prose_containers = F.filter(
        undecided_blocks,
        lambda block: (block.label == NEAR_GOOD) | (block.heading == 1),
    ).container
    retained_texts = transform(array(prose_containers), get_retained_texts)[0]
    return array_append(retained_texts, when(right.label == GOOD, right.text))
