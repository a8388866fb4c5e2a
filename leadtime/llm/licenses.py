"""Detect license notices with phrase matching and an exact set-similarity join, using only built-in Spark functions."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from leadtime.llm.license_notices import LICENSE_NOTICES, LICENSE_PHRASES
from leadtime.llm.tables import MaterializedTable, store
from leadtime.llm.text import ascii_lower, let, extract_matches, row_key, text_or_empty

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    Text is tokenized on ASCII punctuation and whitespace, and A to Z are lowercased. A *phrase match* is an exact
    occurrence of the words of one of ``phrases``. Each text is also split into blocks that overlap by the length of
    the longest of ``notices`` (label, text), and gets a notice's label if any block contains at least ``threshold`` of
    the notice's word bigrams. This detects notices that are line-wrapped, commented out or slightly reworded.

    Returns, for each row: ``doc_id``, ``n_words``, ``n_base`` (number of phrase matches), ``first_word`` and
    ``last_word`` (0-based start offsets of the first and last phrase match, or null), ``base_labels`` (from phrase
    matches), ``labels`` (from phrase and notice matches; both lists are sorted and comma-separated) and ``score`` (the
    highest containment of a matching notice, or 0). Null text is treated as empty and gets no labels, long texts are
    not truncated, null ids and duplicate rows are scanned normally, and other columns are ignored.
    """
    tokenized_notices = [
        (label, _tokenize_words(notice_text)) for label, notice_text in notices
    ]
    if (
        not 0 < threshold <= 1
        or not tokenized_notices
        or any(len(words) < 2 for _, words in tokenized_notices)
    ):
        raise ValueError(
            "give notices of two words or more, and a threshold above 0 and at most 1"
        )
    words = extract_matches(ascii_lower(text_or_empty()), WORD_PATTERN)
    scanned = docs.select(
        "doc_id",
        row_key().alias("row"),
        let(words, _build_scanner(tokenized_notices, phrases)).alias("scan"),
    )
    scanned = store(scanned)

    templates = _build_template_tokens(docs.sparkSession, tokenized_notices, threshold)
    blocks = _block_tokens(
        scanned.rows, stride=max(len(words) for _, words in tokenized_notices)
    )
    notice_matches = _find_containing_blocks(
        store(blocks.coalesce(scanned.tasks)), templates
    ).groupBy("row")
    notice_matches = notice_matches.agg(
        collect_set("label").alias("quoted"), F.max("containment").alias("score")
    )
    base_labels = array_distinct("scan.places.label")
    return (
        store(notice_matches.coalesce(scanned.tasks))
        .joined_to(scanned.rows, "row", "left")
        .select(
            "doc_id",
            col("scan.n_words").cast("long").alias("n_words"),
            size("scan.places").cast("long").alias("n_base"),
            array_min("scan.places.word").cast("long").alias("first_word"),
            array_max("scan.places.word").cast("long").alias("last_word"),
            array_join(array_sort(base_labels), ",").alias("base_labels"),
            array_join(
                array_sort(array_union(base_labels, coalesce("quoted", array()))), ","
            ).alias("labels"),
            coalesce("score", lit(0.0)).alias("score"),
        )
    )


def _tokenize_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _pairs(words: Sequence[str]) -> set[str]:
    return {" ".join(pair) for pair in pairwise(words)}


def _build_scanner(
    tokenized_notices: Sequence[tuple[str, list[str]]], phrases: Mapping[str, str]
):
    """Build a function that maps a word array to its word count, phrase matches, and bigrams shared with any notice.

    Other bigrams cannot contribute to an overlap, so the rest of the text is dropped during the scan.
    """
    notice_bigrams = sorted(
        set().union(*(_pairs(words) for _, words in tokenized_notices))
    )
    tokenized_phrases = [
        (_tokenize_words(phrase), label) for phrase, label in phrases.items()
    ]
    first_words = sorted(
        {bigram.split(" ")[0] for bigram in notice_bigrams}
        | {words[0] for words, _ in tokenized_phrases}
    )

    def scan(words: Column) -> Column:
        def ngram_at(start: Column, length: int) -> Column:
            return concat_ws(
                " ", *(get(words, start + offset) for offset in range(length))
            )

        def find_phrase_matches(
            starts: Column, phrase: list[str], label: str
        ) -> Column:
            match_starts = F.filter(
                starts,
                lambda pos: (words[pos] == phrase[0])
                & (ngram_at(pos, len(phrase)) == " ".join(phrase)),
            )
            return transform(
                match_starts,
                lambda start: struct(start.alias("word"), lit(label).alias("label")),
            )

        def build_scan_result(starts: Column) -> Column:
            bigrams = transform(
                starts,
                lambda start: struct(
                    start.alias("word"), ngram_at(start, 2).alias("token")
                ),
            )
            phrase_matches = [
                find_phrase_matches(starts, phrase, label)
                for phrase, label in tokenized_phrases
            ]
            return struct(
                size(words).alias("n_words"),
                concat(
                    array().cast("array<struct<word: int, label: string>>"),
                    *phrase_matches,
                ).alias("places"),
                F.filter(
                    bigrams, lambda bigram: bigram["token"].isin(notice_bigrams)
                ).alias("pairs"),
            )

        return let(
            array_compact(
                transform(words, lambda word, pos: when(word.isin(first_words), pos))
            ),
            build_scan_result,
        )

    return scan


def _build_template_tokens(
    spark: SparkSession,
    tokenized_notices: Sequence[tuple[str, list[str]]],
    threshold: float,
) -> DataFrame:
    """Return ``(template, label, needed, token)``, where ``needed`` is the minimum overlap that meets the threshold."""
    threshold_fraction = Fraction(threshold).limit_denominator(10_000)
    templates = [
        struct(
            lit(template_id).alias("template"),
            lit(label).alias("label"),
            lit(math.ceil(threshold_fraction * len(_pairs(words)))).alias("needed"),
            split(lit(",".join(sorted(_pairs(words)))), ",").alias("tokens"),
        )
        for template_id, (label, words) in enumerate(tokenized_notices)
    ]
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*templates)))
    return templates_df.select(
        "template", "label", "needed", explode("tokens").alias("token")
    )


def _block_tokens(scanned: DataFrame, stride: int) -> DataFrame:
    """Return ``(row, block, token)``. Block b has the bigrams starting in strides b and b + 1, so any notice fits in one."""
    bigrams = scanned.select("row", inline("scan.pairs"))
    stride_idx = floor(col("word") / stride)
    block_ids = array(greatest(stride_idx - 1, lit(0)), stride_idx)
    return bigrams.select("row", "token", explode(block_ids).alias("block")).distinct()


def _find_containing_blocks(
    blocks: MaterializedTable, templates: DataFrame
) -> DataFrame:
    """Return ``(row, label, containment)`` for each block with at least ``needed`` tokens of a template (Xiao, 2008).

    Both sides sort their tokens by ascending corpus frequency. A match requires at least ``needed`` tokens on each side
    from the first shared token onward. This limits lookups to a template's rarest tokens (prefix filter), and prunes
    blocks that are too small (length filter) or whose first shared token comes too late (positional filter).
    """
    frequencies = store(
        blocks.rows.groupBy("token")
        .agg(count("*").alias("frequency"))
        .coalesce(blocks.tasks)
    )

    def build_postings(tokens: DataFrame, keys: list[str], set_col: str) -> DataFrame:
        with_frequency = frequencies.joined_to(tokens, "token", "left", skewed=True)
        sorted_tokens = sort_array(
            collect_list(struct(zeroifnull("frequency"), "token"))
        )["token"]
        token_sets = with_frequency.groupBy(*keys).agg(sorted_tokens.alias(set_col))
        postings = token_sets.select(
            *keys, set_col, posexplode_outer(set_col).alias("position", "token")
        )
        return postings.withColumn(
            f"{set_col}_left", size(set_col) - col("position")
        ).drop("position")

    prefixes = build_postings(
        templates, ["template", "label", "needed"], "wanted"
    ).filter("wanted_left >= needed")
    prefixes = store(prefixes.coalesce(1), least_needed=F.min("needed"))
    probes = build_postings(blocks.rows, ["row", "block"], "held").filter(
        col("held_left") >= prefixes.seen["least_needed"]
    )
    candidates = prefixes.joined_to(probes, "token", skewed=True).filter(
        "size(held) >= needed AND held_left >= needed"
    )
    overlap = size(array_intersect("wanted", "held"))
    verified = candidates.filter(overlap >= col("needed"))
    return verified.select(
        "row", "label", (overlap / size("wanted")).alias("containment")
    )
