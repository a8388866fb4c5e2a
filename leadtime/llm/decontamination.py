"""Finding benchmark items inside documents, verbatim or lightly edited. Built-in functions only.

1. Items and documents are cut into word shingles at every offset. No wider window is sure to survive an edit.
2. An index of the items' shingles finds each document that holds enough of an item's weight to match it.
3. Every passage there with enough of the item's shingles is compared with it exactly. Neither filter loses a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leadtime.llm.tables import (
    BROADCAST_BYTES,
    MaterializedTable,
    store,
    exclude_documents,
)
from leadtime.llm.text import (
    let,
    extract_matches,
    row_key,
    text_or_empty,
    word_ngram_hashes,
    distinct_word_shingles,
)
from leadtime.operators.frames import union_all, with_columns_evaluated_once

# Sums of weights depend on their order, so bounds on them are widened by this much.
_ROUNDING = 1e-9


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 3,
    min_words: int = 6,
    excerpt_words: int = 13,
) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``) that each document holds.

    Words are runs of letters and digits, in lower case. A passage is as long as the item, or cut short by an end of the
    document. It matches if the weighted Jaccard similarity of its word shingles and the item's is at least
    ``threshold``, and all such passages are found. A shingle that n items share, such as one of a prompt, weighs 1 / n.

    Failing that, an excerpt matches whatever its similarity: an unbroken run of the item's shingles that weighs as much
    as ``excerpt_words`` words that no other item has. Items under ``min_words`` words match only whole and verbatim,
    however common their words are. Items without a word match nothing.

    Returns ``doc_id``, ``item_id``, ``similarity``, and the best passage's ``first_word`` (from 0; the earliest of
    equals) and ``n_words``, once for each document and item however often their rows repeat. Null ids are reported as
    null. Null and empty documents hold nothing, long ones are searched whole, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if excerpt_words < shingle_words:
        raise ValueError("excerpt_words must be at least shingle_words")
    length = size("words")
    excerpt_weight = excerpt_words - shingle_words + 1
    items = (
        benchmark.select("item_id", _tokenize_words().alias("words"))
        .filter(length > 0)
        .distinct()
    )
    own_width = when(length < max(min_words, shingle_words), length).otherwise(
        shingle_words
    )
    items = items.withColumns(
        {"item": xxhash64("item_id", "words"), "width": own_width}
    )
    items = store(items, widths=collect_set("width"))
    widths = sorted(items.seen["widths"]) or [shingle_words]
    runs = coalesce(
        *(
            when(col("width") == width, word_ngram_hashes(col("words"), width))
            for width in widths
        )
    )
    weighted = _weight_item_shingles(items, array_distinct(runs))

    of_all_widths = let(
        _tokenize_words(),
        lambda words: concat(
            *(distinct_word_shingles(words, width) for width in widths)
        ),
    )
    shingles = docs.select(row_key().alias("row"), of_all_widths.alias("shingles"))
    suspects = _find_candidate_items(
        shingles, weighted.rows, least(col("total") * threshold, lit(excerpt_weight))
    )
    pairs = suspects.joined_to(
        docs.select("doc_id", "text", row_key().alias("row")), "row"
    )
    pairs = pairs.select(
        "doc_id", "items", _tokenize_words().alias("words")
    ).withColumn("item", explode("items"))
    pairs = weighted.joined_to(pairs.drop("items"), "item", skewed=True)

    passages = _find_matching_passages(pairs, runs, threshold, excerpt_weight)
    best = F.min(
        struct("excerpt", (-col("similarity")).alias("lack"), "first_word", "n_words")
    ).alias("best")
    found = passages.groupBy("doc_id", "item_id").agg(best)
    return found.selectExpr(
        "doc_id",
        "item_id",
        "-best.lack AS similarity",
        "best.first_word",
        "best.n_words",
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """For each row: ``doc_id``, ``contaminated``, the sorted ``item_ids`` that it holds, and their best ``similarity``.

    See ``benchmark_matches``. Rows that share a ``doc_id`` share their result, and a null ``doc_id`` counts as clean.
    """
    item_ids = sort_array(collect_list("item_id")).alias("item_ids")
    found = find_benchmark_matches(docs, benchmark, **settings).groupBy("doc_id")
    found = store(found.agg(item_ids, F.max("similarity").alias("similarity")))
    return found.joined_to(docs.select("doc_id"), "doc_id", "left").select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``contamination`` finds clean."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, **settings))


def _tokenize_words() -> Column:
    return extract_matches(lower(text_or_empty()), r"[\p{L}\p{N}]+")


def _array_sum(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda so_far, weight: so_far + weight)


def _weight_item_shingles(
    items: MaterializedTable, shingle_set: Column
) -> MaterializedTable:
    """Each item's distinct ``shingles``, their ``weights`` and ``total``, and the ``span`` of offsets that it fills."""
    span = (size("words") - col("width") + 1).alias("span")
    shingles = items.rows.select(
        "item", "item_id", "width", span, explode(shingle_set).alias("shingle")
    )
    weights = store(
        shingles.groupBy("shingle")
        .agg((1 / F.count("*")).alias("weight"))
        .coalesce(items.tasks)
    )
    weighted = weights.joined_to(shingles, "shingle", skewed=True).groupBy(
        "item", "item_id", "width", "span"
    )
    entries = sort_array(collect_list(struct("shingle", "weight")))
    weighted = weighted.agg(
        entries["shingle"].alias("shingles"), entries["weight"].alias("weights")
    )
    return store(
        weighted.withColumn("total", _array_sum(col("weights"))).coalesce(items.tasks)
    )


def _find_candidate_items(
    docs: DataFrame, items: DataFrame, needed: Column
) -> MaterializedTable:
    """``(row, items)``: the items of whose weight the ``shingles`` of a document may hold as much as is ``needed``.

    An item's lightest shingles, together under half of that, are taken as held instead of looked up, so a prompt does
    not pair a document with every item. There are too many shingles to shuffle, so an index too large for one broadcast
    is searched a part at a time, each in a job of its own, which holds only that part.
    """
    items = items.withColumn("light", needed / (2 * size("shingles")))
    granted = _array_sum(F.filter("weights", lambda weight: weight < col("light")))
    items = items.withColumn("needed", needed - granted - _ROUNDING)
    entries = inline(arrays_zip("shingles", "weights")).alias("shingle", "weight")
    index = store(
        items.select("item", "needed", "light", entries)
        .filter("weight >= light")
        .drop("light")
    )

    probes = docs.select("row", explode_outer("shingles").alias("shingle"))
    parts = 1 + index.size // BROADCAST_BYTES

    def holders(part: int) -> DataFrame:
        hits = probes.join(
            broadcast(index.rows.filter(pmod("item", lit(parts)) == part)), "shingle"
        )
        held = hits.groupBy("row", "item", "needed").agg(F.sum("weight").alias("held"))
        return store(held.filter("held >= needed").select("row", "item")).rows

    return store(
        union_all(map(holders, range(parts)))
        .groupBy("row")
        .agg(collect_list("item").alias("items"))
    )


def _find_matching_passages(
    pairs: DataFrame, runs: Column, threshold: float, excerpt_weight: int
) -> DataFrame:
    """The passages that match, for ``pairs`` of a document and an item.

    ``runs`` are the document's shingles in order, ``places`` tell where each is among the item's (0 if it is not), and
    ``hits`` are the offsets of those that are.
    """
    pairs = with_columns_evaluated_once(pairs, {"runs": runs})
    pairs = with_columns_evaluated_once(
        pairs,
        {"places": expr("transform(runs, run -> int(array_position(shingles, run)))")},
    )
    offsets = transform("places", lambda place, at: when(place > 0, at))
    pairs = with_columns_evaluated_once(pairs, {"hits": array_compact(offsets)})
    scored = transform(
        concat(_candidate_windows(threshold), _contiguous_hit_spans()), _score_passage
    )
    heavy = col("weight") >= excerpt_weight - _ROUNDING
    similar = col("similarity") >= threshold
    passages = pairs.select("doc_id", "item_id", inline_outer(scored))
    return passages.filter(when(col("excerpt"), heavy).otherwise(similar))


def _candidate_windows(threshold: float) -> Column:
    """The ``first`` and ``last`` offset of each passage with enough ``hits`` to match, as none weighs more than 1."""
    hits, span = col("hits"), col("span")
    fewest = greatest(ceil(col("total") * threshold - _ROUNDING).cast("int"), lit(1))

    def starts_before(hit: Column, at: Column) -> Column:
        farthest = get(hits, at + fewest - 1)
        earliest = greatest(get(hits, at - 1), farthest - span) + 1
        return when(farthest - span < hit, sequence(earliest, hit)).otherwise(array())

    def window(start: Column) -> Column:
        first = greatest(start, lit(0))
        last = least(start + span, size("runs")) - 1
        return struct(
            first.alias("first"), last.alias("last"), lit(False).alias("excerpt")
        )

    return transform(flatten(transform(hits, starts_before)), window)


def _contiguous_hit_spans() -> Column:
    """The ``first`` and ``last`` offset of each unbroken run of ``hits``."""
    firsts = F.filter("hits", lambda hit, at: ~get("hits", at - 1).eqNullSafe(hit - 1))
    lasts = F.filter("hits", lambda hit, at: ~get("hits", at + 1).eqNullSafe(hit + 1))

    def excerpt(first: Column, last: Column) -> Column:
        return struct(
            first.alias("first"), last.alias("last"), lit(True).alias("excerpt")
        )

    return zip_with(firsts, lasts, excerpt)


def _score_passage(passage: Column) -> Column:
    """The words that a passage covers, the ``weight`` that it shares with the item, and their ``similarity``."""
    first = passage["first"]
    count = passage["last"] - passage["first"] + 1
    distinct = size(array_distinct(F.slice("runs", first + 1, count)))

    def scores(common: Column) -> Column:
        weight = _array_sum(
            transform(common, lambda place: element_at("weights", place))
        )
        return struct(
            passage["excerpt"].alias("excerpt"),
            weight.alias("weight"),
            first.alias("first_word"),
            (count + col("width") - 1).alias("n_words"),
            (weight / (col("total") + (distinct - size(common)))).alias("similarity"),
        )

    return let(
        sort_array(
            array_remove(array_distinct(F.slice("places", first + 1, count)), 0)
        ),
        scores,
    )
