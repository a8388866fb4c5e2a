import numpy as np

from leadtime.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    parse_levels,
    with_fingerprint,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_texts,
    generate_text,
)
from tests.support import assert_rows_equal, create_df

TEXT = generate_text(1, 600)


def parse_phrases(text):
    """Yield (name, bytes) for each phrase at every level of the text's parse."""
    data = text.encode()
    for level in parse_levels([data]):
        ends = np.cumsum(level.lengths)
        assert ends[-1] == len(data)
        yield from (
            (name, data[end - length : end])
            for name, length, end in zip(level.names, level.lengths, ends)
        )


def test_phrase_names_do_not_collide():
    phrases = {
        phrase
        for text in (TEXT, TEXT[::-1], "ab" * 500, "a" * 999, "a" * 1000)
        for phrase in parse_phrases(text)
    }
    assert len(dict(phrases)) == len(phrases)


def test_parse_is_shift_invariant_except_near_boundaries():
    baseline = set(parse_phrases(TEXT))
    for offset in range(1, 20):
        assert (
            len(
                baseline
                - set(
                    parse_phrases(
                        generate_text(2, 9)[:offset] + TEXT + generate_text(offset, 3)
                    )
                )
            )
            < 40
            < len(baseline) / 20
        )


def test_each_level_at_least_halves_phrase_count():
    sizes = [len(level.names) for level in parse_levels([TEXT.encode()])]
    assert sizes[-1] == 1 and all(
        2 * upper <= lower for lower, upper in zip(sizes, sizes[1:])
    )


def test_fingerprint_depends_only_on_text(spark):
    rows = [
        *make_edge_case_texts(0),
        *((100 + n, "aab ba"[n % 3 :] * (n % 5)) for n in range(30)),
    ]
    actual_df = with_fingerprint(documents(spark, rows)).select(
        "doc_id", "fingerprint", "computed"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, *fingerprint_texts([(text or "").encode()]), "extra")
            for doc_id, text in rows
        ],
    )
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_similarity_reflects_text_overlap(spark):
    half = len(TEXT) // 2
    variants = [
        TEXT,
        replace_words(TEXT, 590),
        TEXT[half:] + TEXT[:half],
        generate_text(2, 300) + TEXT[:half],
        generate_text(3, 600),
        None,
    ]
    pairs_df = create_df(
        spark,
        "text string, other string",
        [*((TEXT, variant) for variant in variants), ("", None), ("a", "b")],
    )
    similarity_df = with_fingerprint(
        with_fingerprint(pairs_df), "other", "second"
    ).select(fingerprint_similarity("fingerprint", "second"))
    (
        identical,
        edited,
        swapped,
        half_overlap,
        unrelated,
        one_null,
        both_empty,
        single_chars,
    ) = (row[0] for row in similarity_df.collect())
    assert (identical, one_null, both_empty, single_chars) == (1, 0, 1, 0)
    assert min(edited, swapped) > 0.85 and 0.2 < half_overlap < 0.5 and unrelated < 0.08
