import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadtime.llm.language import fit_language_model
from leadtime.llm.queries import predicted_languages, read_corpus_table
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_texts, generate_text
from tests.support import assert_rows_equal, sample_data_dir

TRAINING_ROWS = [
    (n, generate_text(n, 60, lang), lang) for lang in SYLLABLES for n in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*TRAINING_ROWS, (50, None, "north"), (51, "", "mute"), (52, "unlabelled")],
        )
    )


def reference_bit_cost(training_texts, text, order=3):
    def iter_contexts(data):
        padded = b"\xff" * order + data
        for pos in range(order, len(padded)):
            yield padded[pos], [
                padded[pos - depth : pos] for depth in range(order, -1, -1)
            ]

    context_counts, bits = defaultdict(Counter), 0.0
    for byte, backoff_contexts in (
        entry for data in training_texts for entry in iter_contexts(data)
    ):
        for context in backoff_contexts:
            context_counts[context][byte] += 1
    for byte, backoff_contexts in iter_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(context_counts.get, backoff_contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte_counts[byte]:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_bytewise_reference(model):
    texts = [
        text.encode()
        for text in (
            "",
            generate_text("new", 30),
            "q",
            "",
            generate_text("new", 9, "east"),
            "😀 sk?\0",
            "",
        )
    ]
    training_texts = {
        lang: [text.encode() for _, text, label in TRAINING_ROWS if label == lang]
        for lang in model.trees
    }
    expected = [
        [reference_bit_cost(training_texts[lang], text) for lang in model.trees]
        for text in texts
    ]
    assert model.code_lengths(texts) == pytest.approx(np.array(expected))


def test_byte_probabilities_sum_to_one(model):
    for context in (b"ald", b"zzd", b"???"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(-model.trees["north"].bits(ngrams)).sum() == pytest.approx(1)


def test_predict_uses_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    rows = [
        *make_edge_case_texts(0),
        (20, "12 + 3 = 😀"),
        (21, f"{generate_text(1, 200)} {generate_text(2, 2000, 'south')}", "east"),
    ]
    predictions = model.predict(documents(spark, rows)).collect()
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert [by_id[doc_id] for doc_id in (0, 1, 2, 20)] == [("und", 0.0)] * 4
    assert [by_id[doc_id][0] for doc_id in (6, 7, None, 21)] == [
        "north",
        "north",
        "north",
        "south",
    ]
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.computed == "extra" for row in predictions
    )


def test_pruned_model_respects_max_grams_and_breaks_ties_alphabetically(spark):
    duplicate_rows = [
        (n, text, lang)
        for n, text, label in TRAINING_ROWS
        if label == "south"
        for lang in ("b", "a")
    ]
    pruned_model = fit_language_model(documents(spark, duplicate_rows), max_grams=100)
    assert [len(tree.levels[-1].grams) for tree in pruned_model.trees.values()] == [
        50,
        50,
    ]
    assert pruned_model.predict(documents(spark, duplicate_rows[:1])).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)


def test_pruning_preserves_cost_of_retained_and_lower_order_ngrams(spark, model):
    for lang, tree in fit_language_model(
        documents(spark, TRAINING_ROWS), max_grams=150
    ).trees.items():
        full_tree = model.trees[lang]
        retained_ngrams = tree.levels[-1].grams
        assert tree.bits(retained_ngrams) == pytest.approx(
            full_tree.bits(retained_ngrams)
        )
        for level, expected in zip(
            tree.levels[:-1], full_tree.levels[:-1], strict=True
        ):
            assert level.grams.tolist() == expected.grams.tolist()
            assert level.gram_bits == pytest.approx(expected.gram_bits)
            assert level.escape_bits == pytest.approx(expected.escape_bits)
        for context in full_tree.levels[-1].contexts:
            assert np.exp2(
                -tree.bits(context * 256 + np.arange(256))
            ).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [0, 1, 3])
def test_sharded_model_matches_unsharded_predictions(spark, order):
    duplicate_rows = [
        (n, text, "twin") for n, text, label in TRAINING_ROWS if label == "south"
    ]
    training_df = documents(spark, [*TRAINING_ROWS, *duplicate_rows])
    docs = documents(
        spark,
        [
            *make_edge_case_texts(0),
            (20, "12 + 3"),
            *((30, generate_text(9, 2, lang)) for lang in SYLLABLES),
        ],
    )
    unsharded_model = fit_language_model(training_df, order)
    num_ngrams = sum(
        len(tree.levels[-1].grams) for tree in unsharded_model.trees.values()
    )
    actual_df = fit_language_model(
        training_df, order, grams_at_once=num_ngrams // 2
    ).predict(docs)
    expected_df = unsharded_model.predict(docs)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df)


def test_code_length_is_unaffected_by_millions_of_ngrams_from_another_language(spark):
    # Synthetic texts of random characters, so nearly all n-grams are distinct.
    rng = random.Random(1)
    characters = [chr(code) for code in range(33, 127)]
    rows = [
        (n, "".join(rng.choices(characters, k=110_000)), "ab"[n % 2]) for n in range(20)
    ]
    suffix_df = documents(spark, [(0, rows[-2][1][-2000:])])
    monolingual, bilingual = (
        fit_language_model(documents(spark, subset)).predict(suffix_df).first()
        for subset in (rows[::2], rows)
    )
    assert (bilingual.lang_pred, bilingual.bits) == (
        "a",
        pytest.approx(monolingual.bits, rel=1e-12),
    )


def test_fit_and_predict_handle_empty_input(spark, model):
    assert (
        fit_language_model(documents(spark, []))
        .predict(documents(spark, TRAINING_ROWS))
        .first()
        .lang_pred
        == "und"
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    held_out_df = (
        predicted_languages(spark, data_dir)
        .join(read_corpus_table(spark, data_dir), "doc_id")
        .filter("held_out")
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out_df.collect()]) > 0.97
