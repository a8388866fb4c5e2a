import numpy as np
import pytest

from leadtime.llm import convnet
from leadtime.llm.queries import read_corpus_table, toxicity_scores
from leadtime.llm.toxicity import fit_on_examples, fit_toxicity_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    replace_words,
    make_edge_case_texts,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, sample_data_dir

# One synthetic insult per synthetic language.
INSULTS = {"north": "grumblewort", "south": "zopenquito", "east": "бурчалка"}


def example(doc_id):
    lang = list(SYLLABLES)[doc_id % 3]
    toxic = int(doc_id % 5 == 0)
    text = generate_text(doc_id, 40, lang)
    return (
        doc_id,
        (
            replace_words(text, doc_id % 40, word=f"{INSULTS[lang].title()}!")
            if toxic
            else text
        ),
        toxic,
    )


EXAMPLES = [example(doc_id) for doc_id in range(600)]
ROWS = [
    *(row[:2] for row in EXAMPLES),
    *make_edge_case_texts(1000),
    (2000, f"{generate_text('long', 20_000)} {INSULTS['north']}"),
]


def labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    training_labels = [(doc_id, toxic) for doc_id, _, toxic in EXAMPLES[:450]]
    return fit_toxicity_model(
        documents(spark, ROWS),
        labels(spark, [*training_labels, (0, 0), (1, None), (None, 1), (1000, 0)]),
    )


def test_detects_insults_in_unseen_texts_of_any_length(spark, model):
    rows = model.predict(documents(spark, ROWS)).collect()
    assert {row.doc_id for row in rows if row.predicted} == {2000, *range(0, 600, 5)}
    assert len(rows) == len(ROWS) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_score_depends_only_on_text_and_treats_null_as_empty(spark, model):
    rows = [(1, "sk ald", "north", "a"), (2, "sk ald", "east", "b"), (3, None), (4, "")]
    scores = [
        row.score
        for row in model.predict(documents(spark, rows)).orderBy("doc_id").collect()
    ]
    assert scores[0] == scores[1] and scores[2] == scores[3] < 0.5


def test_drop_toxic_preserves_clean_rows(spark, model):
    docs = documents(spark, ROWS[:7])
    assert_rows_equal(model.drop_toxic(docs), docs.filter("doc_id % 5 != 0"))


def test_single_class_or_empty_labels_yield_constant_predictions(spark):
    docs = documents(spark, ROWS[:3])
    empty_df = documents(spark, [])
    assert fit_toxicity_model(docs, labels(spark, [(1, 1)])).drop_toxic(docs).isEmpty()
    untrained_model = fit_toxicity_model(empty_df, labels(spark, []))
    assert (
        untrained_model.drop_toxic(docs).count() == 3
        and untrained_model.predict(empty_df).collect() == []
    )


def test_wide_conv_filters_learn_toxic_phrase_of_benign_words():
    def make_text(n):
        return f"{generate_text(n % 7, 3)} {('feather cold', 'cold feather')[n % 2]} {generate_text(n % 11, 3)}".encode()

    model = fit_on_examples(
        [make_text(n) for n in range(100)],
        np.arange(100) % 2,
        languages=1,
        steps=150,
        seed=0,
    )
    assert (
        list(model.scores([make_text(n) for n in range(100, 150)]) >= 0.5)
        == [False, True] * 25
    )


def test_word_hash_buckets_are_position_independent():
    per_word_buckets = [
        convnet.hash_words_to_buckets(word.encode())[:, 0]
        for word in ("a", "straße", "extraordinarily")
    ]
    assert (
        convnet.hash_words_to_buckets("a, straße!\0extraordinarily".encode())
        == np.transpose(per_word_buckets)
    ).all()


def test_false_positive_rate_and_recall_on_held_out_sample_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    positive_rates = [
        np.mean([row.predicted for row in rows if row.toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.6
