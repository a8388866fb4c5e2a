import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from leadtime.llm.quality import score_quality, parse_site
from leadtime.llm.queries import quality_scores, read_corpus_table
from tests.llm.corpus import (
    JOIN_STRATEGIES,
    documents,
    make_edge_case_texts,
    run_with_each_plan,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, sample_data_dir

# Synthetic sites: (host, path) -> (labelled document count, quality label). The text is similar across sites.
SITES = {
    ("press", "news"): (60, 1),
    ("press", "ads"): (30, 0),
    ("farm", "news"): (60, 0),
    ("blog", None): (60, 1),
}
LABELLED_SITES = [
    (*site, label) for site, (count, label) in SITES.items() for _ in range(count)
]
ROWS = [
    *(
        (n, generate_text(n, 50), path, host)
        for n, (host, path, _) in enumerate(LABELLED_SITES)
    ),
    *(
        (500 + n, generate_text(n, 50).upper().replace(" ", "$$$ "), None, f"site{n}")
        for n in range(40)
    ),
    *(
        (600 + n, generate_text("same", 50), path, host)
        for n, (host, path) in enumerate([*SITES, ("new", "x"), ("farm", "x")])
    ),
    *make_edge_case_texts(700),
]
LABELS = [
    *((n, label) for n, (*_, label) in enumerate(LABELLED_SITES)),
    *((500 + n, 0) for n in range(30)),
]
LABELS += [(0, 1), (600, None)]


def scores(docs, labels=LABELS):
    return score_quality(
        docs,
        create_df(docs.sparkSession, "doc_id long, quality int", labels),
        "source",
        "lang",
    )


@pytest.fixture(scope="module")
def results(spark):
    return run_with_each_plan(spark, ROWS, scores)


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_site_prior_determines_outcome_when_text_scores_tie(results, plan):
    by_id = {row.doc_id: row for row in results[plan]}
    news, ads, farm, blog, new_host, new_farm_path = (by_id[600 + n] for n in range(6))
    assert len({row.text_score for row in (news, ads, farm, blog)}) == 1
    assert (news.keep, ads.keep, farm.keep, blog.keep) == (True, False, False, True)
    assert (
        farm.path_prior
        < new_farm_path.path_prior
        < new_host.path_prior
        < news.path_prior
    )
    assert not any(by_id[530 + n].keep for n in range(10))


def test_single_document_site_falls_back_to_corpus_prior(results):
    label_by_id = {doc_id: label for doc_id, label in LABELS if label is not None}
    rows = results["broadcast"]
    corpus_prior = (
        sum(label_by_id.get(row.doc_id, row.text_score) for row in rows) + 1
    ) / (len(ROWS) + 2)
    assert [
        row.path_prior for row in rows if row.doc_id in (500, 604)
    ] == pytest.approx([corpus_prior] * 2)
    assert len(rows) == len(ROWS) and all(0 <= row.score <= 1 for row in rows)


def test_keeps_all_documents_when_labels_are_empty(spark, results):
    assert results["empty"] == []
    assert_rows_equal(
        scores(documents(spark, ROWS[:3]), []).select("score", "keep"),
        [(0.5, True)] * 3,
    )


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/7?a=/b/",
        "http://example.org/7",
        "no url",
        None,
    ]
    site_cols = (nullif(col, lit("")) for col in parse_site("url").values())
    actual_df = create_df(spark, "url string", zip(urls)).select(*site_cols)
    assert_rows_equal(
        actual_df,
        [("example.org", "en"), ("example.org", None), (None, None), (None, None)],
    )


def test_accuracy_on_held_out_sample_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    held_out_df = (
        quality_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    assert np.mean([row.keep == row.quality for row in held_out_df.collect()]) > 0.95
