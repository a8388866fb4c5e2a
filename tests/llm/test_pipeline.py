import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from leadtime.session import run_concurrently
from tests.llm.corpus import documents, make_edge_case_texts, generate_text
from tests.support import assert_rows_equal, list_data_files, create_df

ITEM = generate_text("item", 30)
STORY = generate_text("story", 120)
FOOTER = "Sent from a made-up device"
# "grumblewort" is a synthetic insult.
TOXIC_DOCS = {
    n: f"{generate_text(n, 20)} grumblewort {generate_text(-n, 9)}"
    for n in range(100, 130)
}
ROWS = [
    *((n, f"{generate_text(n, 30)}\n{FOOTER}", None, "ab"[n % 2]) for n in range(100)),
    *TOXIC_DOCS.items(),
    (200, STORY),
    (201, STORY),
    (
        202,
        "\n".join(" ".join(STORY.split()[pos : pos + 10]) for pos in range(0, 120, 10)),
    ),
    (203, f"{generate_text(203, 40)} {ITEM}"),
    *make_edge_case_texts(300),
]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run the pipeline on the synthetic corpus and on empty tables, and return both run directories."""

    def run_pipeline(run_dir):
        session = spark.newSession()
        row_limit = None if run_dir.name.startswith("full") else 0
        tables = {
            "documents": documents(session, ROWS[:row_limit]).withColumn(
                "n_chars", length("text").cast("long")
            ),
            "labels": create_df(
                session,
                "doc_id long, toxic int",
                [(n, int(n in TOXIC_DOCS)) for n in range(125)][:row_limit],
            ),
            "benchmark": create_df(
                session, "item_id long, text string", [(1, ITEM)][:row_limit]
            ),
        }
        for name, df in tables.items():
            df.write.parquet(str(run_dir / f"{name}.parquet"))
        corpus_pipeline.run(session, str(run_dir), str(run_dir / "work"))
        return run_dir

    return run_concurrently(
        spark,
        run_pipeline,
        [tmp_path_factory.mktemp(name) for name in ("full", "empty")],
    )


def test_each_stage_removes_only_expected_documents(spark, runs):
    input_df = spark.read.parquet(str(runs[0] / "documents.parquet"))
    for (stage, _), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, {201}, {202}, {203}]
    ):
        output_df = spark.read.parquet(str(runs[0] / "work" / stage))
        assert output_df.schema == input_df.schema
        assert_rows_equal(
            output_df.select("doc_id"),
            [
                row
                for row in input_df.select("doc_id").collect()
                if row[0] not in removed_ids
            ],
        )
        input_df = output_df
    expected_texts = [f"{generate_text(0, 30)}\n{FOOTER}", generate_text(1, 30)]
    assert_rows_equal(
        input_df.filter("doc_id < 2").select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )


def test_rerun_skips_completed_stages_and_mixes_only_retained_documents(spark, runs):
    files_before = list_data_files(runs[0] / "work")
    mixed_rows = corpus_pipeline.run(
        spark, str(runs[0]), str(runs[0] / "work")
    ).collect()
    assert list_data_files(runs[0] / "work") == files_before
    assert (
        set(range(100))
        <= {row.doc_id for row in mixed_rows}
        <= {row[0] for row in ROWS} - {*TOXIC_DOCS, 201, 202, 203}
    )


def test_empty_input_returns_empty_mix(spark, runs):
    mixed_df = spark.read.parquet(str(runs[1] / "work" / "mixing"))
    assert mixed_df.isEmpty() and {"text", "epoch", "shard", "position"} <= set(
        mixed_df.columns
    )
