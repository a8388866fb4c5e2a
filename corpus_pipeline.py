"""From raw documents to a training mix: no toxic texts, repeated lines, near copies or benchmark items."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from leadtime.functions.columns import column
from leadtime.llm.decontamination import drop_contaminated
from leadtime.llm.line_dedup import dedup_lines
from leadtime.llm.near_dedup import drop_near_duplicates
from leadtime.llm.queries import read_corpus_table, standard_mix
from leadtime.llm.toxicity import fit_toxicity_model
from leadtime.session import build_session
from leadtime.sources.files import join_path, is_complete
from leadtime.sources.scratch import new_scratch_path
from leadtime.sources.stored import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped; those that were already null or blank are kept.
    """
    deduped = dedup_lines(
        docs.select(
            "doc_id",
            "text",
            struct(*map(column, docs.drop("text").columns)).alias("row"),
        )
    )
    overrides = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = [
        overrides.get(name, col("row")[name]).alias(name) for name in docs.columns
    ]
    return deduped.filter(
        (col("lines_removed") == 0) | col("text").rlike(r"\S")
    ).select(*columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with null or blank text are all kept."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix: one row per use of a distinct document, with ``epoch``, ``shard`` and ``position``."""
    return standard_mix(docs).apply(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, with each stage reading the previous stage's Parquet output.

    Outputs are written to ``work_dir``, or to shared scratch space by default. Passing the ``work_dir`` of an
    interrupted run resumes after its last completed stage. Extra columns are passed through, and empty input
    produces an empty mix.
    """
    output_dir = work_dir or new_scratch_path(spark, "corpus")
    resuming = True
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = join_path(output_dir, name)
        resuming = resuming and is_complete(spark, path)
        docs = (
            spark.read.parquet(path)
            if resuming
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "work_dir", help="receives a table for each stage; the mix is the last"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args()
    run(build_session(args.local), args.data_dir, args.work_dir)


if __name__ == "__main__":
    main()
