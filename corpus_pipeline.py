"""Pipeline from raw documents to training sequences: filter, clean, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, whatever their names. All process texts of any length without truncation, and return an
empty DataFrame for empty input. Each result is materialized as Parquet before the next stage reads it, so losing an
executor never requires recomputing more than part of one stage. Usage::

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.mixing import build_cyclic_weights, mix_sources
from orderlens.llm.packing import write_length_buckets
from orderlens.llm.queries import (
    held_out,
    piece_manifest,
    read_table,
    build_training_sequences,
)
from orderlens.llm.simhash import drop_near_duplicates
from orderlens.llm.toxicity import drop_toxic, train_toxicity
from orderlens.session import build_session
from orderlens.sources.scratch import drop_materialized, materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Only the text is scored (null as empty), so duplicate rows get the same result. With no labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out())),
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document only, and recompute ``n_chars``.

    No rows are dropped, and null and empty texts are unchanged. Duplicate rows lose the same lines; null ids sort last.
    """
    cleaned = drop_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each cluster of similar SimHash fingerprints.

    Null and blank texts form one cluster. One copy of a duplicate row is kept, and null ids sort last in tie-breaks.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Upsampled copies keep their ``doc_id``.

    A null source sorts last, null and empty texts have zero weight, and duplicate rows are sampled together.
    """
    return mix_sources(docs, build_cyclic_weights(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences of power-of-two lengths, with their token ids.

    A null or empty text yields only the end token. Duplicate rows are each packed, and null ids are preserved.
    """
    return piece_manifest(build_training_sequences(docs))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn documents into training sequences.")
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, with a subfolder for each length"
    )
    options = parser.parse_args()
    write_length_buckets(run(build_session(), options.data), options.output)


if __name__ == "__main__":
    main()
