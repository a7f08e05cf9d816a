"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve their input columns, regardless of column names.

The first stage drops null, empty and short texts. The second deduplicates rows with the same ID.
Rows with a null ID are filtered and decontaminated, but are neither deduplicated nor packed.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull

from vidlake import storage
from vidlake.llm import (
    decontamination,
    near_duplicates,
    quality_rules,
    queries,
    repeated_passages,
)
from vidlake.llm.corpus import read_table
from vidlake.operators.frames import union_all
from vidlake.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed thresholds or a tree ensemble trained on ``labels``."""
    forest = quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good(docs, forest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return repeated_passages.remove_repeated_passages(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match ``benchmark`` and drop documents that are mostly contaminated."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every remaining token a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing stage's output.

    Each stage's output is written as Parquet under ``output_dir`` and read back for the next stage.
    ``output_dir`` defaults to a new directory under the session's shared directory. Rerunning with
    the same ``output_dir`` resumes an interrupted run after its last completed stage. Raises
    ``ValueError`` if that run was started from a different data directory.
    """
    output_dir = output_dir or storage.scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    _claim_output_dir(spark, output_dir, sf_dir)
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not storage.exists(spark, path):
            storage.write_once(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _claim_output_dir(spark: SparkSession, output_dir: str, sf_dir: str) -> None:
    """Write or validate the source marker, so a run never reuses another corpus's output."""
    marker_path = f"{output_dir}/_source"
    source = storage.qualify_path(spark, sf_dir)
    if not storage.exists(spark, marker_path):
        storage.write_bytes(spark, marker_path, source.encode())
    elif (recorded_source := storage.read_bytes(spark, marker_path).decode()) != source:
        raise ValueError(
            f"{output_dir} holds the stages of {recorded_source}, not of {source}"
        )


def retention(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Return a completed run's ``documents`` and ``text_bytes`` at input and after each filter."""
    tables = {"input": read_table(spark, sf_dir, "documents")}
    tables |= {
        name: spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[:-1]
    }
    text_bytes = zeroifnull(F.sum(octet_length("text"))).alias("text_bytes")
    aggregations = count("*").alias("documents"), text_bytes
    return union_all(
        docs.agg(lit(step).alias("step"), lit(name).alias("stage"), *aggregations)
        for step, (name, docs) in enumerate(tables.items())
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; give it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.data, args.output)
    retention(spark, args.data, args.output).orderBy("step").show()


if __name__ == "__main__":
    main()
