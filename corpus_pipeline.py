"""Turn a raw document table into packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before it kept and the
folder of the stored tables. Its result is written to the shared folder and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import line_templates, near_duplicates, overlaps, packing, quality
from fleetpulse.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules and the trained classifier keep."""
    judged = quality.judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.where("kept").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur as templates across the corpus."""
    return line_templates.drop_recurring_lines(docs)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = near_duplicates.group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with passages of benchmark items cut out."""
    return overlaps.remove_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("line templates", own_lines),
    ("near duplicates", first_copies),
    ("benchmark overlaps", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table under `sf_dir`."""
    folder, docs = new_run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
