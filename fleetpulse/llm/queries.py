"""Jobs over a folder of stored tables: `documents`, `pages`, `labels` and `benchmark` as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import licences, line_templates, main_text, near_duplicates, overlaps, packing, personal_data, quality, repeats, search, web_archive
from fleetpulse.session import new_run_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _first(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows with these columns in front."""
    return rows.select(*columns, *(name for name in rows.columns if name not in columns))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words lie in passages that an earlier document has, and a digest of the rest."""
    kept = repeats.remove_repeated_passages(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items, and of which items."""
    found = overlaps.find_overlaps(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    items = F.array_join("items", ",")
    return found.select(
        "doc_id",
        "n_words",
        overlaps.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("overlaps") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the rules and the trained classifier keep it."""
    judged = quality.judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")).drop("text", "lang", "source", "n_chars")
    return _first(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, base_dir, "documents"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the group of near copies it is in: at least 85 % of all shingles in common."""
    return near_duplicates.group_near_duplicates(_table(spark, base_dir, "documents"), least_percent=85)


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every stored web page."""
    texts = main_text.extract_main_text(_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def web_archive_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back and return their ordered capture index.

    The table has no capture times. Its ids ascend in the order of capture, so
    each page counts as captured that many seconds after the epoch.
    """
    folder = new_run_folder(spark, "web-archive")
    pages = _table(spark, base_dir, "pages").withColumn("captured_at", F.timestamp_seconds("page_id"))
    web_archive.write_archives(pages, folder)
    captures = web_archive.capture_index(web_archive.read_archives(spark, folder)).drop("run")
    return _first(captures, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def without_recurring_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that recur as templates across the corpus."""
    return line_templates.drop_recurring_lines(_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much personal data of each known form it has, and where all of it is."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda span: span["kind"] != "identifier")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the licence notices found in its paragraphs."""
    return licences.find_licence_notices(_table(spark, base_dir, "documents"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item, searched as a query."""
    return search.search_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
