"""Text statistics against a plain count, and the classifier's accuracy on rows it has not seen."""

import re

from pyspark.sql import functions as F

from fleetpulse.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    seen, dup_lines = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup_lines += line in seen
            seen.add(line)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), dup_lines, len(repeated), failed


ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h i j", "é# 漢字 <b> | & x", "same line\nsame line\n\n\nsame line ", "x " * 3000,
    "a b c d e a b c d e", "word " * 9, "\n".join(["1 2 3 4 5 6 7 8 9 10 11 12"] * 2), "ends\n", "z" * 300000 + " y",
]


def test_counts_and_rules(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    stored = [(r.doc_id, r.text, "x") for r in spark.read.parquet(f"{odd}/documents.parquet").limit(200).collect()]
    rows = stored + [(10_000 + i, text, None) for i, text in enumerate(ODD_TEXTS * 2)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, kept string"), labels)
    for r in judged.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(r.text)
        assert r.kept == (not r.base_failed)


def test_accuracy_on_documents_left_out_of_training(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumn("fold", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(2)))
    judged = judge_quality(docs, labels.where("fold = 0").drop("toxic")).join(labels.where("fold = 1"), "doc_id").where("not base_failed")
    kept = {r.label: r.share for r in judged.groupBy(labels.quality.alias("label")).agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.99
    assert kept[0] < 0.2


def test_toxic_documents_left_out_of_training_are_caught(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumn("fold", F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(2)))
    judged = judge_quality(docs, labels.where("fold = 0")).join(labels.where("fold = 1"), "doc_id").where("not base_failed")
    good = judged.where(labels.quality == 1).groupBy(labels.toxic.alias("label"))
    kept = {r.label: r.share for r in good.agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] < 0.15
    assert kept[0] > 0.98
