"""Recurring lines against a plain version of the rule."""

import random
import re
from collections import Counter

from fleetpulse.llm.line_templates import DEPTH, drop_recurring_lines


def leaf(line):
    tokens = line.replace("\t", " ").replace("\r", " ").strip(" ").split(" ")
    return (len(tokens), *("<*>" if re.search("[0-9]", t) else t for t in tokens[:DEPTH])) if len(tokens) > 1 else None


def plain(texts, least_documents=10, least_share=0.001, least_own=0.2):
    documents = [[(leaf(line), len(line)) for line in t.split("\n")] for t in texts if t is not None]
    having = Counter(own for lines in documents for own in {own for own, _ in lines})
    copied = [sum(size for own, size in lines if own and having[own] > 1) * 2 > sum(size for _, size in lines) + len(lines) - 1 for lines in documents]
    alone = Counter(own for lines, copy in zip(documents, copied) if not copy for own in {own for own, _ in lines})
    gone = {k for k, n in alone.items() if k and n >= max(least_documents, least_share * len(texts)) and n >= least_own * having[k]}
    return [t if t is None else "\n".join(line for line in t.split("\n") if leaf(line) not in gone) for t in texts]


def test_furniture_goes_and_copied_articles_stay(spark):
    article = "A long article that many sites have copied word for word\nIts second line"
    texts = [f"Posted on day {k} by admin\nThe own story of page {'x' * k} which is longer than any other line of it, be it a notice or a footer {'z' * k}\n\nAll rights reserved, copyright notice of the year {k} and more words {'y' * k}" for k in range(30)]
    texts += [article] * 50 + [None, "", "\n", "Posted on day 7 by admin", " \t\r\nOnly here"]
    docs = spark.createDataFrame([(None if k % 7 == 3 else k // 2, t, k) for k, t in enumerate(texts)], "doc_id long, text string, leaf int")
    got = {r.leaf: r.text for r in drop_recurring_lines(docs.repartition(4)).collect()}
    assert [got[k] for k in range(len(texts))] == plain(texts)
    assert got[3] == "The own story of page xxx which is longer than any other line of it, be it a notice or a footer zzz\n"
    assert got[40] == article
    assert drop_recurring_lines(docs).columns == docs.columns
    assert drop_recurring_lines(docs.limit(0)).collect() == []


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == dict(zip(texts, plain(texts.values())))
    assert any(got[k] != texts[k] for k in texts)


def test_much_copied_articles_and_long_notices(spark):
    """An article copied 3,000 times does not shield the footer it carries, and a notice may be the longest line."""
    notice = "We use cookies to make this site work and to measure how it is used, and by reading on you agree that we may store them."
    texts = [f"{notice}\nConclusion\n{{\n{own_words(k)}\n}}\nContact us by mail" for k in range(1000)]
    article = "\n".join(own_words(k) for k in range(5000, 5006))
    texts += [f"{article}\nContact us by mail"] * 3000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert all(got[k] == f"Conclusion\n{{\n{own_words(k)}\n}}" for k in range(1000))
    assert all(got[k] == article for k in range(1000, 4000))


def own_words(k):
    """A paragraph that no other document has."""
    rng = random.Random(k)
    return "\n".join(" ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(25)) for _ in range(2))
