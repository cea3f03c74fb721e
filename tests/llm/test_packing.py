"""Packed sequences give back every document's ids."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.packing import load_encoding, pack_documents

ODD_TEXTS = [None, "", " ", "\n\n  \n", "<|endoftext|> in a text", "naïve 漢字 🙂 x", "word " * 5000, "x" * 3000, "it's 12.5%\r\n\tnot"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer(tokenizer, spark, sf001):
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in texts + [t for t in ODD_TEXTS if t]:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length, open_windows", [(1024, 256), (64, 3)])
def test_round_trip(tokenizer, spark, odd, length, open_windows):
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    texts = stored + [(100_000 + k, text) for k, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, ids int").repartition(3)
    pieces = pack_documents(docs, length=length, open_windows=open_windows).toPandas()
    pieces["length"] = pieces.ids.str.len() // 4
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length])[:-1].tolist()
        assert own.length.sum() <= length
    found = {i: np.frombuffer(b"".join(own.ids), "<u4").tolist() for i, own in pieces.sort_values("start").groupby("doc_id")}
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    padding = pieces.sequence_id.nunique() * length - pieces.length.sum()
    assert padding < 0.03 * pieces.length.sum() + 3 * length


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_long_white_space(tokenizer, spark):
    texts = {1: "a" + " " * 1_000_000 + "b", 2: "\n" * 700_000, 3: "short"}
    pieces = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(pieces.ids[pieces.doc_id == doc_id]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
