"""Licence notices in ordinary text: wordings with other words around them, and texts without any."""

from fleetpulse.llm.licences import NOTICES, find_licence_notices


def test_notices_are_found_and_ordinary_text_is_not(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    plain = [r.text for r in stored if not any(w in r.text.lower() for w in ("licen", "rights reserved"))]
    wordings = [(family, notice) for family, own in NOTICES.items() for notice in own]
    rows = [(k, text) for k, text in enumerate(plain)]
    rows += [(10_000 + k, f"{plain[k]}\n\nThis work is {notice}. See the file for more.\n{plain[k + 1]}") for k, (_, notice) in enumerate(wordings)]
    rows += [(20_000, None), (20_001, ""), (20_002, "\n \n"), (20_003, "word " * 50_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, notices int").repartition(3)
    got = {r.doc_id: [n.family for n in r.notices] for r in find_licence_notices(docs).collect()}
    assert len(got) == len(rows)
    assert {k: v for k, v in got.items() if v and not 10_000 <= k < 20_000} == {}
    right = sum(got[10_000 + k] == [family] for k, (family, _) in enumerate(wordings))
    assert right >= 0.9 * len(wordings)


def test_stored_notices(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lines = {"GNU General Public License, version 3": "gpl", "MIT License": "mit", "CC BY-NC 4.0": "cc-by-nc", "Apache License, Version 2.0": "apache", "All rights reserved": "proprietary"}
    got = {r.doc_id: {n.family for n in r.notices} for r in find_licence_notices(docs).collect()}
    assert got == {r.doc_id: {family for wording, family in lines.items() if wording in r.text} for r in docs.collect()}
    assert find_licence_notices(docs.limit(0)).collect() == []


def test_notices_inside_long_lines_and_wrapped_ones(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    words = [w for r in stored if not any(x in r.text.lower() for x in ("licen", "rights reserved")) for w in r.text.split()]
    before, after = " ".join(words[:250]), " ".join(words[250:500])
    texts = {
        1: f"{before} Released under the MIT License. {after}",
        2: f"{before}\nThis is free under the terms of the GNU Lesser General\nPublic License as published.\n{after}",
        3: f"{before} All rights reserved. {after} Licensed under the Apache License, Version 2.0. {before}",
        4: f"{before} Released under the\n\nMIT License {after}",
    }
    docs = spark.createDataFrame([*texts.items(), *((100 + r.doc_id, r.text) for r in stored)], "doc_id long, text string")
    got = {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in find_licence_notices(docs).where("doc_id < 100").collect()}
    assert got == {1: [(0, "mit")], 2: [(1, "lgpl")], 3: [(0, "proprietary"), (0, "apache")], 4: []}


def test_wordings_that_training_does_not_have(spark, sf001):
    """Each notice stands in a paragraph of its own between ordinary ones."""
    wordings = {
        "This software is distributed under the MIT license": "mit", "MIT License": "mit", "You may use this code under the terms of the MIT License.": "mit",
        "Text is available under CC BY-SA 3.0": "cc-by-sa", "licensed under CC BY-SA 3.0": "cc-by-sa", "Shared with you under a Creative Commons Attribution 2.5 licence": "cc-by",
        "Photos: CC BY-NC 2.0": "cc-by-nc", "GNU GENERAL PUBLIC LICENSE": "gpl", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991": "gpl",
        "This program is free software under the GNU General Public License as published": "gpl", "SPDX-License-Identifier: Apache-2.0": "apache", "// SPDX-License-Identifier: MIT": "mit",
        "The library is covered by the Apache License, version 2.0": "apache", "This package uses the Mozilla Public License 2.0": "mpl", "Distributed under the BSD license, see LICENSE": "bsd",
        "The docs are in the public domain": "cc0", "Covered by the GNU Lesser General Public License v2.1 or later": "lgpl", "offered under the GNU Affero General Public License": "agpl",
        "You can copy it under the GPL version 2 or later": "gpl", "(c) 2019 Example Ltd. All rights reserved worldwide": "proprietary",
    }
    stored = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect() if "icen" not in r.text and "reserved" not in r.text]
    rows = [(k, f"{stored[k]}\n\n{wording}\n\n{stored[k + 1]}") for k, wording in enumerate(wordings)]
    docs = spark.createDataFrame(rows + [(100 + k, text) for k, text in enumerate(stored)], "doc_id long, text string")
    got = {r.doc_id: [n.family for n in r.notices] for r in find_licence_notices(docs).collect()}
    missed = [(wording, got[k]) for k, (wording, family) in enumerate(wordings.items()) if got[k] != [family]]
    assert len(missed) <= 0.1 * len(wordings), missed
    assert not any(got[100 + k] for k in range(len(stored)))
