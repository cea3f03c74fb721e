"""Merged logs hold the same rows, while writers append and merges stop midway."""

import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import changelog as cl
from fleetpulse.schemas import CHANGELOG_SCHEMA
from fleetpulse.sinks import versioned
from fleetpulse.sources import tables
from support import assert_same_rows, spark_rows


def same_tables(spark, base, log, kept):
    state = tables.bus_state(spark, base)
    assert_same_rows(spark_rows(cl.rebuild_latest(kept)), spark_rows(cl.rebuild_latest(log)))
    assert_same_rows(spark_rows(cl.sync_serving_table(state, kept)[0]), spark_rows(cl.sync_serving_table(state, log)[0]))


@pytest.mark.parametrize("stored", ["sf001", "odd"])
def test_merged_log(spark, request, tmp_path, stored):
    base, root = request.getfixturevalue(stored), str(tmp_path / "log")
    log = tables.bus_changelog(spark, base).select("topic_offset", "bus_key", "value", "ingest_time")
    part = F.pmod("topic_offset", F.lit(4)) + 1
    batches = log.withColumn("part", part).persist()
    for number in range(3):
        versioned.append_batch(batches.filter(F.col("part") == number + 1).drop("part"), root, number)
    versioned.merge_appended(spark, root, CHANGELOG_SCHEMA, cl.needed_records, "topic_offset")
    early = batches.filter("part <= 3").drop("part")
    kept = versioned.read_appended(spark, root, CHANGELOG_SCHEMA)
    same_tables(spark, base, early, kept)
    assert kept.count() < early.distinct().count()
    assert_same_rows(spark_rows(cl.needed_records(kept)), spark_rows(kept))

    # The writer goes on; a merge that stops before its marker changes nothing.
    versioned.append_batch(batches.filter("part = 4").drop("part"), root, 3)
    whole = spark_rows(versioned.read_appended(spark, root, CHANGELOG_SCHEMA))
    same_tables(spark, base, log, versioned.read_appended(spark, root, CHANGELOG_SCHEMA))
    kept.limit(1).write.parquet(versioned.version_path(f"{root}/_merged", 3))
    os.remove(f"{versioned.version_path(f'{root}/_merged', 3)}/_SUCCESS")
    assert_same_rows(spark_rows(versioned.read_appended(spark, root, CHANGELOG_SCHEMA)), whole)
    versioned.merge_appended(spark, root, CHANGELOG_SCHEMA, cl.needed_records, "topic_offset")
    assert_same_rows(spark_rows(versioned.read_appended(spark, root, CHANGELOG_SCHEMA)), spark_rows(cl.needed_records(log)))
    batches.unpersist()


@pytest.mark.parametrize("by, streamed", [(None, False), ("part", True)])
def test_a_log_merges_while_it_grows(spark, tmp_path, monkeypatch, by, streamed):
    monkeypatch.setattr(versioned, "FAN", 3)
    root = str(tmp_path / "log")

    def append(batch):
        # Made-up rows.
        rows = [(batch * 10 + k, f"v{k}", k) for k in range(2)] + [(None, None, 0)]
        return versioned.append_merged(spark.createDataFrame(rows, "seq long, value string, part int").coalesce(1), root, batch, by, streamed)

    def seqs():
        return sorted(r.seq for r in versioned.read_appended(spark, root, "seq long, value string, part int").collect() if r.value)

    batches = [b for b in range(20) if b not in (4, 9, 10, 11)]
    for done, batch in enumerate(batches, 1):
        assert append(batch)
        assert len(versioned.appended_folders(spark, root)) <= 3 * 3
        if batch in (3, 12, 18):
            assert seqs() == [b * 10 + k for b in batches[:done] for k in range(2)]
        if batch == 17:
            # A merge that stops before its marker is made again with the repeated batch.
            begun = f"{root}/_tier-1/version={5:012d}"
            os.makedirs(begun)
            assert seqs() == [b * 10 + k for b in batches[:done] for k in range(2)]
    assert not append(19)
    assert versioned.read_appended(spark, root, "seq long, value string, part int").filter("value is null").count() == len(batches)
    on_disk = [name for name in os.listdir(root) if name.startswith("version=")]
    assert len(on_disk) == len(batches) if streamed else len(on_disk) <= 6
