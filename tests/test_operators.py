"""Operator properties: skew-safe ranking, partition independence, repeatable writes."""

import random
import tempfile

from fleetpulse.operators.latest import latest_by, rank_within_key
from fleetpulse.sinks import versioned
from support import assert_same_rows, spark_rows


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(10 * n), n):
        # A third of all rows belong to one hot key, as a bus that reports far more often.
        key = "hot" if rng.random() < 1 / 3 else f"bus{rng.randrange(40)}"
        rows.append((seq, key, f"v{seq}"))
    return rows


def test_rank_within_key_across_blocks(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "seq bigint, bus_key string, value string")
    got = rank_within_key(df, "bus_key", "seq", block_width=97).select("bus_key", "seq", "position", "prev_seq")
    by_key = {}
    for seq, key, _ in sorted(rows):
        by_key.setdefault(key, []).append(seq)
    expected = [(k, s, i + 1, seqs[i - 1] if i else None) for k, seqs in by_key.items() for i, s in enumerate(seqs)]
    assert_same_rows(spark_rows(got), expected)


def test_latest_by_does_not_depend_on_partitioning(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "seq bigint, bus_key string, value string")
    one = latest_by(df.coalesce(1), "bus_key", ["seq"], ["value"])
    many = latest_by(df.repartition(13), "bus_key", ["seq"], ["value"])
    assert_same_rows(spark_rows(one), spark_rows(many))
    best = {}
    for seq, key, value in rows:
        if key not in best or seq > best[key][0]:
            best[key] = (seq, value)
    assert_same_rows(spark_rows(one.select("bus_key", "seq", "value")), [(k, s, v) for k, (s, v) in best.items()])


def test_versioned_table_skips_repeated_version(spark):
    root = tempfile.mkdtemp(prefix="fleetpulse-versions-")
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    second = spark.createDataFrame([("b", 2)], "k string, v int")
    assert versioned.write_version(first, root, 3)
    assert not versioned.write_version(second, root, 3)
    assert versioned.read_version(spark, root).collect()[0].k == "a"


def test_superseded_versions_are_removed(spark):
    root = tempfile.mkdtemp(prefix="fleetpulse-kept-")
    for version in range(5):
        versioned.write_version(spark.range(version), root, version, keep=2)
    assert versioned.committed_versions(spark, root) == [3, 4]
    assert versioned.latest_version(spark, root, before=4) == 3
