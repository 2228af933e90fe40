"""Test jump consistent hashing against the published algorithm and check sharding invariants."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardcast.llm import queries
from hazardcast.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from tests.llm.support import collect_sorted_by_id, read_sample_texts


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    result = dict(keys_df.select("key", jump_hash(F.col("key"), shards)).collect())
    assert result == {key: reference_jump_hash(key, shards) for key in keys}


def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    transitions = spark.range(45_000).groupBy(
        *(shard_for_key(F.col("id"), n).alias(f"of{n}") for n in (8, 9))
    )
    transitions = transitions.count().collect()
    assert len(transitions) == 16
    for old_shard, new_shard, count in transitions:
        assert new_shard in (old_shard, 8) and count == pytest.approx(
            625 if new_shard == 8 else 5000, rel=0.15
        )


def test_slots_are_contiguous_with_hot_key_and_conflicting_columns(spark, tmp_path):
    docs = spark.range(900).selectExpr(
        "nullif(if(id % 3 = 0, 7, id), 5) AS doc_id",
        "'mine' AS Shard",
        "id AS `a.b`",
        "1 AS key",
    )
    sharded_df = assign_shards(docs, 4)
    assert sharded_df.columns == ["doc_id", "a.b", "key", "shard", "slot"]
    assert_contiguous_slots(sharded_df.collect())
    assert set(sharded_df.collect()) == set(
        assign_shards(docs.repartition(5), 4).collect()
    )
    write_shards(docs, str(tmp_path / "shards"), 4)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 900


def test_jump_shards_query(spark, sample_data):
    rows = collect_sorted_by_id(queries.jump_shards(spark, sample_data))
    encoded_texts = [text.encode() for text in read_sample_texts(sample_data)]
    assert [row[1:4] for row in rows] == [
        (len(data) + 1, zlib.crc32(data), "key") for data in encoded_texts
    ]
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
