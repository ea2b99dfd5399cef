"""Places in shards are a permutation that depends on rows, seed and shard count alone."""

import pytest

from ledgerlens.llm.sharding import shuffled_shards


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 7, 40, 41, 1000])
def test_shards_are_even_and_slots_gapless(spark, rows):
    df = spark.range(rows).selectExpr("id", "'x' AS shard_name")
    got = shuffled_shards(df, ["id"], 7, seed=3).collect()
    assert sorted(r.id for r in got) == list(range(rows))
    places = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert all(p == list(range(len(p))) for p in places)
    assert max(map(len, places)) - min(map(len, places)) <= 1


def test_places_ignore_partitioning_and_follow_the_seed(spark):
    df = spark.range(500)
    place = lambda d, seed: {r.id: (r.shard, r.slot) for r in shuffled_shards(d, ["id"], 8, seed).collect()}
    assert place(df.repartition(1), 1) == place(df.repartition(7), 1) != place(df, 2)
    moved = place(df, 1)
    assert sum(abs(moved[i][0] - moved[i + 1][0]) > 1 for i in range(499)) > 250


def test_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (1,)], "id long")
    assert sorted((r.shard, r.slot) for r in shuffled_shards(df, ["id"], 2).collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
