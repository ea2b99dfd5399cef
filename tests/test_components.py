"""Connected components of chains, hubs and odd edge lists."""

import random

from ledgerlens.operators.components import connected_components


def test_a_long_chain_in_random_order_is_one_component(spark):
    ids = list(range(600))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(i, 0) for i in range(600)]


def test_repeats_loops_and_nulls(spark):
    rows = [(5, 3), (3, 5), (5, 3), (7, 7), (None, 1), (2, None), (9, 5), (20, 21)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == [(3, 3), (5, 3), (9, 3), (20, 20), (21, 20)]


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
