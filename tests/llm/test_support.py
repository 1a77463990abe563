"""Test salted joins, key ranges, connected components and the temporary workspace."""

import os
import random
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sortdesk.llm.support import batches, joins
from sortdesk.llm.support.components import connected_components
from sortdesk.llm.support.ranges import KeyRanges
from sortdesk.llm.support.workspace import workspace
from tests.llm import plain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 2000, 7).selectExpr("id AS key", "id * 2 AS value")
    hot_keys = joins.HotKeys.count(df, "key")
    assert len(hot_keys.salts) == 2
    assert Counter(hot_keys.join(df, lookup_df, "id", how).collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = joins.HotKeys.count(df, "key").join(
        df, spark.range(30_000).toDF("key"), "id"
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 5500
    )


def test_broadcasts_only_within_row_count_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 10)
    small_df = spark.range(10)
    large_df = spark.range(11)
    assert (
        joins.broadcast_if_small(small_df) is not small_df
        and joins.broadcast_if_small(large_df) is large_df
    )


def test_key_ranges_are_balanced_ordered_and_independent_of_partitioning(spark):
    keys_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 'hot', md5(string(id))) AS name", "id"
    )
    ranges = KeyRanges.sample(keys_df, 6000, 7)
    assert ranges == KeyRanges.sample(keys_df.repartition(5), 6000, 7)
    boundaries = [(boundary["name"], boundary["id"]) for boundary in ranges.cuts]
    assignments = keys_df.withColumn("range", ranges.number()).collect()
    assert all(
        range_id == bisect_right(boundaries, (name, key))
        for name, key, range_id in assignments
    )
    assert max(Counter(row.range for row in assignments).values()) < 1200


def test_connected_components_of_chains_stars_and_random_edges(
    spark, table, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(path, path[1:]),
        (5000, 5000),
        (-3, 0),
        (0, -3),
    ]
    edges += [(2999, leaf) for leaf in range(2000, 2600)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(170)
    ]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    with workspace(spark, "test") as materialize:
        actual = connected_components(
            table(edges, "a bigint, b bigint").repartition(6), materialize
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_workspace_removes_only_its_own_directory(spark):
    with workspace(spark, "outer") as materialize_outer:
        outer_df = materialize_outer(spark.range(3))
        with workspace(spark, "inner") as materialize_inner:
            inner_file = (
                materialize_inner(spark.range(3))
                .inputFiles()[0]
                .removeprefix("file://")
            )
            assert os.path.exists(inner_file)
        assert not os.path.exists(inner_file) and outer_df.count() == 3


def test_slice_batches_respects_byte_limit_and_preserves_rows():
    texts = ["x" * size for size in (10, 3 * batches.SLICE_BYTES, *[100_000] * 30, 0)]
    slices = list(
        batches.slice_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": []})]
        )
    )
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(
        len(batch) == 1 or batch.nbytes <= batches.SLICE_BYTES for batch in slices
    )
