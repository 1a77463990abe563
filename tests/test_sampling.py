"""Tests for exact-size splits, folds and contiguous row numbering."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortdesk.operators import sampling
from sortdesk.operators.ranking import with_position
from sortdesk.queries.sampling import train_test_split, validation_split
from tests.support.compare import assert_same_rows


def ids(spark, count):
    return spark.range(count).select((F.col("id") * 7 - 100).alias("row_id"))


@pytest.mark.parametrize(
    ("count", "share", "train"),
    [(0, 0.8, 0), (1, 0.8, 0), (5, 0.8, 4), (100, 0.29, 29), (9_999, 0.8, 7_999)],
)
def test_train_size_is_exact(spark, count, share, train):
    assert (
        sampling.with_subset(ids(spark, count), share).where("subset = 'Train'").count()
        == train
    )


@pytest.mark.parametrize(("count", "held_out"), [(1, 1), (30, 3), (31, 4)])
def test_validation_size_is_exact(spark, count, held_out):
    df = ids(spark, count)
    assert df.where(sampling.holdout_condition(df)).count() == held_out


def test_histogram_refinement_does_not_change_the_sample(spark):
    df = ids(spark, 50_000)
    coarse, fine = (
        sampling.exact_sample_condition(df, lambda n: n // 3, 5, max_sort_rows)
        for max_sort_rows in (10**6, 0)
    )
    assert df.where(fine).count() == 16_666
    assert df.where(coarse != fine).count() == 0


def test_split_depends_on_seed_not_partitioning(spark):
    df = ids(spark, 500)
    split_df = sampling.with_subset(df)
    assert_same_rows(
        sampling.with_subset(df.orderBy(F.desc("row_id")).repartition(3)), split_df
    )
    assert sampling.with_subset(df, seed=2).exceptAll(split_df).count() > 50


@pytest.mark.parametrize("share", [-0.1, 0, 1, 1.5, math.nan])
def test_train_fraction_must_be_between_0_and_1(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.with_subset(ids(spark, 10), share)


def test_positions_are_contiguous_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3_000).withColumn(
        "mostly_equal", (F.col("id") % 10 == 0).cast("int")
    )
    ranked_df = with_position(df, "mostly_equal", F.desc("id"))
    expected_order = sorted(range(3_000), key=lambda i: (i % 10 == 0, -i))
    assert_same_rows(ranked_df.select("position", "id"), enumerate(expected_order))
    assert (
        ranked_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 750
    )
