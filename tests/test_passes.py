"""Tests for caching training rows with their vectors serialized as bytes."""

import numpy as np
import pyarrow as pa
import pytest

from sortdesk.models import passes
from sortdesk.models.arrays import bytes_as_lists, lists_as_bytes, to_matrix
from sortdesk.session import cached


@pytest.mark.parametrize("dtype", [np.int32, np.float32, np.float64])
@pytest.mark.parametrize(
    "part", [slice(None), slice(1, 5), slice(2, 4), slice(4, 5), slice(0, 0)]
)
def test_lists_round_trip_through_bytes(dtype, part):
    lists = pa.array(
        [[1, 2], [-3], [], None, [4, 5, 6], [7]], pa.list_(pa.from_numpy_dtype(dtype))
    )
    assert bytes_as_lists(lists_as_bytes(lists[part]), dtype) == lists[part]
    assert bytes_as_lists(lists_as_bytes(lists)[part], dtype) == lists[part]


def test_vectors_are_cached_as_bytes_and_aggregated_as_lists(spark, monkeypatch):
    cached_dtypes = []
    monkeypatch.setattr(
        passes,
        "cached",
        lambda df, spill: cached_dtypes.extend(df.dtypes) or cached(df, spill=spill),
    )
    df = spark.range(3, numPartitions=4).selectExpr(
        "id", "array(float(id), float(0.5)) AS input"
    )

    def weighted_sum(batches):
        return sum(
            (batch["id"].to_numpy() @ to_matrix(batch["input"]) for batch in batches),
            np.zeros(2),
        )

    with passes.passes_over(df) as run_pass:
        assert run_pass(weighted_sum).tolist() == [5, 1.5]
    assert cached_dtypes == [("id", "bigint"), ("input", "binary")]
