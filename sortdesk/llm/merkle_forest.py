"""A collection of Merkle trees of arbitrary size, stored as tiers of blocks.

A tier 0 block covers an aligned range of one tree's leaves. The block roots are the inputs of the next tier, and
so on until each tree is reduced to a single block. All work is partitioned by tree and block, so even a tree
holding a third of all leaves is distributed across the cluster without skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.llm.merkle_blocks import DIGEST_DTYPE, MerkleBlock, tree_height
from sortdesk.llm.support.batches import append_columns, map_tuples
from sortdesk.sources.storage import literally

# One element per level, bottom up: the concatenated hex digests of a node's left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"

_ARROW_PROOF = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_BLOCK_COLUMNS = "tree binary, block bigint, n_blocks bigint, root binary, height int, width int, nodes binary"


@dataclass(frozen=True)
class MerkleForest:
    """The Merkle trees stored in ``folder``. ``largest`` is the leaf count of the largest tree."""

    spark: SparkSession
    folder: str
    arity: int
    block_height: int
    largest: int

    def write(self, leaves: DataFrame) -> Self:
        """Build and write the trees from rows of ``tree``, tree ``size``, zero-based ``position`` and ``digest``."""
        inputs = leaves
        build = partial(_build_blocks, self.arity, self.block_height)
        for tier in range(self._tiers):
            partitioned = inputs.withColumn(
                "block", self._block_of("position")
            ).repartition("tree", "block")
            ordered = partitioned.sortWithinPartitions("tree", "position").select(
                "tree", "block", "size", "digest"
            )
            map_tuples(ordered, build, _BLOCK_COLUMNS).write.parquet(
                f"{self.folder}/tier-{tier}"
            )
            non_root_blocks = self._blocks(tier).where("n_blocks > 1")
            inputs = non_root_blocks.selectExpr(
                "tree", "n_blocks AS size", "block AS position", "root AS digest"
            )
        return self

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its ``root`` digest."""
        blocks = reduce(DataFrame.union, map(self._blocks, range(self._tiers)))
        return blocks.where("n_blocks = 1").select("tree", "root")

    def with_proofs(
        self, leaves: DataFrame, subroot_proofs: DataFrame, tier: int = 0
    ) -> DataFrame:
        """Add ``proof`` and ``subroot`` to distinct rows of ``tree``, ``position`` and a ``payload`` of any type.

        ``subroot_proofs`` holds each ``tree``'s ``subroot`` and the remaining ``proof`` above it. A block's root is a
        leaf of the next tier, so its proof is computed recursively, once for the whole block.
        """
        join_keys = ["tree", "block"]
        blocks = self._blocks(tier)
        upper_proofs = (
            blocks.where("n_blocks = 1").select(join_keys).join(subroot_proofs, "tree")
        )
        if tier + 1 < self._tiers:
            next_leaves = blocks.where("n_blocks > 1").selectExpr(
                "tree", "block AS position", "block AS payload"
            )
            next_proofs = self.with_proofs(
                next_leaves, subroot_proofs, tier + 1
            ).withColumnRenamed("payload", "block")
            upper_proofs = upper_proofs.unionByName(next_proofs)
        requests = F.collect_list(
            F.struct(F.pmod("position", self._block_width).alias("slot"), "payload")
        )
        by_block = leaves.groupBy(
            "tree", self._block_of("position").alias("block")
        ).agg(requests.alias("wanted"))
        with_paths = append_columns(
            by_block.join(blocks.hint("merge"), join_keys).join(
                upper_proofs.hint("merge"), join_keys
            ),
            F.struct("height", "width", "nodes", F.col("wanted.slot").alias("slots")),
            partial(_compute_block_proofs, self.arity),
            f"paths array<{PROOF_TYPE}>",
        )
        exploded = with_paths.select(
            "tree", "subroot", "proof", F.inline(F.arrays_zip("wanted", "paths"))
        )
        return exploded.select(
            "tree",
            "wanted.payload",
            "subroot",
            F.concat("paths", "proof").alias("proof"),
        )

    @property
    def _block_width(self) -> int:
        return self.arity**self.block_height

    @property
    def _tiers(self) -> int:
        return max(tree_height(self._block_width, self.largest), 1)

    def _block_of(self, position_col: str) -> Column:
        return F.expr(f"{position_col} DIV {self._block_width}")

    def _blocks(self, tier: int) -> DataFrame:
        return self.spark.read.schema(_BLOCK_COLUMNS).parquet(
            literally(f"{self.folder}/tier-{tier}")
        )


def _build_blocks(
    arity: int, block_height: int, inputs: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield one row per block. A tree's top block stops at its root; all others have full height, even if partial."""
    for (tree, block_index, size), rows in groupby(inputs, lambda row: row[:3]):
        block = MerkleBlock.build(
            arity, min(tree_height(arity, size), block_height), [row[3] for row in rows]
        )
        n_blocks = -(-size // arity**block_height)
        yield tree, block_index, n_blocks, block.root, block.height, block.width, block.nodes.tobytes()


def _compute_block_proofs(arity: int, requests: pa.Array) -> list[pa.Array]:
    def compute_paths(height: int, width: int, nodes: bytes, slots: list[int]) -> list:
        return MerkleBlock(
            arity, height, width, np.frombuffer(nodes, DIGEST_DTYPE)
        ).paths(np.array(slots))

    return [
        pa.array(
            (compute_paths(**request) for request in requests.to_pylist()),
            pa.list_(_ARROW_PROOF),
        )
    ]
