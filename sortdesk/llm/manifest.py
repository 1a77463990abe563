"""A Merkle manifest of a dataset: one root digest that commits to every document, with an inclusion proof for each.

Each source has a tree over its documents, ordered by id, whose root is the source's *subroot*. A top-level tree
over the subroots, ordered by source, produces the manifest root. Texts are read once for hashing and are never
shuffled.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.llm.merkle_forest import PROOF_TYPE, MerkleForest
from sortdesk.llm.support.joins import HotKeys
from sortdesk.llm.support.workspace import Store, workspace
from sortdesk.operators.ranking import with_position
from sortdesk.schema import InputError, require_columns
from sortdesk.session import checkpoint
from sortdesk.sources.storage import has_glob_match, literally

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A task must hold a block and the proofs of all its leaves in memory.
MAX_BLOCK_LEAVES = 8192


def leaf_digest(*fields: Column | str) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    framed = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*framed), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof. Does not require access to the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, siblings: F.sha2(
            F.concat(siblings.left, node, siblings.right), 256
        ),
    )


class MerkleManifest:
    """A manifest stored in ``folder``. ``root`` is its hex digest, or None if it contains no documents."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not has_glob_match(spark, folder, "header/*.parquet"):
            raise InputError(f"{folder} holds no finished manifest")
        self._spark, self._folder = spark, folder
        header = self._table("header").first()
        self.root = header.root
        self.fields = header.fields
        self._trees = MerkleForest(
            spark,
            f"{folder}/source-trees",
            header.arity,
            header.block_height,
            header.largest,
        )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        *,
        fields: Sequence[str] = LEAF_FIELDS,
        keep: Sequence[str] = (),
        arity: int = 3,
        block_height: int = 6,
    ) -> Self:
        """Write a manifest of every row's ``fields`` to a new folder, storing the ``keep`` columns with each entry.

        Every row becomes a leaf, including duplicates, and texts are hashed in full regardless of length. Null and
        empty values hash differently in every field. A null ``source`` is treated as a separate source and sorts
        first, as does a null ``doc_id`` within a source; ties on id are broken by leaf digest. Other columns are
        ignored, whatever their names. Empty input produces a manifest with no entries. ``block_height`` affects
        only the storage layout of the trees.

        The header is written last, so a partially written manifest cannot be opened.
        """
        if arity < 2 or block_height < 1 or arity**block_height > MAX_BLOCK_LEAVES:
            raise InputError(
                f"a node needs two children or more, and a block from 2 to {MAX_BLOCK_LEAVES:,} leaves"
            )
        if conflicts := {name.lower() for name in keep} & {
            "doc_id",
            "source",
            "position",
            "leaf",
        }:
            raise InputError(
                f"a manifest's entries have their own {', '.join(sorted(conflicts))}"
            )
        require_columns(
            documents, {"doc_id", "source", *map(str.lower, [*fields, *keep])}
        )
        spark = documents.sparkSession
        with workspace(spark, "manifest") as store:
            entry = F.struct(
                "doc_id", F.col("source").cast("string").alias("source"), *keep
            ).alias("entry")
            row_id = F.monotonically_increasing_id().alias("serial")
            leaves = store(
                documents.select(
                    _tree_key(), leaf_digest(*fields).alias("leaf"), entry, row_id
                )
            )
            indexed, source_count, max_size = _index_leaves_by_source(leaves, store)
            indexed.select("entry.*", "position", "leaf").write.parquet(
                f"{folder}/entries"
            )
            trees = MerkleForest(
                spark, f"{folder}/source-trees", arity, block_height, max_size
            )
            trees.write(
                indexed.select(
                    "tree", "size", "position", F.unhex("leaf").alias("digest")
                )
            )

        top_tree = MerkleForest(
            spark, f"{folder}/top-tree", arity, block_height, source_count
        )
        _build_top_tree(trees.roots(), top_tree).write.parquet(f"{folder}/subroots")
        settings = {
            "fields": list(fields),
            "arity": arity,
            "block_height": block_height,
            "largest": max_size,
        }
        header = top_tree.roots().agg(F.max(_to_hex("root")).alias("root"))
        header.withColumns(
            {name: F.lit(value) for name, value in settings.items()}
        ).write.parquet(f"{folder}/header")
        return cls(spark, folder)

    def entries(self) -> DataFrame:
        """Return each document's ``doc_id``, ``source``, ``keep`` columns, ``position`` in its source and ``leaf``."""
        return self._table("entries")

    def proofs(self, condition: Column | str = "true") -> DataFrame:
        """Return the :meth:`entries` matching ``condition``, with ``subroot``, ``root`` and ``proof`` columns.

        Use :func:`root_from_proof` to check a proof.
        """
        return self._with_proofs(self.entries().where(condition))

    def verify(self, documents: DataFrame, root: str | None = None) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf`` and ``verified``, which is true if a proof links the leaf to the root.

        Pass the published ``root`` if the folder itself may have been tampered with. Modified or unknown
        documents fail verification. Duplicate rows all get the same result.
        """
        leaves = checkpoint(
            documents.select("doc_id", leaf_digest(*self.fields).alias("leaf"))
        )
        leaf_counts = checkpoint(leaves.groupBy("leaf").count())
        distinct_entries = (
            self.entries()
            .groupBy("leaf", "source")
            .agg(F.min("position").alias("position"))
        )
        proofs = self._with_proofs(
            checkpoint(distinct_entries).join(leaf_counts, "leaf", "left_semi")
        )
        roots = proofs.select(
            "leaf", root_from_proof("leaf", "proof").alias("folded_root")
        )
        joined = HotKeys.from_counts(leaf_counts, "leaf", "count").join(
            leaves, roots, F.spark_partition_id(), "left"
        )
        verified = F.coalesce(
            F.col("folded_root") == F.lit(root or self.root), F.lit(False)
        )
        return joined.select("doc_id", "leaf", verified.alias("verified"))

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        leaves = entries.drop("subroot", "root", "proof").select(
            _tree_key(), "position", F.struct("*").alias("payload")
        )
        proofs = self._trees.with_proofs(leaves, self._table("subroots"))
        return proofs.select(
            "payload.*",
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "proof",
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(literally(f"{self._folder}/{name}"))


def _tree_key() -> Column:
    """Encode ``source`` as a non-null key that sorts bytewise, with the null source first."""
    return (
        F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))
        .cast("binary")
        .alias("tree")
    )


def _to_hex(digest: str) -> Column:
    return F.lower(F.hex(digest))


def _index_leaves_by_source(
    leaves: DataFrame, store: Store
) -> tuple[DataFrame, int, int]:
    """Add each leaf's ``position`` and its tree's ``size``; also return the tree count and the maximum tree size.

    One range-partitioned sort numbers all leaves globally, then each tree's starting offset is subtracted. The
    materialized ``serial`` lets the sort spread many identical rows across partitions; their order affects no digest.
    """
    ranked = with_position(leaves, "tree", "entry.doc_id", "leaf", "serial").drop(
        "serial"
    )
    tree_stats = store(
        ranked.groupBy("tree").agg(
            F.min("position").alias("first"), F.count("*").alias("size")
        )
    )
    joined = HotKeys.from_counts(tree_stats, "tree", "size").join(
        ranked, tree_stats, "position"
    )
    indexed = store(joined.withColumn("position", F.col("position") - F.col("first")))
    return indexed, *tree_stats.agg(F.count("*"), F.zeroifnull(F.max("size"))).first()


def _build_top_tree(subroots: DataFrame, top_tree: MerkleForest) -> DataFrame:
    """Write ``top_tree`` over the per-source roots and return each source's ``subroot`` with its ``proof``."""
    leaves = with_position(subroots, "tree").select(
        F.lit(b"").alias("tree"),
        F.lit(top_tree.largest).alias("size"),
        "position",
        F.col("root").alias("digest"),
        F.struct("tree", _to_hex("root").alias("subroot")).alias("payload"),
    )
    top_root = (
        top_tree.write(leaves).roots().select("tree", _to_hex("root").alias("subroot"))
    )
    proofs = top_tree.with_proofs(
        leaves, top_root.withColumn("proof", F.array().cast(PROOF_TYPE))
    )
    return proofs.select("payload.*", "proof")
