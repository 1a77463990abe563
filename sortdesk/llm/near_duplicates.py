"""Near-duplicate detection using LSH over SetSketch registers, with exact verification on the texts.

1. Every text is sketched. Documents with identical shingle sets collapse into one *node*, so copies add no cost.
2. Nodes that agree in a band of registers share a bucket. Each is paired only with its bucket's *leader*,
   which resolves a group of near-duplicates of any size with about one comparison per member.
3. Buckets that still span several components, usually because of shared boilerplate, are not expanded into all
   pairs. An exact prefix filter on their members' rarest shingles generates the remaining candidates.
4. Texts from one template have no rare shingles. When even the rarest is shared by many nodes of compatible size,
   those nodes are banded again on fresh registers, with the band width and count scaled to the number of nodes.
   Buckets that remain oversized are split recursively.

Candidate pairs from every step are filtered by an exact bound from their parity bits, then by the joint likelihood
of their sketches, and only then verified on their full shingle sets.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sortdesk.llm.long_bands import MAX_SPLITS, LongBands, max_hamming_distance
from sortdesk.llm.setsketch import REGISTER_DTYPE, SetSketch
from sortdesk.llm.shingles import Shingles, least_difference, parity_bitmap
from sortdesk.llm.support.batches import map_tuples, slice_batches
from sortdesk.llm.support.components import connected_components, with_component
from sortdesk.llm.support.joins import HotKeys, broadcast_if_small
from sortdesk.llm.support.text import null_to_empty
from sortdesk.llm.support.workspace import Store, workspace
from sortdesk.schema import InputError
from sortdesk.session import checkpoint

# Prune a pair without reading its texts if its estimated similarity is below the threshold and e^16 times more
# likely than the threshold. This wrongly drops about one in a hundred million pairs exactly at the threshold.
PRUNING_LOG_ODDS = 16
# A shingle's bucket is oversized if more than this many of its nodes lie outside its largest component.
LARGE_BUCKET_SIZE = 32
VALUES_PER_BATCH = 1 << 17

_SUMMARY_COLUMNS = ("size", "sketch", "parity")


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    There are no false positives. With the default 32 bands of 5 registers, the probability that a pair shares no
    bucket is 3e-6 at similarity 0.8 and below 1e-12 at 0.9. Re-banding oversized buckets adds at most the same
    false negative rate again.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_registers) < 1
            or self.percent > 100
        ):
            raise InputError(
                "all settings must be positive, and the similarity at most 100 percent"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

        Only ``doc_id`` and the full ``text`` are read. Null or blank texts are never linked. Neither are rows with
        a null id, which get a null ``component_id`` and are kept. Rows with the same id share their result; if
        their texts differ, only one is searched for near-duplicates. Empty input produces empty output.
        """
        texts = documents.select(
            F.col("doc_id").cast("bigint"),
            null_to_empty("text").cast("binary").alias("text"),
        )
        with workspace(documents.sparkSession, "near-duplicates") as store:
            sketch_schema = (
                "doc_id bigint, size bigint, set binary, sketch binary, parity binary"
            )
            sketched = store(map_tuples(texts, self._sketch, sketch_schema))
            node_aggs = F.min("doc_id").alias("node"), *(
                F.min(name).alias(name) for name in _SUMMARY_COLUMNS
            )
            nodes = store(
                sketched.where("set IS NOT NULL")
                .groupBy("set")
                .agg(*node_aggs, F.count("*").alias("n"))
            )
            components = self._components(
                nodes, texts.withColumnRenamed("doc_id", "node"), store
            )
            labels = with_component(nodes.select("set", "node"), components)
            members = sketched.select(
                "doc_id",
                "size",
                F.coalesce("set", _salted_placeholder_key()).alias("set"),
            )
            labelled = HotKeys.from_counts(nodes, "set", "n").join(
                members, labels, "doc_id", "left"
            )
            component = F.coalesce("component", "doc_id")
            columns = F.col("size").alias("n_shingles"), component.alias("component_id")
            return checkpoint(
                labelled.select(
                    "doc_id",
                    *columns,
                    component.eqNullSafe(F.col("doc_id")).alias("kept"),
                )
            )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Return the rows that :meth:`groups` marks as kept, preserving all input columns regardless of their names."""
        duplicate_ids = broadcast_if_small(
            self.groups(documents).where(~F.col("kept")).select("doc_id")
        )
        keyed = documents.select("doc_id", F.struct("*").alias("row"))
        return keyed.join(duplicate_ids, "doc_id", "left_anti").select("row.*")

    @property
    def _shingles(self) -> Shingles:
        return Shingles(self.shingle_words)

    @property
    def _sketcher(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    def _components(
        self, nodes: DataFrame, all_texts: DataFrame, store: Store
    ) -> DataFrame:
        members = store(self._bucket_members(nodes, store))
        candidates = all_texts.join(
            broadcast_if_small(store(members.select("node").distinct())),
            "node",
            "left_semi",
        )
        texts = store(candidates.groupBy("node").agg(F.max("text").alias("text")))
        non_leaders = members.where("node != leader")
        edges = self._confirm(
            non_leaders.select("node", F.col("leader").alias("partner")),
            nodes,
            texts,
            store,
        )
        components = connected_components(edges, store)
        unresolved = texts.join(
            _find_unresolved_nodes(with_component(non_leaders, components), store),
            "node",
        )
        extra_edges = self._confirm(
            self._remaining_pairs(unresolved, store), nodes, texts, store
        )
        return (
            components
            if extra_edges.isEmpty()
            else connected_components(components.union(extra_edges), store)
        )

    def _sketch(self, rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        shingles = self._shingles
        sketcher = self._sketcher
        for doc_id, text in rows:
            hashes = shingles.hashed(text)
            if doc_id is None or not len(hashes):
                yield doc_id, len(hashes), None, None, None
            else:
                digest = xxh3_128_digest(hashes.tobytes())
                yield doc_id, len(hashes), digest, sketcher.of(
                    hashes
                ).tobytes(), parity_bitmap(hashes)

    def _bucket_members(self, nodes: DataFrame, store: Store) -> DataFrame:
        """Return ``bucket``, ``node`` and ``leader`` for buckets with at least two nodes.

        The leader is the member whose shared buckets have the largest total size. Among near-duplicates, that is
        the one closest to the original.
        """
        width = self.band_registers * REGISTER_DTYPE.itemsize
        bands = (
            F.xxhash64(F.lit(band), F.substring("sketch", band * width + 1, width))
            for band in range(self.bands)
        )
        banded = nodes.select(
            "node", "size", F.explode(F.array(*bands)).alias("bucket")
        )
        shared_buckets = store(banded.groupBy("bucket").count().where("count > 1"))
        hot_keys = HotKeys.from_counts(shared_buckets, "bucket", "count")
        total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
        members = store(
            hot_keys.join(banded, shared_buckets, "node").withColumn(
                "company", total_bucket_size
            )
        )
        leader = F.min(F.struct(-F.col("company"), "size", "node"))["node"].alias(
            "leader"
        )
        return hot_keys.join(
            members.select("bucket", "node"),
            members.groupBy("bucket").agg(leader),
            "node",
        )

    def _remaining_pairs(self, texts: DataFrame, store: Store) -> DataFrame:
        """Return candidate pairs of nodes from different components that may meet the similarity threshold.

        Oversized buckets are split for as long as that halves the number of comparisons. Otherwise their nodes are
        too close to the threshold for any sketch to separate, and are compared pairwise. The same applies to a
        cluster of only a few dozen nodes, which would need far more bands than comparisons.
        """
        threshold = self.percent / 100
        is_oversized = F.col("outsiders") > LARGE_BUCKET_SIZE
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets, finalized = (
            _CrossComponentGroups.of(self._prefixes(texts, store), store).within_reach(
                store
            ),
            [],
        )
        for depth in range(MAX_SPLITS + 1):
            parents = [F.collect_list("key")] if depth else []
            to_split = (
                buckets.members.where(is_oversized)
                .groupBy("node")
                .agg(F.sum("outsiders").alias("met"), *parents)
            )
            n_nodes, n_comparisons = to_split.agg(F.count("*"), F.sum("met")).first()
            if not n_nodes:
                break
            n_candidates = min(n_nodes, n_comparisons / n_nodes)
            bands = (
                LongBands.for_splitting(threshold)
                if depth
                else LongBands.for_crowd(n_candidates, threshold)
            )
            if not depth and 2 * n_nodes <= bands.count:
                break
            partitioned = texts.join(to_split.drop("met"), "node").repartition(
                n_partitions, "node"
            )
            keyed = self._unfold(partitioned, bands.buckets, "key", "signature")
            refined = _CrossComponentGroups.of(
                keyed.selectExpr("*", f"size * 100 DIV {self.percent} AS reach"), store
            )
            if (
                2 * refined.members.agg(F.zeroifnull(F.sum("outsiders"))).first()[0]
                > n_comparisons
            ):
                break
            finalized.append(buckets.where(~is_oversized))
            buckets = refined
        return reduce(
            DataFrame.union,
            (
                part.pairs(max_hamming_distance(threshold))
                for part in [*finalized, buckets]
            ),
        )

    def _prefixes(self, texts: DataFrame, store: Store) -> DataFrame:
        """Return each node's prefix: the shingles that could be the first it shares with a matching node.

        Shingles are ordered from rarest to most frequent. A pair's overlap is limited to its first shared shingle and
        those after it, which caps the partner's size at ``reach``. Boilerplate sorts last and so produces no
        candidates. Shingles confined to one component cannot add an edge and are ordered first.
        """
        postings = store(self._unfold(texts, np.atleast_2d, "key"))
        shared_keys = store(_find_cross_component_keys(postings, "key"))
        counted = HotKeys.from_counts(shared_keys, "key", "count").join(
            postings, shared_keys, "node"
        )
        remaining = (
            F.row_number()
            .over(Window.partitionBy("node").orderBy(F.desc("count"), "key"))
            .cast("bigint")
        )
        prefixes = counted.withColumn("left", remaining).where(
            100 * F.col("left") >= self.percent * F.col("size")
        )
        max_partner_size = (
            f"`left` * {100 + self.percent} DIV {self.percent} - size AS reach"
        )
        return prefixes.selectExpr(
            *postings.columns, max_partner_size, "0L AS signature"
        )

    def _unfold(
        self, texts: DataFrame, compute: Callable[..., np.ndarray], *columns: str
    ) -> DataFrame:
        """Explode each node into rows of ``node``, ``component``, ``size`` and the 64-bit integer ``columns``.

        ``compute`` takes the node's shingle hashes and any extra columns of ``texts``, and returns one array per
        output column.
        """
        names = ["node", "component", "size", *columns]

        def to_batch(nodes: list[tuple]) -> pa.RecordBatch:
            *node_columns, values = zip(*nodes)
            repeated = np.repeat(
                node_columns, [array.shape[1] for array in values], axis=1
            )
            return pa.record_batch(
                [*repeated, *np.hstack(values).view(np.int64)], names
            )

        def explode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, n_values = [], 0
            for row in (
                row for batch in slice_batches(batches) for row in batch.to_pylist()
            ):
                node = row.pop("node")
                component = row.pop("component")
                hashes = self._shingles.hashed(row.pop("text"))
                buffer.append(
                    (
                        node,
                        component,
                        len(hashes),
                        values := compute(hashes, *row.values()),
                    )
                )
                n_values += values.size
                if n_values >= VALUES_PER_BATCH:
                    yield to_batch(buffer)
                    buffer, n_values = [], 0
            if buffer:
                yield to_batch(buffer)

        return texts.mapInArrow(
            explode_batches, ", ".join(f"{name} bigint" for name in names)
        )

    def _confirm(
        self, candidates: DataFrame, nodes: DataFrame, texts: DataFrame, store: Store
    ) -> DataFrame:
        """Return the verified ``node`` and ``partner`` pairs. Texts are joined only to pairs that survive pruning."""
        pairs = store(candidates.distinct())
        if pairs.isEmpty():
            return pairs
        hot_partners = HotKeys.count(pairs, "partner")

        def join_both_sides(df: DataFrame, lookup: DataFrame) -> DataFrame:
            partners = lookup.toDF(
                "partner", *(f"partner_{name}" for name in lookup.columns[1:])
            )
            return hot_partners.join(df.join(lookup, "node"), partners, "node")

        with_sketches = join_both_sides(pairs, nodes.select("node", *_SUMMARY_COLUMNS))
        with_texts = join_both_sides(
            with_sketches.mapInArrow(self._plausible, pairs.schema), texts
        )
        text_pairs = with_texts.select("node", "partner", "text", "partner_text")
        return store(
            map_tuples(text_pairs, self._verified, "node bigint, partner bigint")
        )

    def _within_parity_bound(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        parities = (pairs[name].to_pylist() for name in ("parity", "partner_parity"))
        min_difference = np.fromiter(map(least_difference, *parities), int)
        total_size = np.add(pairs["size"], pairs["partner_size"])
        return pairs.filter(
            (100 + self.percent) * min_difference <= (100 - self.percent) * total_size
        )

    def _plausible(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = self._sketcher
        threshold = self.percent / 100
        for batch in slice_batches(
            map(self._within_parity_bound, slice_batches(batches))
        ):
            left, right = (
                np.frombuffer(
                    b"".join(batch[name].to_pylist()), REGISTER_DTYPE
                ).reshape(len(batch), -1)
                for name in ("sketch", "partner_sketch")
            )
            sizes = np.column_stack([batch["size"], batch["partner_size"]])
            estimate = sketcher.estimate(left, right, sizes)
            hypotheses = np.column_stack([estimate, estimate.clip(min=threshold)])
            best_ll, match_ll = sketcher.log_likelihood(
                left, right, sizes, hypotheses
            ).T
            sizes_fit = 100 * sizes.min(axis=1) >= self.percent * sizes.max(axis=1)
            yield batch.select(["node", "partner"]).filter(
                sizes_fit & (best_ll - match_ll < PRUNING_LOG_ODDS)
            )

    def _verified(
        self, pairs: Iterator[tuple[int, int, bytes, bytes]]
    ) -> Iterator[tuple[int, int]]:
        cached_text, partner_shingles = None, set()
        for node, partner, text, partner_text in pairs:
            if partner_text != cached_text:
                cached_text = partner_text
                partner_shingles = self._shingles.exact(partner_text)
            node_shingles = self._shingles.exact(text)
            overlap = len(node_shingles & partner_shingles)
            if 100 * overlap >= self.percent * (
                len(node_shingles) + len(partner_shingles) - overlap
            ):
                yield node, partner


def _salted_placeholder_key() -> Column:
    """Return a join key that matches no set digest, salted by ``doc_id`` so rows without a set do not cause skew."""
    return F.concat(
        F.lit("no set for document "), null_to_empty(F.col("doc_id").cast("string"))
    ).cast("binary")


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component, with their ``count``."""
    spans_components = (F.min("component") != F.max("component")).alias("spans")
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("count"), spans_components)
        .where("spans")
        .drop("spans")
    )


def _find_unresolved_nodes(non_leaders: DataFrame, store: Store) -> DataFrame:
    """Return the nodes that share a bucket with a node from another component and have not been compared with it."""
    non_leaders = store(non_leaders)
    buckets = store(_find_cross_component_keys(non_leaders, "bucket"))
    unresolved = HotKeys.from_counts(buckets, "bucket", "count").join(
        non_leaders, buckets, "node", "left_semi"
    )
    return unresolved.select("node", "component").distinct()


@dataclass(frozen=True)
class _CrossComponentGroups:
    """The ``members`` of each key spanning several components. ``outsiders`` counts those outside the largest one."""

    members: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, keyed: DataFrame, store: Store) -> Self:
        """Build the groups from rows of ``key``, ``node``, ``component``, ``size``, ``reach`` and ``signature``."""
        keyed = store(keyed)
        by_component = keyed.groupBy("key", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("smallest")
        )
        largest_component = F.max(F.struct("n", "component")).alias("main")
        key_aggs = (
            F.sum("n").alias("count"),
            largest_component,
            F.min("smallest").alias("least"),
        )
        shared_keys = store(
            by_component.groupBy("key").agg(*key_aggs).where("main.n < count")
        )
        hot_keys = HotKeys.from_counts(shared_keys, "key", "count")
        outsider_exprs = (
            "component != main.component AS is_outsider",
            "count - main.n AS outsiders",
        )
        eligible = hot_keys.join(keyed, shared_keys, "node").where("reach >= least")
        return cls(
            store(eligible.selectExpr(*keyed.columns, *outsider_exprs)), hot_keys
        )

    def within_reach(self, store: Store) -> Self:
        """Drop members of the largest component whose ``size`` and ``reach`` fit no outsider. No pairs are lost.

        A large group of near-duplicates comes with texts just below the threshold. These share its shingles but
        pass the size filter for very few nodes, so for a key dominated by such a group, ``outsiders`` counts only
        those that are still members. Other keys keep the full count: texts from one template collide on many keys,
        and banding avoids most of those pairs.
        """
        is_outsider = F.col("is_outsider")
        n_outsiders = F.count_if("is_outsider")
        bounds = self.members.groupBy("key").agg(
            F.when(2 * n_outsiders < F.count("*"), n_outsiders)
            .otherwise(F.max("outsiders"))
            .alias("outsiders"),
            F.min(F.when(is_outsider, F.col("size"))).alias("least"),
            F.max(F.when(is_outsider, F.col("reach"))).alias("widest"),
        )
        outsider_bounds = store(bounds.where("outsiders > 0"))
        with_bounds = self.hot.join(
            self.members.drop("outsiders"), outsider_bounds, "node"
        )
        eligible = with_bounds.where("is_outsider OR size <= widest AND reach >= least")
        return replace(self, members=store(eligible.select(self.members.columns)))

    def where(self, condition: Column) -> Self:
        return replace(self, members=self.members.where(condition))

    def pairs(self, max_distance: int) -> DataFrame:
        """Return cross-component pairs that share a key and pass the size and signature Hamming distance filters.

        One side is always an outsider, so a key's largest component is never joined with itself.
        """
        other = F.struct("node", "component", "size", "reach", "signature").alias(
            "other"
        )
        joined = self.hot.join(
            self.members, self.members.where("is_outsider").select("key", other), "node"
        )
        size_compatible = joined.where("size <= other.reach AND other.size <= reach")
        similar = size_compatible.where(
            f"bit_count(signature ^ other.signature) <= {max_distance}"
        )
        deduplicated = similar.where("NOT is_outsider OR component > other.component")
        return deduplicated.select("node", F.col("other.node").alias("partner"))
