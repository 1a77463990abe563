"""Test Merkle manifests against reference trees built level by level, using synthetic and tampered documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortdesk.llm.manifest import MerkleManifest
from sortdesk.llm.merkle_blocks import MerkleBlock, node_offsets, tree_height
from sortdesk.llm.queries import verify_copies, read_table
from sortdesk.llm.support import joins
from sortdesk.schema import InputError
from tests.llm import plain

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def van_emde_boas_order(arity, levels, depth=0, index=0):
    """Return a subtree's (depth, index) pairs in van Emde Boas order: the top half, then each bottom subtree."""
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    bottom_roots = range(index * arity**top_levels, (index + 1) * arity**top_levels)
    subtrees = [
        van_emde_boas_order(arity, levels - top_levels, depth + top_levels, child)
        for child in bottom_roots
    ]
    return [
        node
        for subtree in [van_emde_boas_order(arity, top_levels, depth, index), *subtrees]
        for node in subtree
    ]


def count_proofs(rows):
    return Counter(
        (doc_id, leaf, subroot, root, *map(tuple, proof))
        for doc_id, leaf, subroot, root, proof in rows
    )


def assert_proofs_match_reference(manifest, rows, arity=3):
    actual = (
        manifest.proofs().select("doc_id", "leaf", "subroot", "root", "proof").collect()
    )
    assert count_proofs(actual) == count_proofs(
        (row[0], *rest) for row, *rest in plain.build_merkle_proofs(rows, arity)
    )


@pytest.mark.parametrize(
    ("arity", "levels"), [(2, 1), (2, 4), (2, 9), (3, 2), (3, 7), (5, 3)]
)
def test_node_offsets_follow_van_emde_boas_layout(arity, levels):
    nodes = van_emde_boas_order(arity, levels)
    assert [
        node_offsets(arity, levels, depth, np.array(index)) for depth, index in nodes
    ] == list(range(len(nodes)))


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_block_matches_reference_across_leaf_counts(arity):
    for n_leaves in range(1, 84):
        leaves = [plain.sha256(str(i)) for i in range(n_leaves)]
        block = MerkleBlock.build(
            arity, tree_height(arity, n_leaves), list(map(bytes.fromhex, leaves))
        )
        assert (
            block.root.hex(),
            block.paths(np.arange(n_leaves)),
        ) == plain.build_merkle_tree(leaves, arity)


@pytest.mark.parametrize(("arity", "block_height"), [(3, 2), (2, 3)])
def test_proofs_match_reference_with_skewed_source_sizes(
    table, tmp_path, monkeypatch, arity, block_height
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    sizes = {
        "hot": 244,
        None: 10,
        "": 9,
        "\uffff": 81,
        "\U0001f600": 82,
        "Z": 1,
        "a": 2,
        "b": 3,
        "c": 4,
        "d": 65,
    }
    rows = [
        (50 - i, source, "en", 1, f"é {i}")
        for source, size in sizes.items()
        for i in range(size)
    ]
    documents_df = table(rows, DOCUMENT_SCHEMA).repartition(5)
    manifest = MerkleManifest.write(
        documents_df, f"{tmp_path}/a [1]", arity=arity, block_height=block_height
    )
    assert_proofs_match_reference(manifest, rows, arity)


def test_handles_edge_case_rows_and_detects_tampering(spark, table, tmp_path):
    rows = [
        (None,) * 5,
        (None, None, "", 0, ""),
        (1, "a", "en", 3, "x" * 3_000_000),
        (2, "a", None, None, "-"),
    ]
    rows += [(3, "a", "en", 1, "same")] * 3 + [(3, "a", "en", 1, "other")]
    documents_df = table(
        [(*row, 7, 8) for row in rows], DOCUMENT_SCHEMA + ", leaf int, tree int"
    )
    MerkleManifest.write(documents_df, f"{tmp_path}/manifest", keep=["tree"])
    manifest = MerkleManifest(spark, f"{tmp_path}/manifest")
    assert_proofs_match_reference(manifest, rows)
    assert manifest.proofs("doc_id = 2").select(
        "position", "tree", F.size("proof")
    ).collect() == [(1, 8, 3)]

    tampered_rows = [
        (2, "a", None, None, None),
        (2, "b", None, None, "-"),
        (9, "a", "en", 1, "same"),
    ]
    actual = (
        manifest.verify(table(rows + tampered_rows, DOCUMENT_SCHEMA))
        .select("leaf", "verified")
        .collect()
    )
    assert sorted(actual) == sorted(
        (plain.merkle_leaf(*row), row in rows) for row in rows + tampered_rows
    )
    assert (
        manifest.verify(documents_df, root=plain.sha256("another root"))
        .where("verified")
        .isEmpty()
    )


def test_verify_copies_with_single_document_and_empty_input(table):
    documents_df = table(
        [(1, "a", "en", 1, "x", "x")], DOCUMENT_SCHEMA + ", copy string"
    )
    leaf = plain.sha256("1:11:a2:en1:11:x")
    assert verify_copies(documents_df).collect() == [
        (1, leaf, leaf, leaf, plain.sha256(""), leaf, True)
    ]
    assert verify_copies(documents_df.limit(0)).collect() == []


def test_rejects_invalid_options_and_incomplete_manifest(spark, table, tmp_path):
    for options in (
        {"arity": 1},
        {"block_height": 30},
        {"keep": ["source"]},
        {"fields": ["absent"]},
    ):
        with pytest.raises(InputError):
            MerkleManifest.write(table([], DOCUMENT_SCHEMA), str(tmp_path), **options)
    with pytest.raises(InputError, match="no finished manifest"):
        MerkleManifest(spark, str(tmp_path))


def test_verify_copies_matches_reference_on_modified_sample_documents(spark, data_dir):
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars", "text"
    )
    documents_df = documents_df.withColumn(
        "copy", F.replace("text", F.lit(" the "), F.lit(" a "))
    )
    actual = verify_copies(documents_df).collect()
    assert sorted(actual) == sorted(plain.audit_copies(documents_df.collect()))
    assert {row.verified for row in actual} == {True, False}
