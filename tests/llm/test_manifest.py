"""Compare the Merkle manifest with a level-by-level reference implementation. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col, explode, lit, lower

from pestle.llm.manifest import (
    LEAF_FIELDS,
    Manifest,
    compute_root_from_proof,
    leaf_digest,
    concat_sibling_digests,
)
from pestle.llm.postorder_log import tree_height, write_log
from tests.llm.merkle_by_hand import digest, build_reference_manifest
from tests.llm.support import EDGE_CASE_ROWS, make_documents_with_metadata
from tests.support import get_physical_plan, collect_sorted_tuples

SOURCE_SIZES = {None: 17, "": 1, "a": 16, "b": 257, "￮": 2, "\U0001f600": 256} | {
    f"s{n}": 1 for n in range(14)
}


@pytest.fixture(scope="module")
def docs(spark):
    regular_rows = [
        (n * 7 - 50, f"Text {n}", "en", source)
        for source, size in SOURCE_SIZES.items()
        for n in range(size)
    ]
    edge_case_rows = [
        (doc_id, text, None, "odd")
        for doc_id, text in [*EDGE_CASE_ROWS, (9, "long " * 600_000)]
    ]
    return make_documents_with_metadata(spark, regular_rows + edge_case_rows)


@pytest.fixture(scope="module")
def manifest(docs):
    return Manifest.build(docs, note=leaf_digest(*LEAF_FIELDS[:-1], lower("text")))


def collect_sorted_proofs(proofs_df):
    rows = proofs_df.select("doc_id", "leaf", "subroot", "proof").collect()
    return sorted(((*row[:3], list(map(tuple, row.proof))) for row in rows), key=repr)


def assert_equals_brute_force(manifest, docs):
    expected_root, expected_proofs = build_reference_manifest(
        docs.select(*LEAF_FIELDS).collect()
    )
    assert manifest.root == expected_root
    assert collect_sorted_proofs(manifest.proofs()) == sorted(expected_proofs, key=repr)


def test_root_and_proofs_match_reference(manifest, docs):
    assert_equals_brute_force(manifest, docs)


def test_manifest_matches_reference_with_small_builders_and_shuffle_joins(
    docs, no_broadcast, no_coalescing
):
    manifest = Manifest.build(docs.repartition(5), builder_levels=1)
    assert_equals_brute_force(manifest, docs)
    assert "SinglePartition" not in get_physical_plan(manifest.proofs())


def test_log_contains_each_node_once_in_postorder(spark):
    def traverse_postorder(size, level, index):
        children = [
            n
            for n in range(index * 16, index * 16 + 16)
            if level and n * 16 ** (level - 1) < size
        ]
        subtrees = [traverse_postorder(size, level - 1, child) for child in children]
        node_digest = (
            digest(*[nodes[-1] for nodes in subtrees]) if level else str(index)
        )
        return [*(node for nodes in subtrees for node in nodes), node_digest]

    sizes = [1, 2, 16, 17, 256, 257, 4096, 4097, 8200]
    trees_df = spark.range(1).select(
        explode(lit(sizes).cast("array<long>")).alias("size")
    )
    leaves_df = trees_df.selectExpr(
        "size AS tree", "size", "explode(sequence(0L, size - 1)) AS index"
    )
    log_df = write_log(
        leaves_df.withColumn("digest", col("index").cast("string")),
        tree_height(max(sizes)),
    )
    expected = [
        (size, *node)
        for size in sizes
        for node in enumerate(traverse_postorder(size, tree_height(size), 0))
    ]
    assert collect_sorted_tuples(log_df, "tree", "position", "digest") == expected


def test_proof_verifies_only_for_unmodified_rows(manifest):
    original_verifies, candidate_verifies = (
        compute_root_from_proof(leaf, "proof") == manifest.root
        for leaf in ("leaf", "note")
    )
    outcomes_df = (
        manifest.proofs()
        .select(original_verifies, col("leaf") == col("note"), candidate_verifies)
        .distinct()
    )
    assert collect_sorted_tuples(outcomes_df) == [
        (True, False, False),
        (True, True, True),
    ]


def test_loaded_manifest_returns_proofs_for_filtered_rows(spark, manifest, tmp_path):
    manifest.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    predicate = col("doc_id").isin(5, 256 * 7 - 50)
    assert loaded.root == manifest.root
    filtered_proofs = collect_sorted_proofs(loaded.proofs(predicate))
    assert len(filtered_proofs) == 3 and filtered_proofs == collect_sorted_proofs(
        manifest.proofs().where(predicate)
    )


def test_root_of_single_row_and_empty_manifests(spark):
    single_row_manifest = Manifest.build(
        make_documents_with_metadata(spark, [(None, None, None, None)])
    )
    assert collect_sorted_tuples(
        single_row_manifest.proofs().select(
            "leaf", "subroot", concat_sibling_digests("proof")
        )
    ) == [(digest("-----"), single_row_manifest.root, "")]
    empty_manifest = Manifest.build(make_documents_with_metadata(spark, []))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
