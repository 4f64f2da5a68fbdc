import hashlib
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from claimsieve.llm.merkle import (
    MerkleManifest,
    compute_root_from_proof,
    write_manifest,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    assert_scalable,
    frame,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    stopping_before_commit,
)

GROUP_SIZES = {"en": 11, "de": 4, None: 2, "": 1, "é": 3, "Z": 1, "🙂": 1, "Ａ": 1}
ROWS = [
    (
        7 * i % 31 - 9,
        EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
        lang,
        [None, "-", ""][i % 3],
        i % 4 or None,
    )
    for i, lang in enumerate(
        lang for lang, size in GROUP_SIZES.items() for _ in range(size)
    )
]
EDGE_CASE_ROWS = [
    *ROWS,
    ROWS[0],
    (ROWS[1][0], "same id", "en", "web", 1),
    *[(None,) * 5] * 2,
]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def climb(nodes, index, arity):
    """Return the Merkle root of the nodes and the inclusion proof for the node at `index`."""
    proof = []
    while len(nodes) > 1:
        first_sibling = index - index % arity
        left_siblings = nodes[first_sibling:index]
        right_siblings = nodes[index + 1 : first_sibling + arity]
        proof.append(
            {"before": "".join(left_siblings), "after": "".join(right_siblings)}
        )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        index //= arity
    return nodes[0], proof


def brute_force_merkle_proofs(rows, arity=2):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subroots = [climb(list(map(leaf_of, group)), 0, arity)[0] for group in groups]
    for group_index, group in enumerate(groups):
        root, subroot_proof = climb(subroots, group_index, arity)
        for index, row in enumerate(group):
            subroot, leaf_proof = climb(list(map(leaf_of, group)), index, arity)
            yield row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(
        with_conflicting_columns(frame(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)), path
    )
    return MerkleManifest(spark, path)


def test_binary_proofs_match_brute_force_and_reproduce_root(manifest):
    assert_rows(manifest.proofs(), brute_force_merkle_proofs(EDGE_CASE_ROWS))
    roots_df = manifest.proofs().select(
        compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    assert set(collect_rows(roots_df)) == {(manifest.root,)}
    leaf_counts = dict(collect_rows(manifest.subroots(), "name", "n_leaves"))
    assert leaf_counts == GROUP_SIZES | {"en": 13, None: 4}


@pytest.mark.parametrize("arity", [2, 5])
def test_supports_any_arity_with_shuffle_joins_and_no_python_udfs(
    spark, tmp_path, nothing_is_small, arity
):
    docs_df = frame(spark, EDGE_CASE_ROWS[::-1], DOCUMENTS_SCHEMA)
    with recorded_plans() as plans:
        result_df = write_manifest(docs_df, str(tmp_path), arity=arity).verify(docs_df)
    expected = list(brute_force_merkle_proofs(EDGE_CASE_ROWS, arity))
    first_proof_by_key = {row[:2]: (*row, row[3], True) for row in reversed(expected)}
    assert_rows(result_df, [first_proof_by_key[row[:2]] for row in expected])
    combined_plans = "".join([*plans, get_physical_plan(result_df)])
    assert_scalable(combined_plans)
    assert not re.search("Broadcast|Python|Arrow", combined_plans)


def test_returns_proofs_only_for_requested_ids(spark, manifest, either_size):
    ids = [None, 999, ROWS[0][0], *(row[0] for row in ROWS[::2])]
    requested_df = frame(
        spark, [(doc_id, "extra") for doc_id in ids], "doc_id int, key string"
    )
    assert_rows(
        manifest.proofs(requested_df),
        [row for row in brute_force_merkle_proofs(EDGE_CASE_ROWS) if row[0] in ids],
    )


def test_proof_lookup_handles_higher_arity_and_empty_request(spark, tmp_path):
    docs_df = frame(spark, ROWS, DOCUMENTS_SCHEMA)
    manifest = write_manifest(docs_df, str(tmp_path), arity=3)
    assert_rows(manifest.proofs(docs_df), brute_force_merkle_proofs(ROWS, 3))
    assert manifest.proofs(documents(spark, [])).isEmpty()


def test_detects_modified_and_missing_rows_without_false_positives(spark, manifest):
    modified_rows = [
        (*row[:field_index], value, *row[field_index + 1 :])
        for row, (field_index, value) in zip(
            ROWS[2:], [(1, "x"), (2, "fr"), (3, None), (4, 0), (0, 999)]
        )
    ]
    docs_df = with_conflicting_columns(
        frame(
            spark, [*ROWS[:2], *modified_rows, *EDGE_CASE_ROWS[8:-1]], DOCUMENTS_SCHEMA
        )
    )
    result_df = manifest.verify(docs_df).cache()
    assert result_df.count() == docs_df.count()
    failed_df = result_df.where("NOT verified").selectExpr(
        "doc_id", "leaf", "folded_root IS NULL"
    )
    expected = [(row[0], leaf_of(row), False) for row in ROWS[2:6]]
    assert_rows(failed_df, [*expected, (999, None, True)])
    missing_rows = [*ROWS[2:8], EDGE_CASE_ROWS[-1]]
    assert_rows(
        manifest.missing(docs_df), [(row[0], leaf_of(row)) for row in missing_rows]
    )


def test_single_leaf_is_root_and_survives_failed_update(spark, tmp_path):
    path = str(tmp_path / "manifest")
    docs_df = frame(spark, ROWS[:1], DOCUMENTS_SCHEMA)
    assert_rows(
        write_manifest(docs_df, path).proofs(),
        [(ROWS[0][0], *[leaf_of(ROWS[0])] * 3, [])],
    )
    with stopping_before_commit("manifest"):
        write_manifest(documents(spark, ["other"]), path)
    assert MerkleManifest(spark, path).root == leaf_of(ROWS[0])


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, tmp_path):
    empty_manifest = write_manifest(documents(spark, []), str(tmp_path))
    assert empty_manifest.root is None
    assert (
        empty_manifest.proofs().count()
        == empty_manifest.verify(documents(spark, [])).count()
        == 0
    )
    assert_rows(
        empty_manifest.verify(documents(spark, ["new"])), [(False,)], ["verified"]
    )


@pytest.mark.parametrize("options", [{"arity": 1}, {"arity": 2.5}, {"fields": []}])
def test_rejects_invalid_options(spark, tmp_path, options):
    with pytest.raises(ValueError):
        write_manifest(documents(spark, []), str(tmp_path), **options)


def test_duplicate_and_unmatched_hot_keys_do_not_skew_partitions(
    spark, manifest, nothing_is_small
):
    docs_df = spark.range(0, 20_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, NULL, 999) AS doc_id",
        *(f"string(NULL) AS {name}" for name in ("text", "lang", "source", "n_chars")),
    )
    results = collect_rows(manifest.verify(docs_df), F.spark_partition_id(), "verified")
    assert sum(verified for _, verified in results) == 10_000
    assert (
        max(Counter(partition_id for partition_id, _ in results).values())
        <= 2 * 20_000 / 8
    )
