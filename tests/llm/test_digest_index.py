import hashlib
import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from claimsieve.llm import queries
from claimsieve.llm.digest_index import DigestIndex, deduplicate
from claimsieve.llm.documents import select_kept_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    assert_rows,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    stopping_before_commit,
)

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_deduplicate_ignores_ascii_case_and_keeps_largest_id(spark, either_size):
    docs = documents(
        spark, ["Same Text", "same text", "É", "é", None, "", "same  text"]
    )
    expected = [(0, 1, 2, False), (1, 1, 2, True), (4, 5, 2, False), (5, 5, 2, True)]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (2, 3, 6)]
    assert_rows(deduplicate(with_conflicting_columns(docs)), expected, RESULT_COLUMNS)


def test_digest_covers_full_text(spark):
    expected = [
        hashlib.sha256((text or "").encode().lower()).hexdigest()
        for text in EDGE_CASE_TEXTS
    ]
    result = deduplicate(documents(spark, EDGE_CASE_TEXTS))
    assert_rows(result, enumerate(expected), ["doc_id", "text_sha256"])


def test_keeps_one_row_per_duplicate_group_and_prefers_non_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
        (2**63 - 1, "d"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (-(2**63), "e")]))
    result = deduplicate(docs)
    expected = [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (1, 1, 1, True)]
    expected += [(None, None, 2, True), (None, None, 2, False)]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (2**63 - 1, -(2**63))]
    assert_rows(result, expected, RESULT_COLUMNS)
    deduplicated = select_kept_documents(docs, result)
    assert deduplicated.columns == docs.columns
    assert sorted(text for (text,) in collect_rows(deduplicated, "text")) == list(
        "abcde"
    )


def test_new_documents_are_deduplicated_against_persisted_index(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    deduplicate(documents(spark, [(1, "old")]), DigestIndex(spark, path, buckets=3))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    new_docs = documents(spark, [(8, "OLD"), (9, "new")])
    for _ in range(2):
        result = deduplicate(new_docs, DigestIndex(spark, path))
        assert_rows(result, [(8, 1, 1, False), (9, 9, 1, True)], RESULT_COLUMNS)
    assert_rows(DigestIndex(spark, path).entries(), [(1,), (9,)], ["keep_id"])
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, path, buckets=4)


def test_failed_append_leaves_index_unchanged(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"))
    with stopping_before_commit("index"):
        deduplicate(documents(spark, [(1, "text")]), index)
    assert_rows(
        deduplicate(documents(spark, [(2, "text")]), index),
        [(2, 2, 1, True)],
        RESULT_COLUMNS,
    )


def test_index_is_sorted_and_joined_without_shuffle_or_python_udfs(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    with recorded_plans() as plans:
        plans.append(
            get_physical_plan(
                deduplicate(documents(spark, list(map(str, range(200)))), index)
            )
        )
    anti_join_plan = [
        plan for plan in plans if re.search("SortMergeJoin.*LeftAnti", plan)
    ][-1]
    assert "SelectedBucketsCount: 4 out of 4" in anti_join_plan
    assert anti_join_plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
    files = list(Path(tmp_path).glob("v*/*.parquet"))
    assert len(files) == 2 * 4
    for digests in (pq.read_table(file)["digest"].to_pylist() for file in files):
        assert digests == sorted(digests)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(documents(spark, [])).count() == 0


def test_anti_join_filters_duplicates_in_lower_half_of_id_range(spark, data_dir):
    original_join = DigestIndex.join
    filtered_counts = []

    def spy_join(index, df, how):
        joined = original_join(index, df, how)
        if how == "left_anti":
            filtered_counts.append(df.count() - joined.count())
        return joined

    with mock.patch.object(DigestIndex, "join", spy_join):
        keep_ids = dict(
            collect_rows(queries.exact_duplicates(spark, data_dir), "doc_id", "keep_id")
        )
    midpoint = (min(keep_ids) + max(keep_ids) + 1) // 2
    assert filtered_counts == [
        0,
        len(
            {
                keep_id
                for doc_id, keep_id in keep_ids.items()
                if doc_id < midpoint <= keep_id
            }
        ),
    ]
    assert filtered_counts[1] > 0


def test_compacted_index_has_one_file_per_bucket_and_still_deduplicates(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    deduplicate(documents(spark, list(map(str, range(40)))), index)
    index.compact()
    assert index.entries().selectExpr("input_file_name()").distinct().count() == 2
    result = deduplicate(documents(spark, [(50, "7"), (51, "new")]), index, appends=1)
    assert_rows(result, [(50, 7, 1, False), (51, 51, 1, True)], RESULT_COLUMNS)
    assert_rows(index.entries(), zip([*range(40), 51]), ["keep_id"])
