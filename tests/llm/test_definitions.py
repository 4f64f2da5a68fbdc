"""Check that queries expressible in SQL match their reference SQL definitions."""

import zlib

import pytest

from claimsieve.llm import definitions, queries
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_scalable,
    connect_duckdb,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, definitions.EXACT_DUPLICATES),
        (queries.near_duplicate_texts, definitions.NEAR_DUPLICATE_TEXTS),
        (queries.near_duplicate_vectors, definitions.VECTOR_LINKS),
        (queries.license_scan, definitions.BASE_LICENSE_PHRASES),
        (queries.personal_data_spans, definitions.PERSONAL_DATA_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    connection = connect_duckdb(data_dir)
    with recorded_plans() as plans:
        result = query(spark, data_dir)
    assert_scalable("".join([*plans, get_physical_plan(result)]))
    assert_matches_sql(result.select(connection.sql(sql).columns), connection, sql)


def test_all_documents_are_sharded_and_resharding_only_moves_them_to_new_shard(
    spark, data_dir
):
    sharded = queries.document_shards(spark, data_dir)
    sizes_sql = "SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents"
    assert_matches_sql(
        sharded.select("doc_id", "size"), connect_duckdb(data_dir), sizes_sql
    )
    texts = (
        connect_duckdb(data_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    checksums = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts]
    assert_rows(sharded, checksums, ["doc_id", "text_crc32"])
    assert {shard for (shard,) in collect_rows(sharded, "shard")} == set(range(8))
    assert set(collect_rows(sharded.where("grown_shard <> shard"), "grown_shard")) == {
        (8,)
    }


def test_source_mix_upweights_low_resource_languages(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir)
    language_stats = mixed.groupBy("lang").agg(
        {"n_tokens": "sum", "probability": "avg"}
    )
    by_size = sorted(collect_rows(language_stats, "sum(n_tokens)", "avg(probability)"))
    assert by_size[0][1] > 0.6 > by_size[-1][1]
