from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from claimsieve.operators.joins import lookup_join, bloom_anti_join
from claimsieve.operators.staging import LoopState, scratch_scope, stage, stage_as_table
from claimsieve.session import MAX_BROADCAST_BYTES, run_concurrently
from tests.support import (
    assert_rows,
    configured,
    frame,
    get_physical_plan,
    collect_rows,
)


def test_stage_reports_row_count_and_size_of_long_strings(spark):
    staged = stage(frame(spark, [(1, "x" * 5000), (2, None)], "id bigint, text string"))
    assert staged.rows == 2
    assert 5000 < staged.size < 5100


def test_stage_handles_empty_dataframe(spark):
    staged = stage(spark.range(10).where("id < 0").groupBy("id").count())
    assert (staged.rows, staged.size, staged.frame.count()) == (0, 0, 0)


def test_loop_state_deletes_previous_states_and_preserves_input(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    state_df = spark.read.parquet(str(tmp_path / "input"))
    loop = LoopState()
    state_dirs = []
    for _ in range(3):
        state_df = loop.advance(state_df.selectExpr("id + 1 AS id")).frame
        state_dirs.append(Path(state_df.inputFiles()[0].removeprefix("file://")).parent)
    assert_rows(state_df, zip(range(3, 8)))
    assert [state_dir.exists() for state_dir in state_dirs] == [False, False, True]
    assert (tmp_path / "input").exists()


def test_lookup_join_broadcasts_only_within_size_limit(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(1000)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BROADCAST_BYTES: 4000}
    ):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(facts_df, lookup_df.where("id < 400"), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts_df, lookup_df, "id")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    facts_df = spark.range(3000).selectExpr(key_expr, "id % 5 AS payload")
    lookup_df = frame(
        spark,
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )
    assert_rows(
        lookup_join(facts_df, lookup_df, "key", how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("limit", [10**6, 12_000, 4000, 320, -1])
def test_bloom_anti_join_is_exact_at_any_filter_saturation(spark, limit):
    key_expr = (
        "int(CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 2999 END) AS key"
    )
    facts_df = spark.range(9000).selectExpr(
        "id % 3 AS payload", key_expr, "string(id % 2) AS side"
    )
    lookup_df = spark.range(400).selectExpr(
        "nullif(id % 390 * 7, 0) AS key", "'1' AS side", "id"
    )
    expected_df = facts_df.join(lookup_df, ["key", "side"], "left_anti")
    with configured(spark, {MAX_BROADCAST_BYTES: limit}):
        assert_rows(
            bloom_anti_join(facts_df, stage(lookup_df), ["key", "side"]),
            collect_rows(expected_df),
        )


def test_salting_spreads_hot_key_across_partitions(spark, nothing_is_small):
    facts_df = spark.range(64_000, numPartitions=32).selectExpr("7L AS key")
    joined_df = lookup_join(facts_df, spark.range(10).toDF("key"), "key")
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) <= 64_000 / 2


@pytest.mark.parametrize("frequency", [None, "n_rows"])
def test_salting_spreads_hot_key_from_single_input_partition(
    spark, nothing_is_small, frequency
):
    facts_df = spark.range(64_000, numPartitions=2).selectExpr(
        "if(id < 32000, 7, id) AS key", "id"
    )
    lookup_df = facts_df.groupBy("key").agg(F.expr("count(*) AS n_rows"))
    joined_df = lookup_join(facts_df, lookup_df, "key", frequency=frequency)
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) <= 2 * 64_000 / 8


def test_salting_supports_map_columns_and_special_column_names(spark, nothing_is_small):
    facts_df = spark.range(2000).selectExpr(
        "7L AS key", "map(id, id) AS tags", "id AS `a.b``c`"
    )
    assert lookup_join(facts_df, spark.range(10).toDF("key"), "key").count() == 2000


def test_lookup_struct_fields_are_selectable_after_salting(spark, nothing_is_small):
    struct_expr = "named_struct('low', id, 'high', id + 1, 'unused', 0) AS box"
    joined_df = lookup_join(
        spark.range(500), spark.range(2).selectExpr("id", struct_expr), "id"
    )
    assert_rows(joined_df.select("box.low", "box.high"), [(0, 1), (1, 2)])


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = stage_as_table(spark.range(2)).frame
    with scratch_scope(spark):
        [scoped_table] = run_concurrently(
            spark, [lambda: stage_as_table(spark.range(3))]
        )
        files = [Path(urlparse(file).path) for file in scoped_table.frame.inputFiles()]
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert unscoped_df.count() == stage_as_table(spark.range(2)).frame.count() == 2
