import datetime as dt
import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from claimsieve import run_detectors, total_score
from claimsieve.detectors.settings import get_standard_settings
from claimsieve.plans import refresh
from claimsieve.plans.refresh import RankingStore
from claimsieve.sources.tables import read_table
from tests.support import (
    MONDAY,
    add_parquet_file,
    assert_rows,
    make_claims_df,
    configured,
    day,
    claim_line,
    to_decimal,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    stopping_before_commit,
    table,
)

PAIR_RULE = get_standard_settings("combination")
BOTH_RULES = get_standard_settings("combination", "periodic_often")
FORBIDDEN_PAIR = "H1", "I1"
ID_COLUMNS = ["provider_id", "member_id"]
MOVEMENT_COLUMNS = "provider_id", "rank_before", "rank_after", "movement"


def make_correction(correction_id, provider, member, codes, hour=0):
    new_lines = codes and [
        {"procedure_code": code, "paid_amt": to_decimal(10)} for code in codes
    ]
    visit_key = provider, member, day(MONDAY)
    return (
        correction_id,
        dt.datetime(2017, 1, 1, hour),
        *visit_key,
        day(MONDAY),
        1,
        "Provider",
        new_lines,
    )


@pytest.fixture
def store(spark, tmp_path):
    """Create a store where providers 1-5 bill the forbidden pair in 4, 3, 2, 1 and 0 visits."""
    visits = [
        (provider, member) for provider in range(1, 5) for member in range(5 - provider)
    ]
    lines = [claim_line(*visit, code) for visit in visits for code in FORBIDDEN_PAIR]
    ranking_store = RankingStore(spark, str(tmp_path))
    ranking_store.create(
        make_claims_df(spark, [*lines, claim_line(5), claim_line(None)]),
        PAIR_RULE,
        buckets=64,
    )
    return ranking_store


def test_refresh_reports_new_dropped_and_moved_providers(spark, store, either_size):
    corrections = [
        make_correction(1, 4, 0, []),
        make_correction(2, 5, 1, FORBIDDEN_PAIR),
        *(make_correction(3 + member, 2, member, ["H1"]) for member in range(2)),
        make_correction(5, 1, 0, None),
    ]
    movements = store.refresh(table(spark, "visit_corrections", corrections))
    expected = [(1, 1, 1, "same"), (2, 2, 3, "down"), (3, 3, 2, "up")]
    assert_rows(
        movements,
        [*expected, (4, 4, None, "dropped"), (5, None, 4, "new")],
        MOVEMENT_COLUMNS,
    )
    assert_rows(store.table("movements"), collect_rows(movements))
    assert_rows(store.table("unusable"), [(5,)], ["correction_id"])
    assert_rows(store.table("hits"), zip([1, 2, 3, 5]), ["provider_id"])


def test_refresh_reads_and_reaggregates_only_corrected_histories(spark, store):
    unaffected_files = [
        file
        for file in Path(store.path).glob("lines/**/*.parquet")
        if {"provider_id": 3, "member_id": 0}
        not in pq.read_table(file, columns=ID_COLUMNS).to_pylist()
    ]
    for file in unaffected_files:
        file.write_bytes(b"made unreadable for the test")
    newer = make_correction(1, 3, 0, ["A1"], hour=9)
    older = make_correction(2, 3, 0, FORBIDDEN_PAIR, hour=8)
    with mock.patch.object(refresh, "run_detectors", wraps=run_detectors) as run_spy:
        for corrections in ([newer], [older, newer]):
            store.refresh(table(spark, "visit_corrections", corrections))
    first_delta, second_delta = (call.args[0].lines for call in run_spy.call_args_list)
    assert_rows(
        first_delta,
        [
            (*claim_line(3, 0, "A1"), False),
            *((*claim_line(3, 0, code), True) for code in FORBIDDEN_PAIR),
        ],
    )
    assert len(unaffected_files) >= 4 and second_delta.isEmpty()
    expected_losses = [(1, 136), (2, 102), (3, 34), (4, 34)]
    assert_rows(store.table("hits"), expected_losses, ["provider_id", "monetary"])


def test_skewed_provider_is_split_across_buckets_and_refreshed_incrementally(
    spark, tmp_path
):
    lines = [
        claim_line(1, member, code) for member in range(2000) for code in FORBIDDEN_PAIR
    ]
    store = RankingStore(spark, str(tmp_path))
    store.create(make_claims_df(spark, lines), PAIR_RULE, buckets=8)
    assert (
        max(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("lines/*/*/part*")
        )
        < 1000
    )
    corrections = table(spark, "visit_corrections", [make_correction(1, 1, 7, [])])
    int_id_corrections = corrections.withColumns(
        {name: corrections[name].cast("int") for name in ID_COLUMNS}
    )
    with mock.patch.object(refresh, "run_detectors", wraps=run_detectors) as run_spy:
        store.refresh(int_id_corrections)
    assert run_spy.call_args.args[0].lines.count() == 2
    assert_rows(store.table("hits"), [(1, 1999 * 34)], ["provider_id", "monetary"])


def test_member_counts_and_periodic_hits_update_when_visit_is_deleted_and_restored(
    spark, tmp_path
):
    dates = MONDAY, "2016-05-02", "2016-06-06"
    lines = [claim_line(1, 1, "B1", treated=date) for date in dates] + [
        claim_line(1, 2),
        claim_line(1, None),
    ]
    store = RankingStore(spark, str(tmp_path))
    store.create(
        make_claims_df(spark, lines), get_standard_settings("costs", "periodic_often")
    )
    steps = [
        ([], [(1, to_decimal(20), 20.0)], []),
        (["B1"], [(2, to_decimal(40), 20.0)], [(1, 23)]),
    ]
    for hour, (codes, expected_costs, expected_hits) in enumerate(steps):
        corrections = [
            make_correction(2 * hour + member, 1, member, codes, hour)
            for member in (1, 2)
        ]
        store.refresh(table(spark, "visit_corrections", corrections))
        cost_columns = "n_members", "total_paid", "cost_per_member"
        assert_rows(store.table("declared_costs-*"), expected_costs, cost_columns)
        assert_rows(store.table("hits"), expected_hits, ["provider_id", "monetary"])


@pytest.mark.parametrize("settings", [PAIR_RULE, BOTH_RULES])
def test_code_rules_add_one_scan_with_pushdown_and_column_pruning(
    spark, tmp_path, settings
):
    add_parquet_file(
        tmp_path, "claims", [claim_line(code=code) for code in FORBIDDEN_PAIR]
    )
    store = RankingStore(spark, f"{tmp_path}/store")
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ), recorded_plans() as plans:
        store.create(read_table(spark, tmp_path, "claims"), settings)
    _, scan = re.findall(r"FileScan parquet .*claims\.parquet.*", "".join(plans))
    assert "In(procedure_code, [H1,I1])" in scan.partition("PushedFilters")[2]
    assert scan.partition("ReadSchema: ")[2].count(":") == 4


@pytest.mark.parametrize(
    "pair_options, periodic_options, pairs, overruns",
    [
        ({}, {}, [(1, 3)], [(1, 1), (2, 1)]),
        (
            {"codes": ["B1", "É2"]},
            {"family": "É", "max_number": 0},
            [(1, 3)],
            [(1, 3), (3, 1)],
        ),
    ],
)
def test_shared_scan_preserves_per_rule_counts_with_malformed_lines(
    spark, tmp_path, pair_options, periodic_options, pairs, overruns
):
    # Synthetic malformed procedure codes, mixed with valid ones.
    codes = [None, "", " B1", "b1", "B", "B1", "B" + "é" * 999, "É2", *FORBIDDEN_PAIR]
    dates = MONDAY, "2016-05-02", "2016-06-06", None
    id_pairs = (1, 1), (1, None), (None, 1)
    lines = [
        claim_line(*id_pair, code, treated=date)
        for id_pair in id_pairs
        for code in codes
        for date in dates
    ]
    lines += [
        claim_line(2, 1, code, None, date) for code, date in zip(codes[4:7], dates)
    ]
    lines += [
        claim_line(3, 1, code, treated=date)
        for code, date in zip([" B1", "b1", "É2"], dates)
    ]
    settings = {
        "combination": {**BOTH_RULES["combination"], **pair_options},
        "periodic_often": {**BOTH_RULES["periodic_often"], **periodic_options},
    }
    store = RankingStore(spark, str(tmp_path))
    store.create(make_claims_df(spark, lines * 2), settings)
    assert_rows(store.table("pair_counts-*"), pairs)
    assert_rows(store.table("periodic_counts-*"), overruns)


def test_empty_store_can_be_refreshed(spark, tmp_path):
    store = RankingStore(spark, str(tmp_path))
    assert store.create(make_claims_df(spark, []), BOTH_RULES).isEmpty()
    store.refresh(
        table(
            spark, "visit_corrections", [make_correction(1, 1, 1, FORBIDDEN_PAIR)] * 2
        )
    )
    assert_rows(store.movements(), [(1, None, 1, "new")], MOVEMENT_COLUMNS)


def test_movements_are_recomputed_only_across_multiple_refreshes(spark, store):
    assert_rows(store.movements(), [("same",)] * 4, ["movement"])
    for since_version, provider in enumerate([4, 3]):
        deletion = table(
            spark,
            "visit_corrections",
            [make_correction(since_version, provider, 0, [])],
        )
        movements = store.refresh(deletion)
        assert_rows(store.movements(since_version), collect_rows(movements))
        assert "Join" not in get_physical_plan(store.movements(since_version))
    assert_rows(
        store.movements(0).where("movement <> 'same'"),
        [(4, 4, None, "dropped")],
        MOVEMENT_COLUMNS,
    )
    with pytest.raises(FileNotFoundError):
        store.movements(3)


def test_interrupted_refresh_is_atomic_and_retryable(spark, store):
    corrections = table(spark, "visit_corrections", [make_correction(1, 4, 0, [])])
    with stopping_before_commit("editions"):
        store.refresh(corrections)
    assert list(store.editions()) == [0]
    assert_rows(
        store.refresh(corrections).where("movement <> 'same'"), [(4,)], ["provider_id"]
    )
    with pytest.raises(FileExistsError):
        store.create(make_claims_df(spark, []))


def test_refresh_raises_before_store_is_created(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RankingStore(spark, str(tmp_path)).refresh(
            table(spark, "visit_corrections", [])
        )
