import json
import logging

import pyarrow.parquet as pq
import pytest

from claimsieve import STANDARD_SETTINGS, read_published, run_hybrid
from claimsieve.cli import main
from claimsieve.detectors.hits import MODELS
from claimsieve.plans.overviews import report_costs, summarize_claims
from claimsieve.plans.profiles import run_profiles
from claimsieve.plans.reruns import resume_run, rerun_detector, store_hit_list
from tests.support import (
    SATURDAY,
    add_parquet_file,
    assert_rows,
    make_claims_df,
    make_hits_df,
    claim_line,
    stopping_before_commit,
    table,
)

RULES = {"weekends": {"weight": 1, "mode": "all"}, "combination": {"weight": 1}}
LINES = [
    claim_line(1, code="H1"),
    claim_line(1, code="I1"),
    claim_line(2, paid=17, treated=SATURDAY),
    claim_line(3),
]
TOTALS = [(1, 1, 34, 1, 100), (2, 1, 17, 1, 80)]


def test_run_hybrid_publishes_hits_and_ranking_and_logs_top_suspects(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "claimsieve"):
        run_hybrid(
            spark, add_parquet_file(tmp_path, "claims", LINES), RULES, f"{tmp_path}/out"
        )
    assert read_published(spark, f"{tmp_path}/out/hits").count() == 2
    assert_rows(
        read_published(spark, f"{tmp_path}/out/ranking"),
        [(*TOTALS[0], 1), (*TOTALS[1], 2)],
    )
    assert (
        "Suspect 1: provider 1, total score 100.00, money at risk 34.00" in caplog.text
    )


def test_run_hybrid_rejects_invalid_settings_before_reading_claims(spark, tmp_path):
    with pytest.raises(ValueError, match="travel"):
        run_hybrid(
            spark, f"{tmp_path}/absent", {"travel": {"weight": 1}}, f"{tmp_path}/out"
        )
    assert not any(tmp_path.iterdir())


def test_resume_run_reruns_only_incomplete_or_stale_detectors(spark, tmp_path):
    claims_path = add_parquet_file(tmp_path, "claims", LINES)
    output_dir = tmp_path / "out"

    def count_attempts():
        return {name: len(list(output_dir.glob(f"hits/{name}-*/v*"))) for name in RULES}

    with stopping_before_commit("combination"):
        resume_run(spark, claims_path, RULES, str(output_dir))
    assert_rows(resume_run(spark, claims_path, RULES, str(output_dir)), TOTALS)
    assert count_attempts() == {"weekends": 1, "combination": 2}

    stricter_rules = {**RULES, "weekends": {"weight": 1, "mode": "too_many"}}
    assert_rows(
        resume_run(spark, claims_path, stricter_rules, str(output_dir)), TOTALS[:1]
    )
    assert count_attempts() == {"weekends": 2, "combination": 2}

    add_parquet_file(tmp_path, "claims", [claim_line(2, paid=17, treated=SATURDAY)])
    assert_rows(
        resume_run(spark, claims_path, RULES, str(output_dir)),
        [TOTALS[0], (2, 1, 34, 1, 100)],
    )


def test_rerun_detector_removes_stale_hits_when_new_result_is_empty(spark, tmp_path):
    other_hits = [(5, "costs per patient", float("inf"), 3.0, 1.0)] * 2
    store_hit_list(
        make_hits_df(spark, [(4, MODELS["costs"], 1.0, 9.0, 1.0), *other_hits]),
        str(tmp_path),
    )
    for _ in range(2):
        stored_hits = rerun_detector(
            make_claims_df(spark, [claim_line()]),
            "costs",
            STANDARD_SETTINGS["costs"],
            str(tmp_path),
        )
        assert_rows(stored_hits, [(5, "costs per patient", None, 3, 1)] * 2)
    assert_rows(read_published(spark, f"{tmp_path}/totals"), [(5, None, 6, 2, 60)])


@pytest.mark.parametrize("with_runnable", [True, False])
def test_profile_with_invalid_setting_is_reported_and_skipped(
    spark, tmp_path, with_runnable
):
    saved_settings = [
        ("draft", "combination", 1.0, None, None, None, None),
        ("draft", "weekends", 1.0, None, None, None, None),
    ]
    saved_settings += [
        ("mute", "combination", 0.0, "needless", None, None, 4)
    ] * with_runnable
    totals = run_profiles(
        make_claims_df(spark, LINES),
        table(spark, "detector_settings", saved_settings),
        str(tmp_path),
    )
    assert_rows(totals, [("mute", 1, None, 34, 1, 60)] * with_runnable)
    rejected = read_published(spark, f"{tmp_path}/refused")
    assert_rows(
        rejected,
        [("draft", "weekends", "bad_option")],
        ["profile_name", "detector", "verdict"],
    )


def test_summarize_claims_publishes_standard_reports(spark, tmp_path):
    assert_rows(
        summarize_claims(make_claims_df(spark, LINES), str(tmp_path)),
        [(4, 3, 1, 3)],
        ["n_lines", "n_providers", "n_members", "n_visits"],
    )
    row_counts = {
        path.name: read_published(spark, str(path)).count()
        for path in tmp_path.iterdir()
    }
    assert row_counts == {
        "size": 1,
        "members_per_provider": 50,
        "procedure_counts": 3,
        "daily_payments": 2,
        "weekly_payments": 1,
    }


def test_report_costs_applies_grouping_and_rule(spark, tmp_path, caplog):
    claims = make_claims_df(
        spark,
        [
            claim_line(paid, paid=paid, specialism=paid)
            for paid in (10, 20, 30, 40, 100)
        ],
    )
    with caplog.at_level(logging.INFO, "claimsieve"):
        report = report_costs(claims, str(tmp_path), grouping="overall", rule="iqr")
    assert_rows(report, [(0, 5, 10, 30, 70, 100, 1, 0.75, 0.75, 0.75, 30)])
    assert read_published(spark, f"{tmp_path}/provider_costs").count() == 5
    assert "1 providers flagged; scores run from 0.75 to 0.75" in caplog.text


def test_cli_lists_and_runs_named_queries(spark, tmp_path, capsys):
    main(["list"])
    assert "procedure_counts" in capsys.readouterr().out
    add_parquet_file(tmp_path, "claims", LINES)
    main(["query", "procedure_counts", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert_rows(
        read_published(spark, f"{tmp_path}/out/result"),
        [(1, "A", 2), (1, "H", 1), (1, "I", 1)],
    )


def test_cli_rejects_invalid_settings_file(tmp_path, capsys):
    (tmp_path / "bad.json").write_text(json.dumps({"costs": {"weight": 1}}))
    with pytest.raises(SystemExit):
        main(["rank", "claims", "out", "--settings", f"{tmp_path}/bad.json"])
    assert "missing grouping, rule" in capsys.readouterr().err
