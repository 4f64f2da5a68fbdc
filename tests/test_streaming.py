"""Test that streaming results match batch results for any input order, batching or restart."""

import datetime as dt
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimsieve import run_detectors
from claimsieve.features.rollups import MonthlyRollup
from claimsieve.schemas import CSV_HEADERS
from claimsieve.sources.tables import stream_table
from claimsieve.streaming import queries
from claimsieve.streaming.loading import DeliveryLoader
from tests.support import (
    MONDAY,
    SATURDAY,
    add_parquet_file,
    assert_rows,
    configured,
    day,
    claim_line,
    recorded_plans,
    stopping_before_commit,
    table,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def test_lines_are_buffered_until_header_arrives_and_deduplicated(spark, tmp_path):
    def make_file_row(line_no, text):
        return 1, line_no, dt.datetime(2017, 1, 1), text

    header = make_file_row(0, ",".join(CSV_HEADERS.values()))
    claim = make_file_row(1, f"1,1,A1,10,{MONDAY},{MONDAY},1,Provider")
    loader = DeliveryLoader(spark, f"{tmp_path}/out")

    def run_stream():
        stream_df = stream_table(spark, str(tmp_path), "claim_files", files_per_batch=1)
        return loader.follow(stream_df).finish()

    add_parquet_file(tmp_path, "claim_files", [claim, make_file_row(2, "cut off")])
    assert_rows(run_stream(), [])
    assert_rows(loader.waiting(), [(1,), (2,)], ["line_no"])

    for lines in ([header, claim], [], [header, claim]):
        add_parquet_file(tmp_path, "claim_files", lines)
    assert_rows(run_stream(), [(1, 1, *claim_line())])
    assert_rows(loader.rejected.read(), [(1, 2, "cut off", "bad_shape")])
    assert_rows(loader.waiting(), [])


def test_late_line_scans_only_batches_containing_its_file(spark, tmp_path):
    def load_lines(batch_id, file_ids, line_no, text):
        lines = [
            (file_id, line_no, dt.datetime(2017, 1, 1), text) for file_id in file_ids
        ]
        loader.load_batch(table(spark, "claim_files", lines), batch_id)

    loader = DeliveryLoader(spark, str(tmp_path))
    for batch_id in range(3):
        load_lines(
            batch_id, [batch_id, 100 - batch_id], 0, ",".join(CSV_HEADERS.values())
        )
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": 2000}
    ), recorded_plans() as plans:
        load_lines(3, [99], 1, f"1,1,A1,10,{MONDAY},{MONDAY},1,Provider")
    assert set(re.findall(r"received/v0*(\d)-", "".join(plans))) == {"1", "3"}
    assert_rows(loader.claims.read(), [(99, 1, *claim_line())])


def test_detectors_filter_monthly_rollup_by_year(spark, tmp_path, caplog):
    add_parquet_file(
        tmp_path,
        "claims",
        [claim_line(1, treated=SATURDAY), claim_line(2, treated="2017-01-07")],
    )
    rollup = MonthlyRollup(queries.stream_provider_months(spark, str(tmp_path)))
    hits_df = run_detectors(
        rollup, {"weekends": {"weight": 1, "mode": "all"}}, year=2017
    )
    assert_rows(hits_df, [(2, 1, 10)], ["provider_id", "score", "monetary"])
    assert "None of the holidays lies in 2017" in caplog.text
    with pytest.raises(ValueError, match="other holidays"):
        rollup.by_month(["2017-01-01"])


def test_combination_alert_is_emitted_once_when_second_code_arrives(spark, tmp_path):
    alert_rows = [(1, 1, day(MONDAY), 34)]
    for code, expected in [("I1", []), ("H1", alert_rows), ("I1", alert_rows)]:
        add_parquet_file(tmp_path, "claims", [claim_line(code=code)])
        with recorded_plans() as plans:
            alerts_df = queries.stream_combination_alerts(
                spark, str(tmp_path), f"{tmp_path}/out"
            )
        assert_rows(alerts_df, expected)
        assert plans and "FileScan" not in "".join(plans)


def test_out_of_order_treatment_updates_first_excess_date(spark, tmp_path):
    for months, expected in [
        ((5, 6, 7), (3, day("2016-07-01"), 23)),
        ((1, 5), (4, day("2016-06-01"), 46)),
    ]:
        add_parquet_file(
            tmp_path,
            "claims",
            [claim_line(code="B1", treated=f"2016-0{month}-01") for month in months],
        )
        assert_rows(
            queries.stream_periodic_alerts(spark, str(tmp_path), f"{tmp_path}/out"),
            [(1, 1, *expected)],
        )


def test_rate_thresholds_stay_fixed_across_batches_and_restarts(spark, tmp_path):
    def run_stream():
        return queries.stream_rate_alerts(spark, str(tmp_path), f"{tmp_path}/out")

    add_parquet_file(tmp_path, "tariff", [("C1", None)])
    add_parquet_file(
        tmp_path,
        "claims",
        [claim_line(code="C1", paid=paid) for paid in (10, 20, 30, 40, 100)],
    )
    assert_rows(run_stream(), [(100, 70)], ["paid_amt", "upper_limit"])

    add_parquet_file(
        tmp_path,
        "claims",
        [claim_line(code="C1", paid=paid) for paid in (70, "70.01", 900, 900)]
        + [claim_line(paid=900)],
    )
    with stopping_before_commit("table"):
        run_stream()
    assert_rows(
        run_stream().selectExpr("double(paid_amt)", "upper_limit"),
        [(paid, 70) for paid in (70.01, 100, 900, 900)],
    )
