import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from claimsieve.detectors.outliers import declared_costs
from claimsieve.features.lines import pair_counts, periodic_counts
from claimsieve.features.rollups import month_totals
from claimsieve.functions.dates import HOLIDAYS
from claimsieve.functions.numbers import total, total_paid
from claimsieve.plans.queries import baseline_scoring
from claimsieve.plans.summaries import SUMMARY_MEASURES, CachedSummaries
from claimsieve.schemas import CSV_HEADERS
from claimsieve.session import MAX_BROADCAST_BYTES
from tests.support import (
    MONDAY,
    SATURDAY,
    add_parquet_file,
    assert_rows,
    make_claims_df,
    configured,
    claim_line,
    recorded_plans,
    collect_rows,
)

EXISTING_LINES = [
    *(claim_line(i % 5, i, paid=i % 7) for i in range(10, 400)),
    claim_line(1, 1, "H1"),
    *(claim_line(2, 2, "B1", treated=treated) for treated in (MONDAY, SATURDAY)),
    claim_line(3, 3, paid=None),
    claim_line(3, None, specialism=None),
    claim_line(None, 3),
]
NEW_LINES = [
    *(claim_line(i % 5, i, "C1", -2.5, SATURDAY) for i in range(375, 425)),
    *[claim_line(1, 1, "I1", specialism=2)] * 2,
    *(claim_line(2, 2, "B2", treated=treated) for treated in (MONDAY, "2016-07-01")),
    claim_line(3, 3),
    claim_line(3, None, specialism=None),
    claim_line(None, 3),
    claim_line(9, 9, None, treated=None),
]


@pytest.mark.parametrize(
    "limit, added",
    [
        (10**6, NEW_LINES),
        (40, NEW_LINES),
        (-1, NEW_LINES),
        (10**6, NEW_LINES + EXISTING_LINES),
    ],
)
def test_incremental_summaries_match_full_recompute(spark, limit, added):
    summary_args = {
        month_totals: [HOLIDAYS],
        declared_costs: [["overall", "specialism"]],
    }
    with configured(spark, {MAX_BROADCAST_BYTES: limit}):
        merged = CachedSummaries(make_claims_df(spark, EXISTING_LINES)).plus(
            make_claims_df(spark, added)
        )
        assert_rows(merged.summary(pair_counts), [(1, 1)])
        assert_rows(merged.summary(periodic_counts), [(2, 1)])
        for summarize in SUMMARY_MEASURES:
            actual_df = merged.summary(summarize, *summary_args.get(summarize, ()))
            expected_df = summarize(
                make_claims_df(spark, EXISTING_LINES + added),
                *summary_args.get(summarize, ()),
            )
            assert actual_df.dtypes == expected_df.dtypes
            assert_rows(actual_df, collect_rows(expected_df))


def test_baseline_fitting_and_scoring_share_claim_aggregations(spark, tmp_path):
    csv_lines = [
        ",".join(CSV_HEADERS.values()),
        f"1,1,I1,10.00,{MONDAY},{MONDAY},1,Provider",
    ]
    exported_at = dt.datetime(2017, 1, 1)
    add_parquet_file(tmp_path, "claims", EXISTING_LINES)
    add_parquet_file(
        tmp_path,
        "claim_files",
        [(1, line_no, exported_at, text) for line_no, text in enumerate(csv_lines)],
    )
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ), recorded_plans() as plans:
        ranking_df = baseline_scoring(spark, str(tmp_path), f"{tmp_path}/out")
    assert ranking_df.where("provider_id = 1").first().monetary >= 34
    # One scan for each of the five summaries, plus one to look up the claim histories
    # affected by the delivery.
    assert len(re.findall(r"FileScan parquet .*claims\.parquet", "".join(plans))) == 6


def test_total_paid_is_exact_for_any_magnitude_and_sign(spark):
    magnitudes = [
        "0.01",
        "999999.99",
        "1000000.00",
        "1000000.01",
        "9999999999999999.99",
    ]
    amounts = [None, *magnitudes, *(f"-{magnitude}" for magnitude in magnitudes)]
    groups = [(first, second, second) for first in amounts for second in amounts]
    rows = [
        claim_line(provider_id, i, paid=group[i])
        for provider_id, group in enumerate(groups)
        for i in range(3)
    ]
    claims_df = make_claims_df(spark, rows)
    member_filter = F.col("member_id") > 0
    grouped = claims_df.groupBy("provider_id")
    actual_df = grouped.agg(total_paid(claims_df), total_paid(claims_df, member_filter))
    expected_df = grouped.agg(
        total("paid_amt"), total(F.when(member_filter, F.col("paid_amt")))
    )
    assert sorted(collect_rows(actual_df)) == sorted(collect_rows(expected_df))
