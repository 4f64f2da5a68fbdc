import datetime as dt

from claimsieve.billing.cycles import add_billing_due_date, add_next_batch_date
from claimsieve.billing.violations import find_code_rule_violations, repeated_billing
from claimsieve.reports import estimates, queries
from claimsieve.reports.activity import weekly_payments, working_calendar
from tests.support import (
    assert_rows,
    make_claims_df,
    configured,
    day,
    connect_duckdb,
    claim_line,
    to_decimal,
    collect_rows,
    table,
)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 1)


def count_shuffle_rows(df):
    """Return the number of rows written by each shuffle of a join-free query, in execution order."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    row_counts = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            row_counts.insert(0, node.longMetric("shuffleRecordsWritten").value())
        node = node.children().head()
    return row_counts


def test_repeated_billing_shuffles_unique_lines_only_once(spark):
    lines = [claim_line(member=member) for member in range(1000)]
    repeats_df = repeated_billing(make_claims_df(spark, [*lines, claim_line()]))
    _, *downstream_counts = count_shuffle_rows(repeats_df)
    assert 0 < sum(downstream_counts) < 50
    assert_rows(repeats_df, [(1, 1, 10, 1, 1 / 1001)])


def test_repeated_billing_counts_distinct_visits_and_excludes_invalid_lines(spark):
    # Synthetic invalid lines.
    invalid_lines = [
        claim_line(None),
        claim_line(member=None),
        claim_line(code=None),
        claim_line(treated=None),
    ]
    invalid_lines += [claim_line(paid=paid) for paid in (None, 0, -10)]
    duplicated_lines = [
        claim_line(),
        claim_line(code=""),
        claim_line(paid=11),
        claim_line(member=2),
        claim_line(treated="2016-05-02"),
    ]
    unique_lines = [claim_line(code="a1"), claim_line(member=3), claim_line(2)]
    repeats_df = repeated_billing(
        make_claims_df(spark, (invalid_lines + duplicated_lines) * 2 + unique_lines)
    )
    assert_rows(repeats_df, [(1, 5, 51, 3, 5 / 12)])
    assert_rows(repeated_billing(make_claims_df(spark, [])), [])


def test_next_batch_date_is_strictly_after_treatment_date(spark):
    batch_dates = ["2016-06-01", "2016-03-01", "2016-03-01", None]
    batches_df = table(
        spark, "billing_batches", [(1, day(date_str)) for date_str in batch_dates]
    )
    next_batch_by_date = {
        "2016-02-29": "2016-03-01",
        "2016-03-01": "2016-06-01",
        "2016-06-01": None,
        None: None,
    }
    result_df = add_next_batch_date(
        make_claims_df(
            spark, [claim_line(treated=date_str) for date_str in next_batch_by_date]
        ),
        batches_df,
    )
    assert_rows(
        result_df,
        [map(day, pair) for pair in next_batch_by_date.items()],
        ["treatment_date", "next_batch"],
    )


def test_due_date_for_each_billing_cycle(spark):
    cases = [
        ("month_end", 5, "2016-02-10", "2016-02-29"),
        ("week_end", None, "2016-01-01", "2016-01-01"),
        ("week_end", None, "2016-01-02", "2016-01-08"),
        ("lag", 30, "2016-12-15", "2017-01-14"),
        ("lag", None, "2016-12-15", None),
        ("batch", 5, "2016-12-15", None),
        ("Month_End", None, "2016-02-10", None),
    ]
    cycles_df = table(
        spark, "billing_cycles", [(i, *case[:2]) for i, case in enumerate(cases)]
    )
    claims_df = make_claims_df(
        spark, [claim_line(i, treated=case[2]) for i, case in enumerate(cases)]
    )
    result_df = add_billing_due_date(
        claims_df, cycles_df, table(spark, "billing_batches", [])
    )
    assert_rows(
        result_df,
        [(i, day(case[3])) for i, case in enumerate(cases)],
        ["provider_id", "due_date"],
    )


def test_rule_violations_count_each_visit_once_and_exclude_self_matches(spark):
    rules_df = table(
        spark,
        "code_rules",
        [(1, "A1", "A1", 0, 3, to_decimal(5)), (2, "A1", "B1", 2, 4, to_decimal(7))],
    )
    days_by_code = {"A1": [1, 1, 2, 9], "B1": [2, 3, 5, 6, 7]}
    lines = [
        claim_line(code=code, treated=f"2016-05-0{day_of_month}")
        for code in days_by_code
        for day_of_month in days_by_code[code]
    ]
    lines.append(claim_line(member=2, code="B1", treated="2016-05-04"))
    assert_rows(
        find_code_rule_violations(make_claims_df(spark, lines), rules_df),
        [(1, 1, 1, 1, 5), (2, 1, 3, 1, 21)],
    )


def test_weekly_payments_zero_fills_missing_weeks(spark):
    paid_by_date = {"2016-01-06": 1, "2016-01-07": 2, "2016-01-21": 4}
    weekly_df = weekly_payments(
        make_claims_df(
            spark,
            [
                claim_line(paid=paid_by_date[date_str], treated=date_str)
                for date_str in paid_by_date
            ],
        )
    )
    assert_rows(
        weekly_df,
        [
            (dt.date(2016, 1, end_day), total, total / 5)
            for end_day, total in [(6, 1), (13, 2), (20, 0), (27, 4)]
        ],
    )


def test_calendar_has_258_working_days_in_2016(spark):
    calendar_df = working_calendar(spark, dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    assert_rows(
        calendar_df.groupBy("is_working_day").count(), [(True, 258), (False, 108)]
    )


def test_approx_member_reach_is_close_to_exact_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT provider_id, span, count(*), count(DISTINCT member_id)
           FROM (SELECT *, unnest([strftime(treatment_date, '%Y-%m'), 'all']) AS span FROM claims)
           WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND treatment_date IS NOT NULL
           GROUP BY ALL"""
    )
    estimated = collect_rows(queries.approx_member_reach(spark, data_dir))
    for actual, expected in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3] and is_within_tolerance(
            actual[3], expected[3]
        )


def test_sketches_from_separate_batches_are_mergeable(spark):
    batch_dfs = [
        make_claims_df(spark, [claim_line(member=member) for member in members])
        for members in ((1, 2), (2, 3))
    ]
    first_df, second_df = map(estimates.monthly_member_sketches, batch_dfs)
    assert_rows(
        estimates.estimate_member_reach(first_df.union(second_df)),
        [(1, "2016-03", 4, 3), (1, "all", 4, 3)],
    )


def test_approx_cost_outliers_flags_about_ten_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT prov_specialism, provider_id, sum(paid_amt), count(DISTINCT member_id) FROM claims
           WHERE prov_specialism + provider_id + member_id IS NOT NULL AND paid_amt IS NOT NULL
           GROUP BY ALL"""
    )
    result_df = queries.approx_cost_outliers(spark, data_dir)
    for actual, expected in zip(
        sorted(collect_rows(result_df)), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:3] == expected[:3] and is_within_tolerance(
            actual[3], expected[3]
        )
    for _, group in result_df.toPandas().groupby("prov_specialism"):
        assert group.flagged.equals(group.approx_cost > group.approx_limit)
        assert abs(group.flagged.sum() - 0.1 * len(group)) <= 0.005 * len(group) + 1


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT prov_specialism, procedure_code, list(paid_amt ORDER BY paid_amt) FROM claims
           WHERE prov_specialism IS NOT NULL AND procedure_code IS NOT NULL AND paid_amt IS NOT NULL
           GROUP BY ALL"""
    )
    estimated = collect_rows(queries.approx_rate_quantiles(spark, data_dir))
    for actual, (*group_key, amounts) in zip(
        sorted(estimated), sorted(exact.fetchall()), strict=True
    ):
        n = len(amounts)
        rank_tolerance = 0.002 * len(amounts) + 1
        assert actual[:3] == (*group_key, n)
        for quantile, amount in zip(
            (0.25, 0.5, 0.75, 0.9, 0.95), actual[3:], strict=True
        ):
            n_below = amounts.index(amount)
            assert (
                n_below + 1 - rank_tolerance
                <= quantile * n
                <= n_below + amounts.count(amount) + rank_tolerance
            )


def test_approx_quantiles_preserve_decimal_precision_of_large_amounts(spark):
    low = to_decimal("-1234567890123456.78")
    high = to_decimal("9999999999999999.99")
    result_df = estimates.estimate_rate_quantiles(
        make_claims_df(spark, [claim_line(paid=low), claim_line(paid=high)]), [25, 95]
    )
    assert_rows(result_df, [(1, "A1", 2, low, high)])
