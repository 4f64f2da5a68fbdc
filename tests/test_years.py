import datetime as dt
import re

import pytest

from claimsieve import STANDARD_SETTINGS
from claimsieve.functions.dates import YEARLY_HOLIDAYS, has_holiday_in
from claimsieve.plans.years import rank_years, run_yearly
from tests.support import (
    assert_rows,
    make_claims_df,
    claim_line,
)

ANY_OFF_DAY = {"weekends": {"weight": 1, "mode": "all"}}
RANK_COLUMNS = (
    "treatment_year",
    "provider_id",
    "risk_rank",
    "off_day_lines",
    "previous_rank",
)


def test_holidays_apply_per_year_and_previous_rank_is_null_after_gap(spark, tmp_path):
    # August 10 falls on a weekday in all of these years.
    amounts = {
        (2015, 1): 10,
        (2015, 2): 20,
        (2016, 1): 20,
        (2016, 3): 10,
        (2017, 2): 5,
        (2020, 2): 5,
    }
    lines = [
        claim_line(
            provider_id, paid=amounts[year, provider_id], treated=f"{year}-08-10"
        )
        for year, provider_id in amounts
    ]
    lines += [
        claim_line(3, paid=None, treated="2016-08-10"),
        claim_line(4, treated=None),
        claim_line(4),
        lines[0],
    ]
    ranking_df = rank_years(
        make_claims_df(spark, lines), ANY_OFF_DAY, YEARLY_HOLIDAYS, str(tmp_path)
    )
    expected = [(2015, 1, 1, 2, None), (2015, 2, 2, 1, None), (2016, 1, 1, 1, 1)]
    expected += [(2016, 3, 2, 1, None), (2017, 2, 1, 1, None), (2020, 2, 1, 1, None)]
    assert_rows(ranking_df, expected, RANK_COLUMNS)
    for table_name in ("hits", "ranking"):
        assert len(list(tmp_path.glob(f"{table_name}/v*/treatment_year=*"))) == 4


def test_year_without_holidays_is_scored_with_warning(spark, tmp_path, caplog):
    lines = [claim_line(1, treated="2016-08-10"), claim_line(2, treated="2017-08-10")]
    ranking_df = rank_years(
        make_claims_df(spark, lines), ANY_OFF_DAY, ["2016-08-10"], str(tmp_path)
    )
    assert_rows(ranking_df, [(2016, 1, 1, 1, None)], RANK_COLUMNS)
    assert re.findall(r"holidays lies in (\d+)", caplog.text) == ["2017"]


def test_has_holiday_in_supports_recurring_and_one_off_dates():
    holidays = ["--02-29", dt.date(2017, 1, 2)]
    years = [year for year in range(2015, 2021) if has_holiday_in(year, holidays)]
    assert years == [2016, 2017, 2020]


@pytest.mark.parametrize("holidays", [["--13-01"], ["12-25"], "2016-01-01"])
def test_invalid_holidays_raise_before_claims_are_read(spark, holidays):
    with pytest.raises(ValueError, match="holidays"):
        run_yearly(spark, "nowhere", STANDARD_SETTINGS, holidays, "nowhere")
