"""Test predicate pushdown and column pruning in detectors, and scan reuse within a run."""

import re

import pytest

from claimsieve import detectors, run_detectors
from claimsieve.plans.overviews import summarize_claims
from claimsieve.sources.tables import read_table
from tests.support import assert_scalable, configured, get_physical_plan, recorded_plans


@pytest.fixture
def scans_of(spark, data_root):
    def collect_scans(job):
        with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            with recorded_plans() as plans:
                result = job(read_table(spark, str(data_root / "sf0.001"), "claims"))
            return re.findall(
                r"FileScan parquet .*", "".join([*plans, get_physical_plan(result)])
            )

    return collect_scans


@pytest.mark.parametrize(
    "detector, pushed_filter, n_columns",
    [
        (detectors.cost_per_member, "IsNotNull(prov_specialism)", 4),
        (detectors.combination_codes, "In(procedure_code, [H1,I1])", 4),
        (detectors.periodic_often, "StringStartsWith(procedure_code,B)", 4),
        (detectors.freely_billed, "StringStartsWith(procedure_code,F)", 4),
        (detectors.fraction_expensive, "IsNotNull(prov_specialism)", 4),
        (detectors.weekends_holidays, "IsNotNull(treatment_date)", 3),
        (detectors.rising_revenue, "IsNotNull(treatment_date)", 3),
        (detectors.seasonality, "IsNotNull(treatment_date)", 3),
    ],
)
def test_detector_scans_once_with_pushdown_and_column_pruning(
    scans_of, detector, pushed_filter, n_columns
):
    [scan] = scans_of(detector)
    assert pushed_filter in scan.partition("PushedFilters")[2]
    assert scan.partition("ReadSchema: ")[2].count(":") == n_columns


def test_nine_detectors_share_five_scans(scans_of):
    assert len(scans_of(run_detectors)) == 5


def test_standard_reports_share_three_scans(scans_of, tmp_path):
    scans = scans_of(lambda claims: summarize_claims(claims, str(tmp_path)))
    assert len([scan for scan in scans if "claims.parquet" in scan]) == 3


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM range(3) a CROSS JOIN range(3) b",
        "SELECT percentile(id, 0.5) FROM range(3)",
        "SELECT row_number() OVER (ORDER BY id) FROM range(3)",
        "SELECT max(id) OVER () FROM range(3)",
    ],
)
def test_assert_scalable_rejects_unscalable_plans(spark, sql):
    with pytest.raises(AssertionError):
        assert_scalable(get_physical_plan(spark.sql(sql)))
