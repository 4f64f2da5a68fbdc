import pytest

from claimsieve.operators.retraction import AdditiveMeasures, to_changelog
from tests.support import assert_rows, frame, to_decimal

SCHEMA = "code string, n bigint, paid decimal(28,2), rate double"
RATE_SUMS = AdditiveMeasures("n", ["paid"], {"rate": ("paid", "n")})


def make_sums_df(spark, *groups):
    return frame(
        spark, [(code, n, to_decimal(paid), None) for code, n, paid in groups], SCHEMA
    )


def test_patch_upserts_groups_and_deletes_only_on_zero_count(spark):
    large_amount = "9" * 24
    stored_df = make_sums_df(
        spark, ("A", 2, 10), ("B", 1, 5), (None, 3, 9), ("C", 2, f"{large_amount}.01")
    )
    retracted_df = make_sums_df(
        spark, ("B", 1, 5), (None, 1, 9), ("C", 1, large_amount)
    )
    patched_df = RATE_SUMS.patch(
        stored_df, to_changelog(retracted_df, make_sums_df(spark, ("D", 1, -4)))
    )
    expected = [
        ("A", 2, to_decimal(10), 5.0),
        (None, 2, to_decimal(0), 0.0),
        ("D", 1, to_decimal(-4), -4.0),
    ]
    assert_rows(patched_df, [*expected, ("C", 1, to_decimal("0.01"), 0.01)])
    assert patched_df.dtypes == stored_df.dtypes


def test_patch_raises_when_retractions_exceed_stored_count(spark):
    changelog_df = to_changelog(make_sums_df(spark, ("A", 2, 10)), make_sums_df(spark))
    with pytest.raises(Exception, match="More n were retracted"):
        RATE_SUMS.patch(make_sums_df(spark, ("A", 1, 5)), changelog_df).collect()


def test_patch_rejects_double_sum_columns(spark):
    empty_df = make_sums_df(spark)
    with pytest.raises(TypeError, match="rate is a double"):
        AdditiveMeasures("n", ["rate"]).patch(
            empty_df, to_changelog(empty_df, empty_df)
        )
