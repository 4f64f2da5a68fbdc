import pytest
from claimsieve.detectors.settings import get_standard_settings
from claimsieve.plans.baseline import learn_baseline, score_against_baseline
from claimsieve.sources.tables import read_table
from tests.support import assert_rows, make_claims_df, claim_line


def test_scoring_handles_values_at_threshold_and_missing_baseline_stats(
    spark, tmp_path, either_size
):
    # Costs of 0.1 and 4.1 give a threshold of 3.7. No baseline provider bills the forbidden pair.
    settings = get_standard_settings("costs", "combination")
    path = f"{tmp_path}/baseline"
    learn_baseline(
        make_claims_df(spark, [claim_line(1, paid=0.1), claim_line(2, paid=4.1)]),
        path,
        settings,
    )
    lines = [
        claim_line(3, paid=3.7),
        claim_line(4, paid=4.5),
        claim_line(5, paid=99, specialism=2),
    ]
    lines += [claim_line(6, code=code, paid=1) for code in ("H1", "I1")]
    ranking_df = score_against_baseline(
        path, make_claims_df(spark, lines), str(tmp_path)
    )
    assert_rows(ranking_df, [(4, 0.5, 0.8, 1, 180.0, 2), (6, None, 34.0, 1, 3420.0, 1)])


def test_rejects_learned_peer_groups_and_missing_baseline(spark, tmp_path):
    learned_settings = {"costs": {"weight": 1, "grouping": "learned", "rule": "p90"}}
    with pytest.raises(ValueError, match="declared peer groups"):
        learn_baseline(make_claims_df(spark, []), str(tmp_path), learned_settings)
    with pytest.raises(FileNotFoundError):
        score_against_baseline(str(tmp_path), make_claims_df(spark, []), str(tmp_path))
