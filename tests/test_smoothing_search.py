"""Tests that the smoothing search only needs to join matches to team records once."""

import pytest

from formbook.operators.target_encoding import TeamEncodings, with_team_records
from tests.support import assert_same_rows


@pytest.mark.parametrize("smoothing", [0, 30])
def test_prejoined_matches_get_same_encodings_without_join(spark, smoothing):
    team_exprs = [
        "string(nullif(id % 7, 0)) AS teams_home",
        "string(id DIV 9) AS teams_away",
    ]
    matches_df = spark.range(90).selectExpr(
        "id AS match_id", "int(id % 5 % 3) AS result", *team_exprs
    )
    train_df = matches_df.filter("match_id < 60")
    encodings = TeamEncodings.fit(train_df, smoothing=smoothing)
    encoded_df = encodings.apply(with_team_records(matches_df, train_df).checkpoint())
    assert "Join" not in encoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(encoded_df, encodings.apply(matches_df).select(encoded_df.columns))
