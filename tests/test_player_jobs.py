import pytest

from edgeline.plans import player_jobs as J
from oracle import assert_same_rows

CASES = [
    (J.best_value_players, J.BEST_VALUE_PLAYERS_SQL),
    (J.player_rolling, J.PLAYER_ROLLING_SQL),
    (J.player_consistency, J.PLAYER_CONSISTENCY_SQL),
    (J.player_trend, J.PLAYER_TREND_SQL),
    (J.player_value, J.PLAYER_VALUE_SQL),
    (J.player_ranks, J.PLAYER_RANKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, job, sql):
    for d in (sf01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_player_features_rows(spark, sf001):
    df = J.player_features(spark, sf001)
    lines = J.clean_lines(spark, sf001).count()
    assert df.count() == lines
    assert {"pts_rolling_3", "trend_5g", "value_score", "salary_tier", "position_rank", "overall_rank"} <= set(df.columns)
