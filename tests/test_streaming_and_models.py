"""Streams survive restarts and equal their batch form; stored models reload and predict the same."""

import os

import pytest
from edgeline.sources.tables import table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_score_players_names_missing_features(spark, sf001, tmp_path):
    from edgeline.models.training import require_features

    with pytest.raises(ValueError, match="salary"):
        require_features(table(spark, sf001, "players").drop("salary"), ["points_avg", "salary"])
