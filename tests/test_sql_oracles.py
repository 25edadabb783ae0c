"""Each job against the same result stated in SQL, on sf0.01 and on the odd tables."""

import pytest

from edgeline.plans import analysis_jobs as AJ
from edgeline.plans import cleaning_jobs as CJ
from edgeline.plans import evaluation_jobs as EJ
from edgeline.plans import market_jobs as MJ
from edgeline.plans import monitoring_jobs as MO
from edgeline.plans import profile_jobs as PJ
from edgeline.plans import report_jobs as RJ
from edgeline.plans import user_jobs as UJ
from edgeline.plans import player_jobs, settlement_jobs
from oracle import assert_same_rows

CASES = [
    (MJ.market_features, MJ.MARKET_FEATURES_SQL),
    (MJ.bet_evaluation, MJ.BET_EVALUATION_SQL),
    (MJ.bet_sensitivity, MJ.BET_SENSITIVITY_SQL),
    (MJ.market_kpis, MJ.MARKET_KPIS_SQL),
    (MJ.bet_rejects, MJ.BET_REJECTS_SQL),
    (UJ.user_engagement, UJ.USER_ENGAGEMENT_SQL),
    (UJ.user_financials, UJ.USER_FINANCIALS_SQL),
    (UJ.user_risk_rules, UJ.USER_RISK_RULES_SQL),
    (UJ.user_entry_stats, UJ.USER_ENTRY_STATS_SQL),
    (UJ.risk_kpis, UJ.RISK_KPIS_SQL),
    (UJ.zscore_anomalies, UJ.ZSCORE_ANOMALIES_SQL),
    (UJ.anomalous_users, UJ.ANOMALOUS_USERS_SQL),
    (RJ.top_players, RJ.TOP_PLAYERS_SQL),
    (RJ.top_value_players, RJ.TOP_VALUE_PLAYERS_SQL),
    (RJ.player_lookup, RJ.PLAYER_LOOKUP_SQL),
    (RJ.player_filter, RJ.PLAYER_FILTER_SQL),
    (RJ.player_facets, RJ.PLAYER_FACETS_SQL),
    (RJ.histogram, RJ.HISTOGRAM_SQL),
    (RJ.box_stats, RJ.BOX_STATS_SQL),
    (RJ.value_counts, RJ.VALUE_COUNTS_SQL),
    (RJ.preview, RJ.PREVIEW_SQL),
    (RJ.dataset_summary, RJ.DATASET_SUMMARY_SQL),
    (RJ.data_quality_summary, RJ.DATA_QUALITY_SUMMARY_SQL),
    (RJ.model_comparison, RJ.MODEL_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, job, sql):
    for d in (sf01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)



CASES2 = [
    (CJ.clean_table, CJ.CLEAN_TABLE_SQL),
    (CJ.dedupe, CJ.DEDUPE_SQL),
    (CJ.drop_sparse_columns, CJ.DROP_SPARSE_COLUMNS_SQL),
    (CJ.impute_numeric, CJ.IMPUTE_NUMERIC_SQL),
    (CJ.impute_categorical, CJ.IMPUTE_CATEGORICAL_SQL),
    (CJ.filter_outliers_iqr, CJ.FILTER_OUTLIERS_IQR_SQL),
    (CJ.filter_outliers_zscore, CJ.FILTER_OUTLIERS_ZSCORE_SQL),
    (CJ.datetime_features, CJ.DATETIME_FEATURES_SQL),
    (CJ.ratio_features, CJ.RATIO_FEATURES_SQL),
    (CJ.zscore_features, CJ.ZSCORE_FEATURES_SQL),
    (CJ.scale_standard, CJ.SCALE_STANDARD_SQL),
    (CJ.scale_minmax, CJ.SCALE_MINMAX_SQL),
    (CJ.encode_label, CJ.ENCODE_LABEL_SQL),
    (PJ.profile_overview, PJ.PROFILE_OVERVIEW_SQL),
    (PJ.profile_numeric, PJ.PROFILE_NUMERIC_SQL),
    (PJ.profile_categorical, PJ.PROFILE_CATEGORICAL_SQL),
    (PJ.profile_missing, PJ.PROFILE_MISSING_SQL),
    (PJ.profile_correlations, PJ.PROFILE_CORRELATIONS_SQL),
    (PJ.profile_high_correlations, PJ.PROFILE_HIGH_CORRELATIONS_SQL),
    (PJ.profile_distributions, PJ.PROFILE_DISTRIBUTIONS_SQL),
    (PJ.profile_outliers, PJ.PROFILE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES2, ids=[c[0].__name__ for c in CASES2])
def test_cleaning_and_profiles_match_sql(spark, sf01, odd_dir, job, sql):
    for d in (sf01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)



CASES3 = [
    (AJ.ts_decompose, AJ.TS_DECOMPOSE_SQL),
    (AJ.ts_autocorrelation, AJ.TS_AUTOCORRELATION_SQL),
    (AJ.ts_forecast, AJ.TS_FORECAST_SQL),
    (AJ.ts_summary, AJ.TS_SUMMARY_SQL),
    (EJ.eval_regression, EJ.EVAL_REGRESSION_SQL),
    (EJ.eval_roc_auc, EJ.EVAL_ROC_AUC_SQL),
    (EJ.eval_roc_curve, EJ.EVAL_ROC_CURVE_SQL),
    (EJ.eval_probabilistic, EJ.EVAL_PROBABILISTIC_SQL),
    (EJ.eval_profit_curve, EJ.EVAL_PROFIT_CURVE_SQL),
    (MO.drift_performance, MO.DRIFT_PERFORMANCE_SQL),
    (MO.alerts_filter, MO.ALERTS_FILTER_SQL),
    (MO.alerts_summary, MO.ALERTS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES3, ids=[c[0].__name__ for c in CASES3])
def test_analysis_matches_sql(spark, sf01, odd_dir, job, sql):
    for d in (sf01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


CASES4 = [
    (AJ.normality, AJ.NORMALITY_SQL),
    (player_jobs.player_game_features, player_jobs.PLAYER_GAME_FEATURES_SQL),
    (player_jobs.player_season_averages, player_jobs.PLAYER_SEASON_AVERAGES_SQL),
    (settlement_jobs.contest_settlement, settlement_jobs.CONTEST_SETTLEMENT_SQL),
    (settlement_jobs.user_profile_rebuild, settlement_jobs.USER_PROFILE_REBUILD_SQL),
    (settlement_jobs.bettor_ledger, settlement_jobs.BETTOR_LEDGER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES4, ids=[c[0].__name__ for c in CASES4])
def test_settlement_and_averages_match_sql(spark, sf01, odd_dir, job, sql):
    for d in (sf01, odd_dir):
        assert_same_rows(job(spark, d), d, sql)
