"""Compare every query that has a SQL equivalent against DuckDB on the generated tables."""

import pytest

from chicane.operators.grouping import MAX_GROUP_ROWS_SETTING
from chicane.queries import (
    ensembles,
    ensembles_sql,
    features,
    features_sql,
    files,
    files_sql,
    laps,
    laps_sql,
    live,
    live_sql,
    preparation,
    preparation_sql,
    scores,
    scores_sql,
)
from tests.support import assert_same_table, data_dir, run_sql

SQL_BY_QUERY = {
    files.land_session_files: files_sql.FILE_CATALOGUE,
    files.select_session_columns: files_sql.COLUMN_REPORT,
    files.process_session_files: files_sql.FILE_FILL_REPORT,
    files.read_lap_files: files_sql.LAP_FILE_RECORDS,
    files.read_weather_files: files_sql.WEATHER_FILE_RECORDS,
    files.read_result_files: files_sql.RESULT_FILE_RECORDS,
    files.read_sheet_files: files_sql.SHEET_FILE_RECORDS,
    files.stitch_manifests: files_sql.GLOBAL_MANIFEST,
    files.season_coverage: files_sql.SEASON_COVERAGE,
    files.event_inputs: files_sql.EVENT_INPUTS,
    files.reconcile_manifest: files_sql.MANIFEST_RECONCILIATION,
    laps.clean_laps: laps_sql.CLEAN_LAPS,
    laps.driver_lookup: laps_sql.DRIVER_LOOKUP,
    laps.harmonize_lap_identity: laps_sql.LAP_IDENTITY,
    laps.valid_quali_laps: laps_sql.VALID_QUALI_LAPS,
    laps.race_lap_fences: laps_sql.RACE_LAP_FENCES,
    laps.valid_race_laps: laps_sql.VALID_RACE_LAPS,
    laps.lap_rejection_audit: laps_sql.LAP_REJECTION_AUDIT,
    laps.race_pace: laps_sql.RACE_PACE,
    laps.tyre_strategy: laps_sql.TYRE_STRATEGY,
    laps.race_features: laps_sql.RACE_FEATURES,
    laps.quali_features: laps_sql.QUALI_FEATURES,
    features.normalize_results: features_sql.NORMALIZED_RESULTS,
    features.weather_summary: features_sql.WEATHER_SUMMARY,
    features.impute_results: features_sql.IMPUTED_RESULTS,
    features.impute_laps: features_sql.IMPUTED_LAPS,
    features.impute_session_tables: features_sql.FILL_REPORT,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.features_after_imputation: features_sql.FEATURES_AFTER_IMPUTATION,
    features.pre_race_form: features_sql.PRE_RACE_FORM,
    preparation.normalize_entry_sheets: preparation_sql.NORMALIZED_SHEETS,
    preparation.align_entry_sheets: preparation_sql.ALIGNED_ENTRY_SHEETS,
    preparation.training_frame: preparation_sql.TRAINING_FRAME,
    preparation.feature_roles: preparation_sql.FEATURE_ROLES,
    preparation.grouped_split: preparation_sql.GROUPED_SPLIT,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.save_holdout: preparation_sql.HOLDOUT,
    preparation.fit_numeric_features: preparation_sql.NUMERIC_STATISTICS,
    preparation.fit_categorical_features: preparation_sql.CATEGORY_STATISTICS,
    preparation.drop_constant_features: preparation_sql.ENCODED_VARIANCES,
    preparation.model_matrix: preparation_sql.MODEL_MATRIX,
    scores.threshold_metrics: scores_sql.THRESHOLD_METRICS,
    scores.probability_losses: scores_sql.PROBABILITY_LOSSES,
    scores.ranking_metrics: scores_sql.RANKING_METRICS,
    scores.roc_curve: scores_sql.ROC_CURVE,
    scores.event_winner_ranks: scores_sql.WINNER_RANKS,
    scores.top_k_hit_rate: scores_sql.HIT_RATES,
    scores.score_leaderboard: scores_sql.SPLIT_LEADERBOARDS,
    scores.series_leaderboards: scores_sql.SERIES_LEADERBOARDS,
    scores.settle_live_picks: scores_sql.LIVE_HIT_RATES,
    ensembles.ensemble_weights: ensembles_sql.ENSEMBLE_WEIGHTS,
    ensembles.model_ranks: ensembles_sql.MODEL_RANKS,
    ensembles.minmax_scores: ensembles_sql.MINMAX_SCORES,
    ensembles.model_top_k: ensembles_sql.MODEL_PICKS,
    ensembles.ensemble_mean: ensembles_sql.MEAN_ENSEMBLE,
    ensembles.ensemble_weighted: ensembles_sql.WEIGHTED_ENSEMBLE,
    ensembles.ensemble_rank_fusion: ensembles_sql.RANK_FUSION_ENSEMBLE,
    ensembles.ensemble_top_k: ensembles_sql.ENSEMBLE_PICKS,
    ensembles.compare_ensemble_modes: ensembles_sql.MODE_HIT_RATES,
    ensembles.publish_event_reports: ensembles_sql.EVENT_REPORTS,
    live.stream_land_files: files_sql.FILE_CATALOGUE,
    live.stream_land_laps: live_sql.LANDED_LAP_COUNTS,
    live.stream_weather_summary: features_sql.WEATHER_SUMMARY,
    live.stream_quali_board: live_sql.QUALIFYING_BOARD,
    live.stream_race_pace: live_sql.CAR_RACE_PACE,
    live.stream_ensemble_picks: live_sql.WEIGHTED_PICKS,
    live.stream_model_metrics: live_sql.RUNNING_METRICS,
}

# Group size limits chosen so that each query has both normal groups and oversized ones to split.
MIXED_LIMITS = {
    laps.valid_quali_laps: 5,
    laps.lap_rejection_audit: 25,
    laps.race_features: 25,
    features.normalize_results: 13,
    features.impute_laps: 200,
    preparation.model_matrix: 20,
    scores.series_leaderboards: 20,
    ensembles.publish_event_reports: 60,
}


def query_name(query):
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=query_name)
def test_query_matches_reference_sql(spark, query):
    input_dir = data_dir("sf0.01")
    assert_same_table(query(spark, input_dir), run_sql(SQL_BY_QUERY[query], input_dir))


@pytest.mark.parametrize("query", MIXED_LIMITS, ids=query_name)
def test_query_matches_reference_sql_with_oversized_groups(spark, configure, query):
    configure(MAX_GROUP_ROWS_SETTING, MIXED_LIMITS[query])
    input_dir = data_dir("sf0.001")
    assert_same_table(query(spark, input_dir), run_sql(SQL_BY_QUERY[query], input_dir))
