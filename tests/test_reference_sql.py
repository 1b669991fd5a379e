"""Every query with reference SQL gives the same rows as that SQL run in DuckDB.

The queries run over the sf0.01 tables and over the ``odd`` copy, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark, same_rows
from starsmith.plans import queries as q
from starsmith.plans import reference_sql as sql

# Query name -> reference SQL.  Streaming jobs must end where the batch jobs do.
CASES = {
    "scan_football": sql.SCAN_FOOTBALL,
    "scan_medical": sql.SCAN_MEDICAL,
    "scan_social": sql.SCAN_SOCIAL,
    "latest_per_player": sql.LATEST_PER_PLAYER,
    "evaluate_player_ratings": sql.EVALUATE_PLAYER_RATINGS,
    "player_key_union": sql.PLAYER_KEY_UNION,
    "source_overlap_summary": sql.SOURCE_OVERLAP_SUMMARY,
    "upsert_player_records": sql.UPSERT_PLAYER_RECORDS,
    "sample_players": sql.SAMPLE_PLAYERS,
    "skill_overall": sql.SKILL_OVERALL,
    "social_influence_score": sql.SOCIAL_INFLUENCE_SCORE,
    "injuries_impact_score": sql.INJURIES_IMPACT_SCORE,
    "player_features": sql.PLAYER_FEATURES,
    "rate_all_players": sql.RATE_ALL_PLAYERS,
    "predicted_star_distribution": sql.PREDICTED_STAR_DISTRIBUTION,
    "league_star_summary": sql.LEAGUE_STAR_SUMMARY,
    "validate_messages": sql.VALIDATE_MESSAGES,
    "dedupe_messages": sql.DEDUPE_MESSAGES,
    "quarantine_messages": sql.QUARANTINE_MESSAGES,
    "ingest_messages": sql.INGEST_MESSAGES,
    "stream_ingest_messages": sql.INGEST_MESSAGES,
    "extract_inputs": sql.EXTRACT_INPUTS,
    "prepare_sessions": sql.PREPARE_SESSIONS,
    "stream_prepare_sessions": sql.PREPARE_SESSIONS,
    "latest_session_per_player": sql.LATEST_SESSION_PER_PLAYER,
    "history_duplicates": sql.HISTORY_DUPLICATES,
    "session_id_collisions": sql.SESSION_ID_COLLISIONS,
    "write_json": sql.WRITE_JSON,
    "assign_label": sql.ASSIGN_LABEL,
    "class_distribution": sql.CLASS_DISTRIBUTION,
    "class_balance": sql.CLASS_BALANCE,
    "feature_coverage": sql.FEATURE_COVERAGE,
    "coverage_report": sql.COVERAGE_REPORT,
    "split_learning_sets": sql.SPLIT_LEARNING_SETS,
    "labeled_learning_sets": sql.LABELED_LEARNING_SETS,
    "learning_set_sizes": sql.LEARNING_SET_SIZES,
    "class_balance_by_split": sql.CLASS_BALANCE_BY_SPLIT,
    "coverage_by_split": sql.COVERAGE_BY_SPLIT,
    "segregate_sessions": sql.SEGREGATE_SESSIONS,
    "stream_segregation": sql.SEGREGATE_SESSIONS,
    "select_best_model": sql.SELECT_BEST_MODEL,
    "attach_model": sql.ATTACH_MODEL,
    "predict_score": sql.PREDICT_SCORE,
    "predict_stars": sql.PREDICT_STARS,
    "score_sessions": sql.SCORE_SESSIONS,
    "label_vs_prediction": sql.LABEL_VS_PREDICTION,
    "stream_predictions": sql.STREAM_PREDICTIONS,
    "build_label_pairs": sql.BUILD_LABEL_PAIRS,
    "stream_label_pairs": sql.BUILD_LABEL_PAIRS,
    "expert_label_conflicts": sql.EXPERT_LABEL_CONFLICTS,
    "error_totals": sql.ERROR_TOTALS,
    "max_consecutive_errors": sql.MAX_CONSECUTIVE_ERRORS,
    "error_runs": sql.ERROR_RUNS,
    "acceptance_report": sql.ACCEPTANCE_REPORT,
    "evaluation_trajectory": sql.EVALUATION_TRAJECTORY,
    "confusion_matrix": sql.CONFUSION_MATRIX,
    "errors_by_player": sql.ERRORS_BY_PLAYER,
    "errors_by_expert": sql.ERRORS_BY_EXPERT,
    "evaluate_predictions": sql.EVALUATE_PREDICTIONS,
    "stream_evaluation": sql.ACCEPTANCE_REPORT,
    "messages_during_errors": sql.MESSAGES_DURING_ERRORS,
    "messages_per_hour": sql.MESSAGES_PER_HOUR,
    "message_bursts": sql.MESSAGE_BURSTS,
    "error_streak_alerts": sql.ERROR_STREAK_ALERTS,
    "best_players_by_league": sql.BEST_PLAYERS_BY_LEAGUE,
    "score_cube": sql.SCORE_CUBE,
    "unbeaten_players": sql.UNBEATEN_PLAYERS,
    "similar_players": sql.SIMILAR_PLAYERS,
    "feature_drift": sql.FEATURE_DRIFT,
}

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_dir)}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    got = rows_of_spark(getattr(q, name)(spark, path))
    want = rows_of_duck(con, CASES[name])
    assert same_rows(got, want), diff(got, want)
