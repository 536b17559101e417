"""Each query against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import normalise
from surveyframe.plans import descriptive, evaluation, forecasting, histories, modelling, populations, quality

TABLES = ("survey_extract_a", "survey_extract_b", "variable_map", "region_lookup", "code_labels")

CASES = {
    "age_band_counts": (descriptive.age_band_counts, descriptive.AGE_BAND_COUNTS_SQL),
    "annual_employment_rate": (descriptive.annual_employment_rate, descriptive.ANNUAL_EMPLOYMENT_RATE_SQL),
    "weighted_annual_employment_rate": (
        descriptive.weighted_annual_employment_rate,
        descriptive.WEIGHTED_ANNUAL_EMPLOYMENT_RATE_SQL,
    ),
    "employment_rate_by_region_year": (
        descriptive.employment_rate_by_region_year,
        descriptive.EMPLOYMENT_RATE_BY_REGION_YEAR_SQL,
    ),
    "weighted_employment_rate_by_region_year": (
        descriptive.weighted_employment_rate_by_region_year,
        descriptive.WEIGHTED_EMPLOYMENT_RATE_BY_REGION_YEAR_SQL,
    ),
    "regional_monthly_rates": (descriptive.regional_monthly_rates, descriptive.REGIONAL_MONTHLY_RATES_SQL),
    "weighted_regional_monthly_rates": (
        descriptive.weighted_regional_monthly_rates,
        descriptive.WEIGHTED_REGIONAL_MONTHLY_RATES_SQL,
    ),
    "monthly_employment_rate": (descriptive.monthly_employment_rate, descriptive.MONTHLY_EMPLOYMENT_RATE_SQL),
    "status_share_by_year": (descriptive.status_share_by_year, descriptive.STATUS_SHARE_BY_YEAR_SQL),
    "weighted_status_share_by_year": (
        descriptive.weighted_status_share_by_year,
        descriptive.WEIGHTED_STATUS_SHARE_BY_YEAR_SQL,
    ),
    "top_outcome_share_by_year": (descriptive.top_outcome_share_by_year, descriptive.TOP_OUTCOME_SHARE_BY_YEAR_SQL),
    "employment_class_balance": (descriptive.employment_class_balance, descriptive.EMPLOYMENT_CLASS_BALANCE_SQL),
    "numeric_summary": (descriptive.numeric_summary, descriptive.NUMERIC_SUMMARY_SQL),
    "pay_trim_bounds": (descriptive.pay_trim_bounds, descriptive.PAY_TRIM_BOUNDS_SQL),
    "hashed_sample": (descriptive.hashed_sample, descriptive.HASHED_SAMPLE_SQL),
    "pay_correlation_matrix": (descriptive.pay_correlation_matrix, descriptive.PAY_CORRELATION_MATRIX_SQL),
    "age_histogram": (descriptive.age_histogram, descriptive.AGE_HISTOGRAM_SQL),
    "baseline_employment_scores": (evaluation.baseline_employment_scores, evaluation.BASELINE_EMPLOYMENT_SCORES_SQL),
    "baseline_confusion_matrix": (evaluation.baseline_confusion_matrix, evaluation.BASELINE_CONFUSION_MATRIX_SQL),
    "baseline_classification_metrics": (
        evaluation.baseline_classification_metrics,
        evaluation.BASELINE_CLASSIFICATION_METRICS_SQL,
    ),
    "baseline_class_report": (evaluation.baseline_class_report, evaluation.BASELINE_CLASS_REPORT_SQL),
    "baseline_roc_auc": (evaluation.baseline_roc_auc, evaluation.BASELINE_ROC_AUC_SQL),
    "baseline_roc_curve": (evaluation.baseline_roc_curve, evaluation.BASELINE_ROC_CURVE_SQL),
    "calibration_by_year": (evaluation.calibration_by_year, evaluation.CALIBRATION_BY_YEAR_SQL),
    "error_rate_by_year": (evaluation.error_rate_by_year, evaluation.ERROR_RATE_BY_YEAR_SQL),
    "baseline_pay_metrics": (evaluation.baseline_pay_metrics, evaluation.BASELINE_PAY_METRICS_SQL),
    "column_missingness": (quality.column_missingness, quality.COLUMN_MISSINGNESS_SQL),
    "variable_selection": (quality.variable_selection, quality.VARIABLE_SELECTION_SQL),
    "column_coverage": (quality.column_coverage, quality.COLUMN_COVERAGE_SQL),
    "code_value_counts": (quality.code_value_counts, quality.CODE_VALUE_COUNTS_SQL),
    "reference_dates": (quality.reference_dates, quality.REFERENCE_DATES_SQL),
    "forecast_calendar": (forecasting.forecast_calendar, forecasting.FORECAST_CALENDAR_SQL),
    "persistence_forecast": (forecasting.persistence_forecast, forecasting.PERSISTENCE_FORECAST_SQL),
    "persistence_backtest_mae": (forecasting.persistence_backtest_mae, forecasting.PERSISTENCE_BACKTEST_MAE_SQL),
    "gap_filled_region_series": (forecasting.gap_filled_region_series, forecasting.GAP_FILLED_REGION_SERIES_SQL),
    "time_split_counts": (modelling.time_split_counts, modelling.TIME_SPLIT_COUNTS_SQL),
    "standardisation_parameters": (modelling.standardisation_parameters, modelling.STANDARDISATION_PARAMETERS_SQL),
    "training_fill_values": (modelling.training_fill_values, modelling.TRAINING_FILL_VALUES_SQL),
    "one_hot_vocabulary": (modelling.one_hot_vocabulary, modelling.ONE_HOT_VOCABULARY_SQL),
    "region_year_rate_pivot": (descriptive.region_year_rate_pivot, descriptive.REGION_YEAR_RATE_PIVOT_SQL),
    "pay_tail_diagnostics": (descriptive.pay_tail_diagnostics, descriptive.PAY_TAIL_DIAGNOSTICS_SQL),
    "trimmed_pay_histogram": (descriptive.trimmed_pay_histogram, descriptive.TRIMMED_PAY_HISTOGRAM_SQL),
    "pay_box_stats": (descriptive.pay_box_stats, descriptive.PAY_BOX_STATS_SQL),
    "age_density_curve": (descriptive.age_density_curve, descriptive.AGE_DENSITY_CURVE_SQL),
    "calibration_by_age_band": (evaluation.calibration_by_age_band, evaluation.CALIBRATION_BY_AGE_BAND_SQL),
    "prepare_core": (quality.prepare_core, quality.PREPARE_CORE_SQL),
    "weighted_pay_quantiles_by_region": (
        populations.weighted_pay_quantiles_by_region,
        populations.WEIGHTED_PAY_QUANTILES_BY_REGION_SQL,
    ),
    "pandemic_impact_study": (populations.pandemic_impact_study, populations.PANDEMIC_IMPACT_STUDY_SQL),
    "status_transitions": (populations.status_transitions, populations.STATUS_TRANSITIONS_SQL),
    "lowest_employment_areas": (populations.lowest_employment_areas, populations.LOWEST_EMPLOYMENT_AREAS_SQL),
    "status_year_pivot": (populations.status_year_pivot, populations.STATUS_YEAR_PIVOT_SQL),
    "structural_missingness": (populations.structural_missingness, populations.STRUCTURAL_MISSINGNESS_SQL),
    "link_respondents": (histories.link_respondents, histories.LINK_RESPONDENTS_SQL),
    "area_code_successors": (histories.area_code_successors, histories.AREA_CODE_SUCCESSORS_SQL),
    "area_employment_changes": (histories.area_employment_changes, histories.AREA_EMPLOYMENT_CHANGES_SQL),
    "numeric_parse_failures": (quality.numeric_parse_failures, quality.NUMERIC_PARSE_FAILURES_SQL),
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    query, sql = CASES[name]
    df = query(spark, folder)
    got = normalise(df.collect())
    rel = _duck(folder).sql(sql)
    want = normalise(rel.fetchall())
    assert df.columns == rel.columns
    assert len(got) == len(want)
    assert got == want
