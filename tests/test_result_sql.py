"""Each job against a plain-SQL statement of its result, run in DuckDB."""

from __future__ import annotations

import pytest

from pomona.plans import feature_quality as fq
from pomona.plans import inventory as inv
from pomona.plans import maintenance as mt
from pomona.plans import models
from pomona.plans import reduction as red
from pomona.streaming import arrivals, scaler_stats, upserts
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

CASES = {
    "scan_image_files": (inv.scan_image_files, inv.SCAN_IMAGE_FILES_SQL),
    "filter_by_glob": (inv.filter_by_glob, inv.FILTER_BY_GLOB_SQL),
    "scan_split": (inv.scan_split, inv.SCAN_SPLIT_SQL),
    "label_images_from_path": (inv.label_images_from_path, inv.LABEL_IMAGES_FROM_PATH_SQL),
    "file_inventory": (inv.file_inventory, inv.FILE_INVENTORY_SQL),
    "bucket_inventory_by_prefix": (inv.bucket_inventory_by_prefix, inv.BUCKET_INVENTORY_BY_PREFIX_SQL),
    "listing_reconciliation": (inv.listing_reconciliation, inv.LISTING_RECONCILIATION_SQL),
    "file_version_history": (inv.file_version_history, inv.FILE_VERSION_HISTORY_SQL),
    "label_distribution": (inv.label_distribution, inv.LABEL_DISTRIBUTION_SQL),
    "class_arrival_drift": (inv.class_arrival_drift, inv.CLASS_ARRIVAL_DRIFT_SQL),
    "exact_duplicate_images": (inv.exact_duplicate_images, inv.EXACT_DUPLICATE_IMAGES_SQL),
    "train_test_leakage": (inv.train_test_leakage, inv.TRAIN_TEST_LEAKAGE_SQL),
    "duplicate_image_members": (inv.duplicate_image_members, inv.DUPLICATE_IMAGE_MEMBERS_SQL),
    "skipped_files_report": (inv.skipped_files_report, inv.SKIPPED_FILES_REPORT_SQL),
    "count_distinct_labels": (inv.count_distinct_labels, inv.COUNT_DISTINCT_LABELS_SQL),
    "preview_labelled_paths": (inv.preview_labelled_paths, inv.PREVIEW_LABELLED_PATHS_SQL),
    "stage_row_counts": (inv.stage_row_counts, inv.STAGE_ROW_COUNTS_SQL),
    "url_parent_segment": (inv.url_parent_segment, inv.URL_PARENT_SEGMENT_SQL),
    "validate_feature_rows": (fq.validate_feature_rows, fq.VALIDATE_FEATURE_ROWS_SQL),
    "repeated_feature_paths": (fq.repeated_feature_paths, fq.REPEATED_FEATURE_PATHS_SQL),
    "feature_width_profile": (fq.feature_width_profile, fq.FEATURE_WIDTH_PROFILE_SQL),
    "feature_drift_by_week": (fq.feature_drift_by_week, fq.FEATURE_DRIFT_BY_WEEK_SQL),
    "extraction_backlog_by_day": (fq.extraction_backlog_by_day, fq.EXTRACTION_BACKLOG_BY_DAY_SQL),
    "model_tag_agreement": (fq.model_tag_agreement, fq.MODEL_TAG_AGREEMENT_SQL),
    "orphan_feature_rows": (fq.orphan_feature_rows, fq.ORPHAN_FEATURE_ROWS_SQL),
    "fit_feature_scaler": (red.fit_feature_scaler, red.FIT_FEATURE_SCALER_SQL),
    "feature_dimension_stats": (red.feature_dimension_stats, red.FEATURE_DIMENSION_STATS_SQL),
    "resume_feature_extraction": (mt.resume_feature_extraction, mt.RESUME_FEATURE_EXTRACTION_SQL),
    "upsert_feature_table": (mt.upsert_feature_table, mt.NEWEST_VALID_FEATURES_SQL),
    "stream_upsert_features": (upserts.stream_upsert_features, mt.NEWEST_VALID_FEATURES_SQL),
    "backbone_summary": (models.backbone_summary, models.BACKBONE_SUMMARY_SQL),
    "stream_label_arrivals": (arrivals.stream_label_arrivals, arrivals.STREAM_LABEL_ARRIVALS_SQL),
    "stream_scaler_statistics": (scaler_stats.stream_scaler_statistics, scaler_stats.STREAM_SCALER_STATISTICS_SQL),
}

# Queries whose tied choices (equal latest time, different rows) are free: only keys are compared.
KEY_ONLY = {"scan_image_files": 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, name, scale):
    job, sql = CASES[name]
    actual = job(spark, data_dir(scale)).collect()
    expected = duckdb_rows(scale, sql)
    if name in KEY_ONLY:
        n = KEY_ONLY[name]
        actual = [tuple(r)[:n] for r in actual]
        expected = [tuple(r)[:n] for r in expected]
    tol = 1e-5 if name in {"fit_feature_scaler", "stream_scaler_statistics", "feature_drift_by_week"} else 1e-6
    assert_same_rows(actual, expected, rel=tol, abs_tol=1e-7)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_images_within_five_percent(spark, scale):
    got = {r.label: r.distinct_images for r in inv.approx_distinct_images(spark, data_dir(scale)).collect()}
    sql = (
        f"WITH {inv.LISTED_FILES} SELECT label, count(DISTINCT md5(content)) FROM listed_files "
        "WHERE split = 'Training' GROUP BY label"
    )
    exact = dict(duckdb_rows(scale, sql))
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= 0.05 * n
