"""Reference SQL (DuckDB) per query name, over views named after the landed tables.

Each statement states what its query returns; tests run it next to the
Spark job and compare.  Catalogue statements start from the CTE ``cat``,
the catalogue with NaN read as null.
"""

from orbitlens.operators import cleaning, feed, quality, reconcile, reports, splits, topic, windows
from orbitlens.plans.catalogue import COLUMN_PROFILE_SQL
from orbitlens.plans.topic import APPROACH_RECORD_PROFILE_SQL
from orbitlens.sources.catalogue import CATALOGUE_NAN_AS_NULL_SQL
from orbitlens.sources.feed import FEED_FETCH_WINDOW_SQL


def _over_catalogue(sql: str) -> str:
    return f"WITH {CATALOGUE_NAN_AS_NULL_SQL} {sql}"


def _over_catalogue_cte(sql: str) -> str:
    return f"WITH {CATALOGUE_NAN_AS_NULL_SQL}, {sql}"


REFERENCE_SQL: dict[str, str] = {
    "catalogue_report_run": _over_catalogue(reports.LABELLED_CATALOGUE_SQL),
    "catalogue_exploration": _over_catalogue(reports.EXPLORATION_SELECTION_SQL),
    "catalogue_ingest": _over_catalogue("SELECT * FROM cat"),
    "catalogue_dedup": _over_catalogue(quality.CATALOGUE_DEDUP_SQL),
    "catalogue_validation": quality.CATALOGUE_QUARANTINE_SQL,
    "class_code_coverage": quality.CLASS_CODE_COVERAGE_SQL,
    "column_profile": _over_catalogue_cte(COLUMN_PROFILE_SQL),
    "catalogue_preview": _over_catalogue(reports.CATALOGUE_PREVIEW_SQL),
    "largest_asteroids": _over_catalogue(reports.LARGEST_ASTEROIDS_SQL),
    "pha_avg_h": _over_catalogue(reports.PHA_AVG_H_SQL),
    "neo_group_set": _over_catalogue(reports.NEO_GROUP_SET_SQL),
    "perh_dist": _over_catalogue(reports.PERH_DIST_SQL),
    "hazardous_asteroids": _over_catalogue(reports.HAZARDOUS_ASTEROIDS_SQL),
    "close_hazardous_asteroids": _over_catalogue(reports.CLOSE_HAZARDOUS_ASTEROIDS_SQL),
    "neo_share": _over_catalogue(reports.NEO_SHARE_SQL),
    "cleaning_loss": _over_catalogue(reports.CLEANING_LOSS_SQL),
    "class_summary": _over_catalogue(reports.CLASS_SUMMARY_SQL),
    "trailing_albedo_by_class": _over_catalogue(windows.TRAILING_ALBEDO_BY_CLASS_SQL),
    "trailing_albedo_global": _over_catalogue(windows.TRAILING_ALBEDO_GLOBAL_SQL),
    "classification_table": _over_catalogue(cleaning.CLASSIFICATION_TABLE_SQL),
    "clustering_table": _over_catalogue(cleaning.CLUSTERING_TABLE_SQL),
    "holdout_split": _over_catalogue(splits.HOLDOUT_SPLIT_SQL),
    "cv_folds": _over_catalogue(splits.CV_FOLDS_SQL),
    "visibility_features": _over_catalogue(splits.VISIBILITY_FEATURES_SQL),
    "feed_fetch_window": FEED_FETCH_WINDOW_SQL,
    "feed_objects": feed.FEED_OBJECTS_SQL,
    "approach_records": feed.APPROACH_RECORDS_SQL,
    "feed_page_quarantine": feed.FEED_PAGE_QUARANTINE_SQL,
    "approach_record_dedup": feed.APPROACH_RECORD_DEDUP_SQL,
    "daily_approach_summary": feed.DAILY_APPROACH_SUMMARY_SQL,
    "closest_approaches": feed.CLOSEST_APPROACHES_SQL,
    "approach_feed_publish": feed.APPROACH_FEED_PUBLISH_SQL,
    "approach_message_decode": topic.APPROACH_MESSAGE_DECODE_SQL,
    "approach_record_ingest": topic.APPROACH_RECORD_INGEST_SQL,
    "approach_topic_tail": topic.APPROACH_TOPIC_TAIL_SQL,
    "large_approach_stream": topic.LARGE_APPROACH_STREAM_SQL,
    "large_approach_window_job": topic.LARGE_APPROACH_WINDOW_SQL,
    "large_approach_sliding_avg": topic.LARGE_APPROACH_SLIDING_AVG_SQL,
    "large_approach_window_by_approach_time": topic.LARGE_APPROACH_WINDOW_BY_APPROACH_TIME_SQL,
    "large_approach_window_by_hazard": topic.LARGE_APPROACH_WINDOW_BY_HAZARD_SQL,
    "hazardous_approach_hourly": topic.HAZARDOUS_APPROACH_HOURLY_SQL,
    "object_latest_approach_upsert": topic.OBJECT_LATEST_APPROACH_SQL,
    "hot_object_counts": topic.HOT_OBJECT_COUNTS_SQL,
    "approach_record_profile": APPROACH_RECORD_PROFILE_SQL,
    "neo_class_consistency": quality.NEO_CLASS_CONSISTENCY_SQL,
    "orbit_class_summary": _over_catalogue(quality.ORBIT_CLASS_SUMMARY_SQL),
    "feed_fetch_lag": feed.FEED_FETCH_LAG_SQL,
    "feed_topic_reconciliation": (f"WITH {feed._FEED_CTES_SQL}, {topic.DECODED_MESSAGES_SQL}, "
                                  f"{reconcile.FEED_TOPIC_RECONCILIATION_BODY_SQL}"),
}
