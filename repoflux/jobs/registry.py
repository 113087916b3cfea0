"""Every named query of the library, as a function of (spark, root)."""

from __future__ import annotations

from repoflux.jobs import (
    analytics,
    approx,
    bulk,
    deliveries,
    landing,
    metrics,
    models,
    profiles,
    streams,
    tables,
    trending,
)
from repoflux.streaming import landing as landing_stream

QUERIES = {
    "daily_repo_metrics": metrics.daily_repo_metrics,
    "language_summary": metrics.language_summary,
    "top_creators": metrics.top_creators,
    "clean_bulk_items": bulk.clean_bulk_items,
    "clean_whole_table": bulk.clean_whole_table,
    "page_outcomes": landing.page_outcomes,
    "landed_items": landing.landed_items,
    "fetch_audit": landing.fetch_audit,
    "retry_stats": landing.retry_stats,
    "landing_delay_by_day": landing.landing_delay_by_day,
    "capped_search_loss": landing.capped_search_loss,
    "window_coverage": landing.window_coverage,
    "items_outside_window": landing.items_outside_window,
    "sort_order_violations": landing.sort_order_violations,
    "cross_page_repeats": landing.cross_page_repeats,
    "landing_sessions": landing.landing_sessions,
    "landing_throughput_hourly": landing_stream.landing_throughput_hourly,
    "spike_days": analytics.spike_days,
    "star_percentiles_by_language": analytics.star_percentiles_by_language,
    "push_latency_by_language": analytics.push_latency_by_language,
    "owner_concentration": analytics.owner_concentration,
    "language_spelling_variants": analytics.language_spelling_variants,
    "repeated_descriptions": analytics.repeated_descriptions,
    "review_sample": analytics.review_sample,
    "star_history": analytics.star_history,
    "hourly_creation_profile": analytics.hourly_creation_profile,
    "repositories_integrity_check": analytics.repositories_integrity_check,
    "latest_repository_state": analytics.latest_repository_state,
    "cross_day_duplicates": analytics.cross_day_duplicates,
    "owner_renames": analytics.owner_renames,
    "monthly_language_share": analytics.monthly_language_share,
    "weekly_creation_trend": analytics.weekly_creation_trend,
    "rolling_7day_repos": analytics.rolling_7day_repos,
    "day_over_day_change": analytics.day_over_day_change,
    "cumulative_repos": analytics.cumulative_repos,
    "creator_activity": analytics.creator_activity,
    "top_languages_per_day": analytics.top_languages_per_day,
    "bulk_lateness_profile": analytics.bulk_lateness_profile,
    "quality_filter": bulk.quality_filter,
    "created_between": bulk.created_between,
    "newest_per_day": bulk.newest_per_day,
    "timestamp_check": bulk.timestamp_check,
    "union_item_sources": bulk.union_item_sources,
    "cleaning_audit": bulk.cleaning_audit,
    "size_imputation_report": bulk.size_imputation_report,
    "quarantine_rejected_items": bulk.quarantine_rejected_items,
    "reconcile_counts": landing.reconcile_counts,
    "days_without_data": landing.days_without_data,
    "backfill_repositories": tables.backfill_repositories,
    "load_bulk_items": tables.load_bulk_items,
    "full_load_and_refresh": tables.full_load_and_refresh,
    "resume_backfill_after_stop": tables.resume_backfill_after_stop,
    "daily_load_pages": tables.daily_load_pages,
    "daily_load_bulk_items": tables.daily_load_bulk_items,
    "create_metric_tables": tables.create_metric_tables,
    "refresh_metric_tables": tables.refresh_metric_tables,
    "incremental_daily_metrics": tables.incremental_daily_metrics,
    "export_repositories_to_database": tables.export_repositories_to_database,
    "publish_metrics_to_database": tables.publish_metrics_to_database,
    "upsert_current_repositories": tables.upsert_current_repositories,
    "compact_landing": tables.compact_landing,
    "quarantine_bad_pages": tables.quarantine_bad_pages,
    "stream_pages_to_repositories": streams.stream_pages_to_repositories,
    "stream_bulk_items": streams.stream_bulk_items,
    "stream_fetch_audit": streams.stream_fetch_audit,
    "approx_daily_creators": approx.approx_daily_creators,
    "approx_star_quantiles": approx.approx_star_quantiles,
    "approx_heavy_owners": approx.approx_heavy_owners,
    "approx_distinct_repos_by_month": approx.approx_distinct_repos_by_month,
    "owner_identity_components": approx.owner_identity_components,
    "predict_missing_language": models.predict_missing_language,
    "model_size_imputation": models.model_size_imputation,
    "forecast_daily_creations": models.forecast_daily_creations,
    "star_growth_regression": models.star_growth_regression,
    "quality_pass_rate_by_day": bulk.quality_pass_rate_by_day,
    "weekly_trending": trending.weekly_trending,
    "backfill_listed_days": deliveries.backfill_listed_days,
    "load_complete_days": deliveries.load_complete_days,
    "preview_bulk_reload": deliveries.preview_bulk_reload,
    "metrics_from_database": tables.metrics_from_database,
    "erase_owner_account": deliveries.erase_owner_account,
    "plan_followup_searches": tables.plan_followup_searches,
    "stream_landing_sessions": streams.stream_landing_sessions,
    "refresh_star_counts": profiles.refresh_star_counts,
    "repository_profiles": profiles.repository_profiles,
    "complete_star_series": profiles.complete_star_series,
    "monthly_root_entries": profiles.monthly_root_entries,
    "creation_totals": profiles.creation_totals,
}
