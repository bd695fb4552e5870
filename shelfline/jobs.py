"""Every job of the library by name, for the command line and for tests.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; it reads
the Parquet tables ``<tables_dir>/<name>.parquet``.
"""

from shelfline.operators import audit, bookmarks, conform, extract, tables
from shelfline.plans import (
    cleaning, comparisons, dates_jobs, departments, ingest, markup, polling, product_history, publishing, quality,
    reports, saved_extracts, typed_history,
)
from shelfline.sources import pages, responses, staged
from shelfline.streaming import jobs as streaming

JOBS = {
    "extract_dimensions": cleaning.extract_dimensions_job,
    "extract_size_text": cleaning.extract_size_text_job,
    "parse_sizes": cleaning.parse_sizes_job,
    "split_size_label": cleaning.split_size_label_job,
    "extract_pack_text": cleaning.extract_pack_text_job,
    "evaluate_pack_count": cleaning.evaluate_pack_count_job,
    "tidy_pack_text": cleaning.tidy_pack_text_job,
    "canonical_units": cleaning.canonical_units_job,
    "drop_failed_sizes": cleaning.drop_failed_sizes_job,
    "strip_attributes": cleaning.strip_attributes_job,
    "explode_cards": extract.explode_cards_job,
    "extract_cards_fallback": extract.extract_cards_fallback_job,
    "extract_cards_promo": extract.extract_cards_promo_job,
    "extract_cards_simple": extract.extract_cards_simple_job,
    "expand_variants": extract.expand_variants_job,
    "tag_categories": pages.tag_categories_job,
    "cut_pagination": pages.cut_pagination_job,
    "category_counts": audit.category_counts_job,
    "filter_live_responses": responses.filter_live_responses_job,
    "drop_unnamed": conform.drop_unnamed_job,
    "ingest_catalog": ingest.ingest_catalog_job,
    "clean_labelled_listings": cleaning.clean_labelled_listings_job,
    "clean_promo_listings": cleaning.clean_promo_listings_job,
    "clean_simple_listings": cleaning.clean_simple_listings_job,
    "replay_saved_extract": tables.replay_saved_extract_job,
    "resume_from_bookmark": bookmarks.resume_from_bookmark_job,
    "stream_ingest_pages": streaming.stream_ingest_pages_job,
    "load_audit": audit.load_audit_job,
    "tokenize_titles": cleaning.tokenize_titles_job,
    "build_match_key": cleaning.build_match_key_job,
    "stamp_ingestion": dates_jobs.stamp_ingestion_job,
    "convert_dates": dates_jobs.convert_dates_job,
    "expand_days": dates_jobs.expand_days_job,
    "backfill_windows": dates_jobs.backfill_windows_job,
    "backfill_windows_inclusive": dates_jobs.backfill_windows_inclusive_job,
    "map_departments": conform.map_departments_job,
    "read_context": bookmarks.read_context_job,
    "upsert_context": bookmarks.upsert_context_job,
    "scan_pages": pages.scan_pages_job,
    "scan_tsv": staged.scan_tsv_job,
    "scan_tsv_dir": staged.scan_tsv_dir_job,
    "scan_jsonl": staged.scan_jsonl_job,
    "stage_tsv": tables.stage_tsv_job,
    "sink_partitioned": tables.sink_partitioned_job,
    "load_replace": tables.load_replace_job,
    "union_batches": conform.union_batches_job,
    "dedup_snapshot": tables.dedup_snapshot_job,
    "next_file_version": audit.next_file_version_job,
    "order_by_ingestion": tables.order_by_ingestion_job,
    "column_drift": audit.column_drift_job,
    "price_changes": reports.price_changes_job,
    "latest_listing_per_product": reports.latest_listing_per_product_job,
    "department_price_summary": reports.department_price_summary_job,
    "private_label_share": reports.private_label_share_job,
    "cross_source_matches": reports.cross_source_matches_job,
    "discount_depth": reports.discount_depth_job,
    "normalize_missing": conform.normalize_missing_job,
    "coalesce_attributes": cleaning.coalesce_attributes_job,
    "project_source": cleaning.project_source_job,
    "normalize_columns": conform.normalize_columns_job,
    "strip_control_chars": conform.strip_control_chars_job,
    "flag_private_label": conform.flag_private_label_job,
    "clean_titles": cleaning.clean_titles_job,
    "fold_ascii": cleaning.fold_ascii_job,
    "protect_size_labels": cleaning.protect_size_labels_job,
    "parse_prices": cleaning.parse_prices_job,
    "unit_price_leaders": reports.unit_price_leaders_job,
    "product_churn": reports.product_churn_job,
    "load_coverage_gaps": reports.load_coverage_gaps_job,
    "approx_distinct_products": reports.approx_distinct_products_job,
    "approx_price_quantiles": reports.approx_price_quantiles_job,
    "stream_category_counts": streaming.stream_category_counts_job,
    "late_listing_report": audit.late_listing_report_job,
    "log_level_counts": staged.log_level_counts_job,
    "quarantine_stage_rows": audit.quarantine_stage_rows_job,
    "price_index": reports.price_index_job,
    "promo_runs": reports.promo_runs_job,
    "price_outliers": reports.price_outliers_job,
    "attribute_coverage": quality.attribute_coverage_job,
    "load_job_records": polling.load_job_records_job,
    "publish_source_tables": publishing.publish_source_tables_job,
    "ingest_report": ingest.ingest_report_job,
    "merge_backfills": dates_jobs.merge_backfills_job,
    "product_versions": product_history.product_versions_job,
    "check_sale_claims": product_history.check_sale_claims_job,
    "pack_price_consistency": product_history.pack_price_consistency_job,
    "link_similar_products": product_history.link_similar_products_job,
    "listing_gaps": comparisons.listing_gaps_job,
    "compare_retailer_prices": comparisons.compare_retailer_prices_job,
    "type_history": typed_history.type_history_job,
    "markup_drift": markup.markup_drift_job,
    "suggest_departments": departments.suggest_departments_job,
    "clean_saved_extracts": saved_extracts.clean_saved_extracts_job,
}
