"""Registry of the reference SQL (DuckDB dialect, tables as views under
their own names) stated beside each job, keyed by job name."""

from shelfline.operators import bookmarks, conform
from shelfline.plans import cleaning, comparisons, product_history, reports, typed_history

ORACLE_SQL = {
    "drop_unnamed": conform.DROP_UNNAMED_SQL,
    "union_batches": conform.UNION_BATCHES_SQL,
    "map_departments": conform.MAP_DEPARTMENTS_SQL,
    "flag_private_label": conform.FLAG_PRIVATE_LABEL_SQL,
    "normalize_columns": conform.NORMALIZE_COLUMNS_SQL,
    "product_versions": product_history.PRODUCT_VERSIONS_SQL,
    "check_sale_claims": product_history.CHECK_SALE_CLAIMS_SQL,
    "pack_price_consistency": product_history.PACK_PRICE_CONSISTENCY_SQL,
    "link_similar_products": product_history.LINK_SIMILAR_PRODUCTS_SQL,
    "listing_gaps": comparisons.LISTING_GAPS_SQL,
    "compare_retailer_prices": comparisons.COMPARE_RETAILER_PRICES_SQL,
    "type_history": typed_history.TYPE_HISTORY_SQL,
    "read_context": bookmarks.READ_CONTEXT_SQL,
    "upsert_context": bookmarks.UPSERT_CONTEXT_SQL,
    "resume_from_bookmark": bookmarks.RESUME_FROM_BOOKMARK_SQL,
    "parse_prices": cleaning.PARSE_PRICES_SQL,
    "price_changes": reports.PRICE_CHANGES_SQL,
    "latest_listing_per_product": reports.LATEST_LISTING_PER_PRODUCT_SQL,
    "department_price_summary": reports.DEPARTMENT_PRICE_SUMMARY_SQL,
    "private_label_share": reports.PRIVATE_LABEL_SHARE_SQL,
    "cross_source_matches": reports.CROSS_SOURCE_MATCHES_SQL,
    "discount_depth": reports.DISCOUNT_DEPTH_SQL,
    "unit_price_leaders": reports.UNIT_PRICE_LEADERS_SQL,
    "product_churn": reports.PRODUCT_CHURN_SQL,
    "load_coverage_gaps": reports.LOAD_COVERAGE_GAPS_SQL,
    "price_index": reports.PRICE_INDEX_SQL,
    "promo_runs": reports.PROMO_RUNS_SQL,
    "price_outliers": reports.PRICE_OUTLIERS_SQL,
}
