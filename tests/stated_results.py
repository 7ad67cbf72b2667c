"""Map each job that has an exact expected result to its DuckDB reference SQL."""

from shelfmark.jobs import (
    cleaning,
    cleaning_sql,
    editing,
    editing_sql,
    loading,
    loading_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    querying,
    querying_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL_BY_JOB = {
    cleaning.clean_prices: cleaning_sql.CLEAN_PRICES,
    cleaning.split_stock: cleaning_sql.STOCK_AND_CONDITION,
    cleaning.extract_ratings: cleaning_sql.RATINGS,
    cleaning.clean_review_counts: cleaning_sql.REVIEW_COUNTS,
    cleaning.split_categories: cleaning_sql.CATEGORY_LEVELS,
    cleaning.clean_catalog: cleaning_sql.CLEAN_CATALOG,
    cleaning.explode_reviews: cleaning_sql.EXPLODED_REVIEWS,
    cleaning.split_review_fields: cleaning_sql.REVIEW_FIELDS,
    cleaning.validate_review_scores: cleaning_sql.REVIEW_SCORES,
    cleaning.parse_review_dates: cleaning_sql.REVIEW_DATES,
    cleaning.explode_offers: cleaning_sql.EXPLODED_OFFERS,
    loading.load_catalog: loading_sql.LOAD_TOTALS,
    loading.load_raw_export: loading_sql.ROWS_PER_RECORD,
    loading.read_catalog: loading_sql.GOOD_CSV_RECORDS,
    loading.build_products: loading_sql.PRODUCT_TABLE,
    loading.build_reviews: loading_sql.REVIEW_TABLE,
    loading.build_questions: loading_sql.QUESTION_TABLE,
    loading.build_offers: loading_sql.OFFER_TABLE,
    loading.insert_if_absent: loading_sql.PRODUCTS_AFTER_INSERT,
    loading.upsert_products: loading_sql.PRODUCTS_AFTER_UPSERT,
    loading.replace_offers: loading_sql.OFFERS_AFTER_REPLACEMENT,
    loading.assign_row_ids: loading_sql.OFFER_ROW_IDS,
    editing.conform_products: editing_sql.CONFORMED_RECORDS,
    editing.append_products: editing_sql.PRODUCTS_AFTER_APPEND,
    editing.patch_products: editing_sql.PRODUCTS_AFTER_PATCH,
    editing.delete_products: editing_sql.PRODUCTS_AFTER_DELETE,
    editing.apply_edit_log: editing_sql.PRODUCTS_AFTER_EDITS,
    editing.lookup_products: editing_sql.REQUESTED_PRODUCTS,
    editing.lookup_products_as_of: editing_sql.PRODUCTS_AS_OF_REQUEST,
    editing.edit_outcomes: editing_sql.EDIT_OUTCOMES,
    editing.dropped_patch_values: editing_sql.DROPPED_PATCH_VALUES,
    editing.product_price_history: editing_sql.PRICE_HISTORY,
    querying.products_per_category: querying_sql.PRODUCTS_PER_CATEGORY,
    querying.top_manufacturers: querying_sql.TOP_MANUFACTURERS,
    querying.products_in_price_range: querying_sql.PRODUCTS_IN_PRICE_RANGE,
    querying.seller_price_spread: querying_sql.SELLER_PRICE_SPREAD,
    querying.price_spread_from_export: querying_sql.PRICE_SPREAD_FROM_EXPORT,
    querying.search_conversations: querying_sql.MATCHING_CONVERSATIONS,
    querying.offers_for_product: querying_sql.OFFERS_FOR_PRODUCT,
    querying.reviews_on_date: querying_sql.REVIEWS_ON_DATE,
    querying.run_sql: querying_sql.PRODUCTS_ASKED_ABOUT,
    querying.validate_read_requests: querying_sql.READ_VALIDITY,
    querying.answer_price_range_requests: querying_sql.PRICE_RANGE_RESPONSES,
    querying.answer_spread_requests: querying_sql.SPREAD_RESPONSES,
    querying.answer_search_requests: querying_sql.SEARCH_RESPONSES,
    querying.answer_offer_requests: querying_sql.OFFER_RESPONSES,
    querying.answer_manufacturer_requests: querying_sql.MANUFACTURER_RESPONSES,
    querying.extract_requested_review_days: querying_sql.REVIEWS_OF_REQUESTED_DAYS,
    quality.profile_raw_catalog: quality_sql.RAW_PROFILE,
    quality.cleaning_loss_report: quality_sql.CLEANING_LOSSES,
    quality.catalog_changes: quality_sql.CATALOG_CHANGES,
    quality.deduplicate_products: quality_sql.DEDUPLICATED_PRODUCTS,
    quality.purge_orphans: quality_sql.ORPHAN_ROWS,
    quality.reconcile_review_counts: quality_sql.RECONCILED_REVIEW_COUNTS,
    quality.repair_review_bodies: quality_sql.REPAIRED_REVIEWS,
    quality.unify_manufacturers: quality_sql.MANUFACTURER_SPELLINGS,
    quality.offer_price_outliers: quality_sql.OFFER_PRICE_OUTLIERS,
    quality.copied_reviews: quality_sql.DUPLICATE_REVIEWS,
    quality.match_relisted_products: quality_sql.RELISTED_PRODUCTS,
    reports.product_overview: reports_sql.PRODUCT_OVERVIEW,
    reports.category_rollup: reports_sql.CATEGORY_ROLLUP,
    reports.catalog_facets: reports_sql.CATALOG_FACETS,
    reports.manufacturer_share: reports_sql.MANUFACTURER_SHARE,
    reports.top_rated_per_category: reports_sql.TOP_RATED_PER_CATEGORY,
    reports.score_products_by_text: reports_sql.TEXT_SCORES,
    reports.cheapest_offers: reports_sql.CHEAPEST_OFFERS,
    reports.seller_scorecard: reports_sql.SELLER_SCORECARD,
    reports.seller_rivals: reports_sql.SELLER_COMPETITORS,
    reports.monthly_review_trend: reports_sql.MONTHLY_REVIEW_TREND,
    reports.rolling_product_rating: reports_sql.ROLLING_PRODUCT_RATING,
    reports.latest_reviews: reports_sql.LATEST_REVIEWS,
    reports.review_bursts: reports_sql.REVIEW_BURSTS,
    reports.reviewer_profiles: reports_sql.REVIEWER_PROFILES,
    reports.complaint_terms: reports_sql.COMPLAINT_TERMS,
    reports.unanswered_questions: reports_sql.UNANSWERED_QUESTIONS,
    network.related_product_links: network_sql.RELATED_PRODUCT_LINKS,
    network.category_cross_sell: network_sql.CATEGORY_CROSS_SELL,
    network.product_families: network_sql.PRODUCT_FAMILIES,
    network.hops_to_product: network_sql.HOPS_TO_PRODUCT,
    streams.stream_catalog_files: streams_sql.ROWS_PER_FILE,
    streams.stream_price_spread: streams_sql.PRICE_SPREADS,
    streams.stream_daily_review_scores: streams_sql.DAILY_REVIEW_SCORES,
    streams.stream_low_score_alerts: streams_sql.LOW_SCORE_ALERTS,
    streams.stream_request_traffic: streams_sql.HOURLY_TRAFFIC,
    streams.stream_edit_sessions: streams_sql.EDIT_SESSIONS,
    streams.stream_reads_after_delete: streams_sql.READS_AFTER_DELETE,
}
