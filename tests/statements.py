"""Map each job to the reference SQL query that defines its expected result."""

from cartlens.plans import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    mining,
    mining_sql,
    modelling,
    modelling_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    recommendations,
    recommendations_sql,
    reports,
    reports_sql,
    shop,
    shop_sql,
    streams,
    streams_sql,
)

REFERENCE_QUERIES = {
    preparation.run_all_stages: preparation_sql.RAW_LOG_ITEMSETS,
    preparation.handoff_round_trip: preparation_sql.PREPARED_HISTORY,
    preparation.quarantine_bad_events: preparation_sql.INVALID_EVENTS,
    preparation.recover_incomplete_events: preparation_sql.IMPUTED_EVENTS,
    preparation.dedup_events: preparation_sql.EVENT_DUPLICATE_COUNTS,
    preparation.cleaning_reconciliation: preparation_sql.CLEANING_STEPS,
    preparation.category_path_levels: preparation_sql.CATEGORY_PATH_LEVELS,
    preparation.repeatable_view_sample: preparation_sql.VIEW_SAMPLE,
    ingestion.ingest_event_files: ingestion_sql.DELIVERED_RECORDS,
    ingestion.load_feed_incrementally: ingestion_sql.FIRST_DELIVERIES,
    ingestion.merge_late_events: ingestion_sql.MERGED_MONTHS,
    ingestion.upsert_product_catalog: ingestion_sql.PRODUCT_CATALOG,
    profiling.preview_events: profiling_sql.FIRST_EVENTS,
    profiling.profile_raw_log: profiling_sql.RAW_LOG_PROFILE,
    profiling.profile_event_history: profiling_sql.HISTORY_PROFILE,
    profiling.event_chart_tables: profiling_sql.EVENT_CHARTS,
    profiling.brand_spelling_variants: profiling_sql.BRAND_SPELLINGS,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS,
    evaluation.residual_histogram: evaluation_sql.RESIDUAL_HISTOGRAM,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.auc_confidence_intervals: evaluation_sql.AUC_INTERVALS,
    evaluation.cumulative_gains: evaluation_sql.CUMULATIVE_GAINS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.probability_calibration: evaluation_sql.PROBABILITY_CALIBRATION,
    mining.session_baskets: mining_sql.SESSION_BASKETS,
    mining.basket_size_distribution: mining_sql.BASKET_SIZES,
    mining.mine_product_rules: mining_sql.PRODUCT_RULES,
    mining.mine_category_rules: mining_sql.CATEGORY_RULES,
    mining.cart_brand_rules: mining_sql.CART_BRAND_RULES,
    mining.frequent_product_itemsets: mining_sql.PRODUCT_ITEMSETS,
    mining.category_itemsets: mining_sql.CATEGORY_ITEMSETS,
    mining.all_event_itemsets: mining_sql.ALL_EVENT_ITEMSETS,
    mining.maximal_itemsets: mining_sql.MAXIMAL_ITEMSETS,
    mining.closed_itemsets: mining_sql.CLOSED_ITEMSETS,
    mining.top_itemsets_by_size: mining_sql.TOP_ITEMSETS,
    mining.itemset_size_distribution: mining_sql.ITEMSET_SIZES,
    mining.monthly_itemsets: mining_sql.MONTHLY_ITEMSETS,
    mining.session_sequences: mining_sql.VIEW_SEQUENCES,
    mining.strong_rules: mining_sql.STRONG_RULES,
    mining.productive_rules: mining_sql.PRODUCTIVE_RULES,
    mining.rule_significance: mining_sql.RULE_SIGNIFICANCE,
    mining.top_rules_chart: mining_sql.TOP_RULES,
    mining.rule_metric_summary: mining_sql.RULE_SUMMARY,
    mining.rule_threshold_grid: mining_sql.THRESHOLD_GRID,
    mining.validate_rules_on_new_month: mining_sql.RULES_ON_NEW_MONTH,
    recommendations.recommend_from_rules: recommendations_sql.CART_SUGGESTIONS,
    recommendations.suggestion_hit_rates: recommendations_sql.SUGGESTION_OUTCOMES,
    recommendations.bought_together_products: recommendations_sql.BOUGHT_TOGETHER,
    recommendations.co_purchase_groups: recommendations_sql.PRODUCT_FAMILIES,
    reports.publish_full_report: reports_sql.FULL_REPORT_HEADLINES,
    reports.mining_report: reports_sql.CART_BRAND_HEADLINES,
    shop.session_summary: shop_sql.SESSION_SUMMARY,
    shop.visits_by_inactivity: shop_sql.VISITS,
    shop.conversion_funnel: shop_sql.CONVERSION_FUNNEL,
    shop.cart_abandonment: shop_sql.CART_ABANDONMENT,
    shop.weekday_hour_activity: shop_sql.WEEKDAY_HOUR_ACTIVITY,
    shop.cohort_retention: shop_sql.COHORT_RETENTION,
    shop.score_buyer_value: shop_sql.BUYER_SCORES,
    shop.revenue_rollup: shop_sql.REVENUE_ROLLUP,
    shop.top_brands_per_category: shop_sql.TOP_BRANDS,
    shop.price_outliers: shop_sql.PRICE_OUTLIERS,
    shop.price_trend_by_category: shop_sql.PRICE_TRENDS,
    shop.product_price_history: shop_sql.PRICE_PERIODS,
    modelling.label_indexes: modelling_sql.LABEL_INDEXES,
    modelling.encode_features: modelling_sql.ENCODED_FEATURES,
    streams.stream_clean_events: streams_sql.CLEAN_EVENTS,
    streams.stream_feed_audit: streams_sql.FEED_AUDIT,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_abandoned_carts: streams_sql.ABANDONED_CARTS,
    streams.stream_session_baskets: streams_sql.RAW_LOG_BASKETS,
    streams.stream_pair_rules: streams_sql.PAIR_RULES,
    streams.stream_model_monitor: streams_sql.DAILY_MODEL_ERRORS,
}
