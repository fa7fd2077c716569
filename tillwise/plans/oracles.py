"""Reference SQL of the queries, keyed by query name, gathered from the
operator modules. Each text runs in DuckDB over the input tables registered
as views under their names, and states what the query must return."""

from __future__ import annotations

from tillwise.operators import analytics as A
from tillwise.operators import cleaning as C
from tillwise.operators import features as FT
from tillwise.operators import models as M
from tillwise.operators import pricing as P
from tillwise.operators import serving as S

ORACLE_SQL: dict[str, str] = {
    "zero_price_items": C.ZERO_PRICE_ITEMS_SQL,
    "drop_zero_price_items": C.ANALYTICS_LINES_SQL,
    "cleaning_summary": C.CLEANING_SUMMARY_SQL,
    "validate_transactions": C.VALIDATE_TRANSACTIONS_SQL,
    "dataset_summary": A.DATASET_SUMMARY_SQL,
    "item_activity": A.ITEM_ACTIVITY_SQL,
    "item_overlap": A.ITEM_OVERLAP_SQL,
    "price_bands": A.PRICE_BANDS_SQL,
    "sparsity": A.SPARSITY_SQL,
    "copurchase_pairs": A.COPURCHASE_PAIRS_SQL,
    "temporal_volume": A.TEMPORAL_VOLUME_SQL,
    "basket_stats": A.BASKET_STATS_SQL,
    "user_activity": A.USER_ACTIVITY_SQL,
    "implicit_feedback": FT.IMPLICIT_FEEDBACK_SQL,
    "interactions": FT.INTERACTIONS_SQL,
    "user_items": FT.USER_ITEMS_SQL,
    "item_catalog": FT.ITEM_CATALOG_SQL,
    "spending_segments": FT.SPENDING_SEGMENTS_SQL,
    "user_directory": FT.USER_DIRECTORY_SQL,
    "popularity_model": M.POPULARITY_MODEL_SQL,
    "user_confidence": M.USER_CONFIDENCE_SQL,
    "popular_items": M.POPULAR_ITEMS_SQL,
    "price_variation": P.PRICE_VARIATION_SQL,
    "basket_size_histogram": A.BASKET_SIZE_HISTOGRAM_SQL,
    "describe_columns": A.DESCRIBE_COLUMNS_SQL,
    "long_tail": A.LONG_TAIL_SQL,
    "time_features": A.TIME_FEATURES_SQL,
    "repurchase_cycles": FT.REPURCHASE_CYCLES_SQL,
    "price_units_crosstab": P.PRICE_UNITS_CROSSTAB_SQL,
    "price_trends": P.PRICE_TRENDS_SQL,
    "segment_price_bands": FT.SEGMENT_PRICE_BANDS_SQL,
}
