"""Ready-to-run queries: each function takes a Spark session and the folder of
input tables and returns the result DataFrame, lazily where Spark allows.

They compose the operators of ``tillwise.operators`` over the three cleaned
inputs: ``cleaned`` (training and serving), ``analytics`` (zero-price items
removed) and ``signal`` (cleaned loyal lines with their implicit signal).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.materialize import materialize
from tillwise.operators import analytics as A
from tillwise.operators import campaigns as CP
from tillwise.operators import cleaning as C
from tillwise.operators import features as FT
from tillwise.operators import models as M
from tillwise.operators import pricing as P
from tillwise.operators import serving as S
from tillwise.operators.model import Model, fit
from tillwise.operators.model import TABLES
from tillwise.plans import jobs as J
from tillwise.sources.tables import read_pos_lines, read_table, table_path
from tillwise.streaming import till_stream as ST

STRICT_AS_OF = dt.datetime(2026, 1, 4)
DELIVERED_FROM = dt.datetime(2026, 1, 1)


def pos_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_pos_lines(spark, root)


def read_sheet(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw export with its own headers; columns are told apart by position."""
    return spark.read.parquet(table_path(root, name))


def cleaned_lines(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_basic(pos_lines(spark, root))


def analytics_lines(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_zero_price_items(pos_lines(spark, root))


def signal_lines(spark: SparkSession, root: str) -> DataFrame:
    return FT.implicit_feedback(cleaned_lines(spark, root))


# ---------------------------------------------------------------- cleaning


def zero_price_items(spark: SparkSession, root: str) -> DataFrame:
    return C.zero_price_items(pos_lines(spark, root))


def drop_zero_price_items(spark: SparkSession, root: str) -> DataFrame:
    return analytics_lines(spark, root)


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    pos = pos_lines(spark, root)
    return C.cleaning_summary(pos, C.zero_price_items(pos))


def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_transactions(cleaned_lines(spark, root))


# ---------------------------------------------------------------- analytics


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.dataset_summary(analytics_lines(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return A.describe_columns(analytics_lines(spark, root))


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.basket_size_histogram(analytics_lines(spark, root))


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.user_activity(analytics_lines(spark, root))


def item_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.item_activity(analytics_lines(spark, root))


def long_tail(spark: SparkSession, root: str) -> DataFrame:
    return A.long_tail(analytics_lines(spark, root))


def item_overlap(spark: SparkSession, root: str) -> DataFrame:
    return A.item_overlap(analytics_lines(spark, root))


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.basket_stats(analytics_lines(spark, root))


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    return A.price_bands(analytics_lines(spark, root))


def copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.copurchase_pairs(analytics_lines(spark, root))


def basket_lift(spark: SparkSession, root: str) -> DataFrame:
    return A.basket_lift(analytics_lines(spark, root))


def time_features(spark: SparkSession, root: str) -> DataFrame:
    return A.time_features(analytics_lines(spark, root))


def temporal_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.temporal_volume(analytics_lines(spark, root))


def sparsity(spark: SparkSession, root: str) -> DataFrame:
    return A.sparsity(analytics_lines(spark, root))


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_dataset_summary(analytics_lines(spark, root))


# ---------------------------------------------------------------- pricing


def price_variation(spark: SparkSession, root: str) -> DataFrame:
    return P.price_variation(analytics_lines(spark, root))


def price_trends(spark: SparkSession, root: str) -> DataFrame:
    lines = analytics_lines(spark, root)
    return P.price_trends(lines, P.price_variation(lines))


def price_periods(spark: SparkSession, root: str) -> DataFrame:
    return P.price_periods(analytics_lines(spark, root))


def most_variable_items(spark: SparkSession, root: str) -> DataFrame:
    return P.most_variable_items(P.price_variation(analytics_lines(spark, root)))


def price_period_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.price_period_counts(price_periods(spark, root))


def price_variation_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.price_variation_summary(P.price_variation(analytics_lines(spark, root)))


def price_units_pearson(spark: SparkSession, root: str) -> DataFrame:
    return P.price_units_pearson(analytics_lines(spark, root))


def price_units_spearman(spark: SparkSession, root: str) -> DataFrame:
    return P.price_units_spearman(analytics_lines(spark, root))


def price_quartile_volume(spark: SparkSession, root: str) -> DataFrame:
    return P.price_quartile_volume(analytics_lines(spark, root))


def price_units_kruskal(spark: SparkSession, root: str) -> DataFrame:
    return P.price_units_kruskal(analytics_lines(spark, root))


def price_units_trend(spark: SparkSession, root: str) -> DataFrame:
    return P.price_units_trend(analytics_lines(spark, root))


def price_units_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return P.price_units_crosstab(analytics_lines(spark, root))


def item_elasticity(spark: SparkSession, root: str) -> DataFrame:
    lines = analytics_lines(spark, root)
    return P.item_elasticity(lines, P.price_variation(lines))


def elasticity_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.elasticity_summary(item_elasticity(spark, root))


def elasticity_extremes(spark: SparkSession, root: str) -> DataFrame:
    return P.elasticity_extremes(item_elasticity(spark, root))


# ---------------------------------------------------------------- segmentation


# ---------------------------------------------------------------- campaigns


def restock_reminders(spark: SparkSession, root: str) -> DataFrame:
    return CP.restock_reminders(cleaned_lines(spark, root), STRICT_AS_OF)


def deal_alerts(spark: SparkSession, root: str) -> DataFrame:
    lines = analytics_lines(spark, root)
    return CP.deal_alerts(lines, item_elasticity(spark, root), user_items(spark, root), STRICT_AS_OF)


# ---------------------------------------------------------------- features and models


def implicit_feedback(spark: SparkSession, root: str) -> DataFrame:
    return signal_lines(spark, root)


def index_ids(spark: SparkSession, root: str) -> DataFrame:
    return FT.index_ids(signal_lines(spark, root))


def interactions(spark: SparkSession, root: str) -> DataFrame:
    return FT.interactions(signal_lines(spark, root))


def interaction_grid(spark: SparkSession, root: str) -> DataFrame:
    return FT.interaction_grid(signal_lines(spark, root))


def spending_segments(spark: SparkSession, root: str) -> DataFrame:
    return FT.spending_segments(cleaned_lines(spark, root))


def approx_spending_quantiles(spark: SparkSession, root: str) -> DataFrame:
    means = FT.user_mean_prices(cleaned_lines(spark, root))
    return FT.approx_quantiles(means, "avg_item_price", [0.25, 0.5, 0.75])


def segment_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return FT.segment_price_bands(cleaned_lines(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned once: profiles and segments read the lines several times."""
    return FT.user_profiles(materialize(cleaned_lines(spark, root).drop("pos_number", "ticket_number", "ticket_amount")))


def user_items(spark: SparkSession, root: str) -> DataFrame:
    return FT.user_items(cleaned_lines(spark, root))


def repurchase_cycles(spark: SparkSession, root: str) -> DataFrame:
    return FT.repurchase_cycles(signal_lines(spark, root))


def user_features(spark: SparkSession, root: str) -> DataFrame:
    return FT.user_features(cleaned_lines(spark, root))


def item_features(spark: SparkSession, root: str) -> DataFrame:
    return FT.item_features(cleaned_lines(spark, root))


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    return FT.item_catalog(cleaned_lines(spark, root))


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return FT.catalog_summary(item_catalog(spark, root))


def presence_interactions(spark: SparkSession, root: str) -> DataFrame:
    return FT.presence_interactions(C.clean_strict(pos_lines(spark, root), STRICT_AS_OF))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return FT.time_split(cleaned_lines(spark, root))


def random_split(spark: SparkSession, root: str) -> DataFrame:
    return FT.random_split(cleaned_lines(spark, root))


def popularity_model(spark: SparkSession, root: str) -> DataFrame:
    return M.popularity_model(cleaned_lines(spark, root))


def _basket_signals(cleaned: DataFrame) -> DataFrame:
    """What co-purchase reads of the signal lines, written once as it reads them twice."""
    return materialize(FT.implicit_feedback(cleaned).select("ticket_number", "item_id", "implicit_signal"))


def copurchase_similarity(spark: SparkSession, root: str) -> DataFrame:
    return M.copurchase_similarity(_basket_signals(cleaned_lines(spark, root)))


def item_confidence(spark: SparkSession, root: str) -> DataFrame:
    cleaned = cleaned_lines(spark, root)
    return M.item_confidence(M.popularity_model(cleaned), M.copurchase_similarity(_basket_signals(cleaned)))


def cosine_similarity(spark: SparkSession, root: str) -> DataFrame:
    return M.cosine_similarity(cleaned_lines(spark, root))


def user_confidence(spark: SparkSession, root: str) -> DataFrame:
    return M.user_confidence(signal_lines(spark, root))


def als_model(spark: SparkSession, root: str) -> DataFrame:
    pairs = materialize(FT.first_interactions(signal_lines(spark, root)))
    return M.als_model(pairs, FT.index_ids(pairs))



# ---------------------------------------------------------------- serving


def stored_model(spark: SparkSession, root: str) -> Model:
    """Model tables fitted on the cleaned lines, with the stored latent factors."""
    return fit(
        cleaned_lines(spark, root),
        read_table(spark, root, "user_factors"),
        read_table(spark, root, "item_factors"),
    )


def popularity_only(spark: SparkSession, root: str) -> Model:
    """For queries that read nothing but the popularity model: no lines are copied."""
    return Model.from_tables({"popularity": materialize(popularity_model(spark, root))})


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_requests")


def recommend(spark: SparkSession, root: str) -> DataFrame:
    return S.recommend(requests(spark, root), stored_model(spark, root))


def recommend_nested(spark: SparkSession, root: str) -> DataFrame:
    return S.recommend_nested(recommend(spark, root))


def visitor_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return S.visitor_recommendations(requests(spark, root), popularity_only(spark, root))


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    return S.similar_items(read_table(spark, root, "similar_requests"), stored_model(spark, root))


def basket_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return S.basket_recommendations(read_table(spark, root, "basket_requests"), stored_model(spark, root))


def popular_items(spark: SparkSession, root: str) -> DataFrame:
    return S.popular_items(popularity_only(spark, root))


def user_info(spark: SparkSession, root: str) -> DataFrame:
    return S.user_info(requests(spark, root), stored_model(spark, root))


def item_info(spark: SparkSession, root: str) -> DataFrame:
    return S.item_info(read_table(spark, root, "similar_requests"), stored_model(spark, root))


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return S.user_directory(user_profiles(spark, root))


def model_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.model_stats(cleaned_lines(spark, root), stored_model(spark, root))


# ---------------------------------------------------------------- jobs with written artifacts


def _line_source(spark: SparkSession, root: str) -> tuple[str, str | None]:
    path = table_path(root, "pos_lines")
    if J.is_dir(spark, path):
        return path, None
    return root, "pos_lines.parquet"


def holdout_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Train on the earliest 80 percent of cleaned lines (ALS included),
    recommend as of the end of that period, and score against the rest."""
    split = FT.time_split(cleaned_lines(spark, root))
    cols = [c for c in split.columns if c != "split"]
    train = split.filter(F.col("split") == "train").select(*cols)
    test = split.filter(F.col("split") == "test").select(*cols)
    model = fit(train, train_als=True)
    recs = S.recommend(S.holdout_requests(train, test), model)
    return S.holdout_hit_rate(recs, train, test)
