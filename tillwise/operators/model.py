"""The trained model: a set of named tables, each a DataFrame.

``fit`` describes every table from cleaned lines; a table is only planned
when a job first asks for it, so a lookup job never pays for the tables it
does not read. ``Model.from_tables`` wraps tables loaded from storage.
Latent factors come from a stored model or from ``train_als``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import DEFAULT, Params
from tillwise.functions.materialize import materialize
from tillwise.operators import features as FT
from tillwise.operators import models as M

TABLES = [
    "popularity",
    "similarity",
    "item_confidence",
    "user_confidence",
    "thresholds",
    "segments",
    "profiles",
    "status",
    "user_items",
    "bands",
    "cycles",
    "user_factors",
    "item_factors",
]

EMPTY_SCHEMAS = {
    "user_factors": "user_id string, features array<float>",
    "item_factors": "item_id string, features array<float>",
}


class Model:
    """Model tables by name; each is built on first use and then reused."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._builders[name]()
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> Model:
        return cls({name: (lambda df=df: df) for name, df in tables.items()})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    def persist(self) -> Model:
        """Cache the tables a batch reads several times; lost blocks are
        recomputed from lineage."""
        for name in TABLES:
            self.table(name).persist()
        return self


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], EMPTY_SCHEMAS[name])


def fit(
    cleaned: DataFrame,
    user_factors: DataFrame | None = None,
    item_factors: DataFrame | None = None,
    p: Params = DEFAULT,
    train_als: bool = False,
) -> Model:
    """Popularity, co-purchase, repurchase cycles, segments and bands on the
    loyal cohort; profiles and purchase history on both cohorts. Factors are
    taken as given, or trained with implicit ALS when ``train_als``."""
    spark = cleaned.sparkSession
    cleaned = materialize(cleaned.drop("pos_number", "ticket_amount"))
    model: Model

    def signal() -> DataFrame:
        return FT.stored_feedback(FT.training_lines(cleaned), p)

    def factors() -> DataFrame:
        pairs = materialize(FT.first_interactions(model.table("_signal")))
        return M.als_model(pairs, FT.index_ids(pairs), p)

    def user_f() -> DataFrame:
        if train_als:
            return model.table("_factors").filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), "features")
        return user_factors if user_factors is not None else empty_table(spark, "user_factors")

    def item_f() -> DataFrame:
        if train_als:
            return model.table("_factors").filter(F.col("kind") == "item").select(F.col("id").alias("item_id"), "features")
        return item_factors if item_factors is not None else empty_table(spark, "item_factors")

    builders: dict[str, Callable[[], DataFrame]] = {
        "_signal": signal,
        "_factors": factors,
        "popularity": lambda: M.popularity_model(cleaned, p),
        "similarity": lambda: M.copurchase_similarity(model.table("_signal"), p),
        "item_confidence": lambda: M.item_confidence(model.table("popularity"), model.table("similarity")),
        "user_confidence": lambda: M.user_confidence(model.table("_signal")),
        "thresholds": lambda: FT.segment_thresholds(FT.user_mean_prices(cleaned)),
        "segments": lambda: FT.spending_segments(cleaned, model.table("thresholds")),
        "profiles": lambda: FT.user_profiles(cleaned, model.table("segments")),
        "status": lambda: FT.user_status(cleaned),
        "user_items": lambda: FT.user_items(cleaned),
        "bands": lambda: FT.segment_price_bands(cleaned, model.table("segments"), model.table("thresholds")),
        "cycles": lambda: FT.repurchase_cycles(model.table("_signal"), p),
        "user_factors": user_f,
        "item_factors": item_f,
    }
    given = {"user_factors", "item_factors"} if not train_als else set()
    built = {
        name: (lambda b=b: materialize(b())) if not (name.startswith("_") or name in given) else b
        for name, b in builders.items()
    }
    model = Model(built)
    return model
