"""What each listed flat should cost, so that bargains and mistyped prices stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.functions import safe_ratio
from insightframe.operators.scoring import out_of_fold_amounts
from insightframe.sources.tables import load

CATEGORIES = ["city", "type", "rooms", "balcony", "parks_around3000", "ponds_around3000"]
MEASURES = ["ceiling_height", "kitchen_area", "listed_on"]


def price_estimates(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing its price, the price to expect for such a flat and the ratio of the two.

    Estimates are learnt from other flats only: a listing's own price never enters its own. Missing
    features count as a value of their own."""
    listed = listings.select("id", "last_price", F.unix_date(F.to_date("first_day_exposition")).alias("listed_on")).join(flats, "id")
    estimates = out_of_fold_amounts(listed, "id", "last_price", CATEGORIES, MEASURES, ["total_area"],
                                    carry=[F.col("last_price").cast("double").alias("last_price")])
    return estimates.select("id", "last_price", F.col("score").alias("estimated_price"),
                            safe_ratio("last_price", "score").alias("price_ratio"))


def realty_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_estimates(load(spark, data_dir, "flats"), load(spark, data_dir, "listings"))
