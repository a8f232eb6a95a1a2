"""Items that the same players buy, as the base for bundles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.session import materialize
from insightframe.sources.tables import load


def items_bought_together(purchases: DataFrame) -> DataFrame:
    """Per pair of items that at least one player owns both of: the owners of each and of both,
    and the lift, by how much more often they meet than if players chose items independently.

    Owning means having bought at least once. Players with equal sets of items are counted
    together before pairs are made from a set, so a pair costs a row for each different set and
    not for each player. A set can't outgrow the catalogue. Purchases without a player are left out.
    """
    owned = purchases.filter(F.col("id").isNotNull()).groupBy("id").agg(F.sort_array(F.collect_set("item_code")).alias("items"))
    sets = materialize(owned.groupBy("items").agg(F.count(F.lit(1)).alias("players")), "item_sets")
    first = sets.select("players", "items", F.posexplode("items").alias("place", "item_a"))
    owners = first.groupBy("item_a").agg(F.sum("players").alias("owners"))
    others = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = first.select("players", "item_a", F.explode(others).alias("item_b")) \
        .groupBy("item_a", "item_b").agg(F.sum("players").alias("buyers_both"))
    total = sets.agg(F.sum("players")).scalar()
    return pairs.join(owners.withColumnRenamed("owners", "buyers_a"), "item_a") \
        .join(owners.select(F.col("item_a").alias("item_b"), F.col("owners").alias("buyers_b")), "item_b") \
        .select("item_a", "item_b", "buyers_a", "buyers_b", "buyers_both",
                (F.col("buyers_both").cast("double") * total / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT id, item_code FROM purchases WHERE id IS NOT NULL),
n AS (SELECT item_code, count(*) AS buyers FROM o GROUP BY 1),
p AS (SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS both_
      FROM o a JOIN o b ON a.id = b.id AND a.item_code < b.item_code GROUP BY 1, 2)
SELECT item_a, item_b, na.buyers::BIGINT AS buyers_a, nb.buyers::BIGINT AS buyers_b, both_::BIGINT AS buyers_both,
       both_::DOUBLE * (SELECT count(DISTINCT id) FROM o) / (na.buyers::DOUBLE * nb.buyers) AS lift
FROM p JOIN n na ON na.item_code = item_a JOIN n nb ON nb.item_code = item_b"""


def game_items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_bought_together(load(spark, data_dir, "purchases"))
