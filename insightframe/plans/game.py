"""In-game purchase analytics: payers, purchase statistics, item reach and buying habits.

Inputs are ``players`` (one row per player), ``purchases`` (an event log in which a
transaction may arrive twice as an identical copy) and ``goods`` (the item catalogue).

Plan shape. Purchases are deduplicated by ``transaction_id`` first: that shuffle is keyed by
an almost unique id, so it spreads evenly even when one player or one item holds a large
share of the log. Everything after it is a grouped aggregate with map-side partial
aggregation, so hot players and hot items collapse to one row per task before the next
shuffle. Analyses that take each player by itself deduplicate by player instead, which saves
that next shuffle, and treat hot players apart, see :func:`per_player`. The only per-player
ordered computation (gaps between purchases) is split by player *and* day, see
:func:`purchase_frequency_classes`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightframe.functions import (
    decimal_mean, int_divide, normalize_text, parse_date, parse_timestamp, pct_change,
    safe_ratio, time_is_valid, year_month,
)
from insightframe.operators.quantiles import with_quantiles
from insightframe.operators.sequences import gap_summary
from insightframe.plans.reference_sql import exact_rounded_mean
from insightframe.session import crowded_values, materialize, spread, work_dir
from insightframe.sources.tables import load, read_newest, write_version

DEDUPED_PURCHASES = """(SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY id, item_code, amount) = 1)"""


def unique_purchases(purchases: DataFrame, rows: int | None = None, key: str = "transaction_id") -> DataFrame:
    """One row per transaction (copies of a transaction are identical rows).

    ``rows`` is the most purchases there can be, which sets the number of tasks; without it they are counted.
    Rows with equal ``key`` meet in one task, so grouping by ``key`` afterwards needs no further shuffle."""
    rows = purchases.count() if rows is None else rows
    return spread(purchases, rows, key).dropDuplicates(["transaction_id", key])


def per_player(purchases: DataFrame, summary: Callable[[DataFrame, int, str], DataFrame]) -> DataFrame:
    """The rows of ``summary(purchases, rows, key)``, which passes its arguments on to :func:`unique_purchases`
    and then takes each player by itself.

    The purchases are dealt by player, so one shuffle serves both steps. Players with too many purchases for
    that are summarised apart, with their purchases dealt by transaction."""
    rows = purchases.count()
    crowded = crowded_values(purchases, "id")
    apart = F.coalesce(F.col("id").isin(crowded), F.lit(False))
    # A task groups its rows twice, to drop copies and to summarise, so it gets half as many.
    players = summary(purchases.filter(~apart) if crowded else purchases, 2 * rows, "id")
    return players.union(summary(purchases.filter(apart), rows, "transaction_id")) if crowded else players


# --- payers ------------------------------------------------------------------------------

def payer_share(players: DataFrame) -> DataFrame:
    """Players, payers and the payer share over the whole player table."""
    return players.agg(
        F.count(F.lit(1)).alias("total_players"),
        F.count_if(F.col("payer") == 1).alias("payers"),
    ).withColumn("payer_share", safe_ratio("payers", "total_players"))


def payer_share_by_race(players: DataFrame) -> DataFrame:
    """Players, payers and payer share per character race (races compared exactly)."""
    return players.groupBy("race").agg(
        F.count(F.lit(1)).alias("total_players"),
        F.count_if(F.col("payer") == 1).alias("payers"),
    ).withColumn("payer_share", safe_ratio("payers", "total_players"))


PAYER_SHARE_SQL = """
SELECT count(*)::BIGINT AS total_players,
       count(*) FILTER (WHERE payer = 1)::BIGINT AS payers,
       (count(*) FILTER (WHERE payer = 1))::DOUBLE / count(*) AS payer_share
FROM players"""

PAYER_SHARE_BY_RACE_SQL = """
SELECT race, count(*)::BIGINT AS total_players,
       count(*) FILTER (WHERE payer = 1)::BIGINT AS payers,
       (count(*) FILTER (WHERE payer = 1))::DOUBLE / count(*) AS payer_share
FROM players GROUP BY race"""


# --- purchase amounts --------------------------------------------------------------------

def purchase_amount_stats(purchases: DataFrame) -> DataFrame:
    """Count, sum, extremes, mean, exact median and sample std of purchase amounts.

    The summary and the median read the same written amounts, so copies are removed once."""
    a = F.col("amount")
    p = materialize(unique_purchases(purchases).select("amount"), "purchase_amounts")
    summary = p.agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(a).alias("total_amount"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        F.avg(a).alias("mean_amount"),
        F.stddev_samp(a).alias("std_amount"),
    )
    return with_quantiles(summary, p, "amount", {"median_amount": 0.5}).select(
        "n_purchases", "total_amount", "min_amount", "max_amount", "mean_amount", "median_amount",
        "std_amount")


def zero_purchase_share(purchases: DataFrame) -> DataFrame:
    """Purchases of amount exactly 0, all purchases, and their ratio."""
    return unique_purchases(purchases).agg(
        F.count_if(F.col("amount") == 0).alias("zero_purchases"),
        F.count(F.lit(1)).alias("total_purchases"),
    ).withColumn("zero_share", safe_ratio("zero_purchases", "total_purchases"))


PURCHASE_AMOUNT_STATS_SQL = f"""
SELECT count(*)::BIGINT AS n_purchases, sum(amount) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount,
       quantile_cont(amount, 0.5) AS median_amount, stddev_samp(amount) AS std_amount
FROM {DEDUPED_PURCHASES}"""

ZERO_PURCHASE_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE amount = 0)::BIGINT AS zero_purchases,
       count(*)::BIGINT AS total_purchases,
       (count(*) FILTER (WHERE amount = 0))::DOUBLE / count(*) AS zero_share
FROM {DEDUPED_PURCHASES}"""


# --- activity per payer flag and per race ------------------------------------------------

def per_player_totals(purchases: DataFrame) -> DataFrame:
    """Purchases and total amount per player, aggregated before any join."""
    return purchases.groupBy("id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("spent"),
    )


def payer_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """For payers and non-payers with at least one purchase: players, and the mean number of
    purchases and mean total spend per player, rounded to 2 places (halves away from 0)."""
    per_player = per_player_totals(unique_purchases(purchases))
    joined = per_player.join(players.select("id", "payer"), "id")
    return joined.groupBy("payer").agg(
        F.count(F.lit(1)).alias("total_players"),
        decimal_mean("purchases", 2).alias("avg_purchases_per_player"),
        decimal_mean("spent", 2).alias("avg_total_spent_per_player"),
    )


PAYER_ACTIVITY_SQL = f"""
WITH per_player AS (
  SELECT id, count(*) AS n, sum(amount) AS spent FROM {DEDUPED_PURCHASES} GROUP BY id)
SELECT u.payer, count(*)::BIGINT AS total_players,
       {exact_rounded_mean('p.n', 2)} AS avg_purchases_per_player,
       {exact_rounded_mean('p.spent', 2)} AS avg_total_spent_per_player
FROM per_player p JOIN players u ON u.id = p.id
GROUP BY u.payer"""


def race_purchase_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per race, on purchases above zero: players, buyers, buyer share, purchases per buyer
    (truncating division), mean purchase, spend per buyer and spend per player.
    Races without a buyer are left out."""
    positive = unique_purchases(purchases).filter(F.col("amount") > 0)
    per_player = per_player_totals(positive)
    joined = players.select("id", "race").join(per_player, "id", "left")
    out = joined.groupBy("race").agg(
        F.count(F.lit(1)).alias("total_players"),
        F.count("purchases").alias("buyers"),
        F.sum("purchases").alias("_purchases"),
        F.sum("spent").alias("_spent"),
    ).filter(F.col("buyers") > 0)
    return out.select(
        "race", "total_players", "buyers",
        safe_ratio("buyers", "total_players").alias("buyer_share"),
        int_divide("_purchases", "buyers").alias("purchases_per_buyer"),
        safe_ratio("_spent", "_purchases").alias("avg_purchase"),
        safe_ratio("_spent", "buyers").alias("spend_per_buyer"),
        safe_ratio("_spent", "total_players").alias("spend_per_player"),
    )


RACE_PURCHASE_ACTIVITY_SQL = f"""
WITH per_player AS (
  SELECT id, count(*) AS n, sum(amount) AS spent
  FROM {DEDUPED_PURCHASES} WHERE amount > 0 GROUP BY id),
r AS (
  SELECT u.race, count(*) AS total_players, count(p.id) AS buyers,
         sum(p.n) AS n, sum(p.spent) AS spent
  FROM players u LEFT JOIN per_player p ON p.id = u.id GROUP BY u.race)
SELECT race, total_players::BIGINT AS total_players, buyers::BIGINT AS buyers,
       buyers::DOUBLE / total_players AS buyer_share,
       (n // buyers)::BIGINT AS purchases_per_buyer,
       spent / n AS avg_purchase, spent / buyers AS spend_per_buyer,
       spent / total_players AS spend_per_player
FROM r WHERE buyers > 0"""


# --- items -------------------------------------------------------------------------------

def item_name_clashes(purchases: DataFrame, goods: DataFrame, supplement: DataFrame) -> DataFrame:
    """Catalogue entries whose names are equal apart from letter case and outer white space,
    in one catalogue table or across both, with the sales of each entry's code."""
    entries = [t.select(F.lit(source).alias("source"), F.col("item_code").cast("bigint").alias("item_code"),
                        "game_items", normalize_text("game_items", collapse=False).alias("name_key"))
               for source, t in (("goods", goods), ("goods_supplement", supplement))]
    same_name = Window.partitionBy("name_key")
    clashes = entries[0].unionByName(entries[1]) \
        .withColumn("entries", F.count(F.lit(1)).over(same_name)).filter(F.col("entries") >= 2)
    sales = unique_purchases(purchases).groupBy(F.col("item_code").cast("bigint").alias("item_code")) \
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("total_amount"))
    return clashes.join(sales, "item_code", "left").fillna(0, ["sales", "total_amount"]) \
        .select("source", "item_code", "game_items", "name_key", "entries", "sales", "total_amount")


ITEM_NAME_CLASHES_SQL = rf"""
WITH c AS (SELECT *, lower(regexp_replace(game_items, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')) AS name_key
           FROM (SELECT 'goods' AS source, item_code::BIGINT AS item_code, game_items FROM goods
                 UNION ALL SELECT 'goods_supplement', item_code, game_items FROM goods_supplement)),
k AS (SELECT *, count(*) OVER (PARTITION BY name_key) AS entries FROM c),
s AS (SELECT item_code, count(*) AS sales, sum(amount) AS total FROM {DEDUPED_PURCHASES} GROUP BY 1)
SELECT source, k.item_code, game_items, name_key, entries::BIGINT AS entries, coalesce(sales, 0)::BIGINT AS sales,
       coalesce(total, 0.0) AS total_amount
FROM k LEFT JOIN s USING (item_code) WHERE entries >= 2"""


def item_sales_share(purchases: DataFrame, goods: DataFrame) -> DataFrame:
    """Sales per catalogue item and their share of all sales. The denominator counts sales
    of codes missing from the catalogue too, so shares may sum to less than 1."""
    per_item = unique_purchases(purchases).groupBy("item_code").agg(F.count(F.lit(1)).alias("total_sales"))
    # Adding up the items' counts reuses their shuffle instead of deduplicating again.
    total = per_item.agg(F.sum("total_sales")).scalar()
    return per_item.join(goods, "item_code").select(
        "item_code", "game_items", "total_sales",
        safe_ratio(F.col("total_sales"), total).alias("sales_share"),
    )


def item_buyer_reach(purchases: DataFrame, goods: DataFrame) -> DataFrame:
    """Item sales and share, plus distinct buyers and their share of all buying players."""
    def player_items(some: DataFrame, rows: int, key: str) -> DataFrame:
        pairs = unique_purchases(some, rows, key).groupBy("id", "item_code").agg(F.count(F.lit(1)).alias("n"))
        # One item of each player, so that adding up over the items counts every player once.
        lowest = F.min("item_code").over(Window.partitionBy("id"))
        return pairs.withColumn("one", F.col("item_code").eqNullSafe(lowest))

    # One row per item, written as both the items and the totals read it.
    per_item = materialize(per_player(purchases, player_items).groupBy("item_code").agg(
        F.sum("n").alias("total_sales"), F.count("id").alias("buyers_count"),
        F.count(F.when(F.col("one"), F.col("id"))).alias("players")), "item_buyers")
    totals = per_item.agg(F.struct(F.sum("total_sales").alias("n"), F.sum("players").alias("b"))).scalar()
    total_sales, total_buyers = totals["n"], totals["b"]
    return per_item.join(goods, "item_code").select(
        "item_code", "game_items", "total_sales",
        safe_ratio(F.col("total_sales"), total_sales).alias("sales_share"),
        "buyers_count",
        safe_ratio(F.col("buyers_count"), total_buyers).alias("buyers_share"),
    )


def item_approx_buyers(purchases: DataFrame, rsd: float = 0.01,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate distinct buyers (HyperLogLog++) and approximate median amount per item.

    One scan and one small shuffle of fixed-size sketches, no deduplication pass: copies of
    a transaction cannot change a distinct count and barely move a median. The median's rank
    error is at most n / ``accuracy``.
    """
    return purchases.groupBy("item_code").agg(
        F.approx_count_distinct("id", rsd).alias("approx_buyers"),
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("approx_median_amount"),
    )


ITEM_SALES_SHARE_SQL = f"""
WITH p AS {DEDUPED_PURCHASES},
per_item AS (SELECT item_code, count(*) AS n FROM p GROUP BY item_code)
SELECT i.item_code, g.game_items, i.n::BIGINT AS total_sales,
       i.n::DOUBLE / (SELECT count(*) FROM p) AS sales_share
FROM per_item i JOIN goods g ON g.item_code = i.item_code"""

ITEM_BUYER_REACH_SQL = f"""
WITH p AS {DEDUPED_PURCHASES},
per_item AS (SELECT item_code, count(*) AS n, count(DISTINCT id) AS b FROM p GROUP BY item_code)
SELECT i.item_code, g.game_items, i.n::BIGINT AS total_sales,
       i.n::DOUBLE / (SELECT count(*) FROM p) AS sales_share,
       i.b::BIGINT AS buyers_count,
       i.b::DOUBLE / (SELECT count(DISTINCT id) FROM p) AS buyers_share
FROM per_item i JOIN goods g ON g.item_code = i.item_code"""


# --- purchase frequency ------------------------------------------------------------------

def with_purchase_ts(purchases: DataFrame) -> DataFrame:
    """Adds ``purchase_ts`` = date + time of day, a NULL time counting as midnight."""
    return purchases.withColumn("purchase_ts", parse_timestamp("date", "time"))


def purchase_frequency_classes(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Classifies buying players (purchases above zero) by purchase count and mean gap in
    days between consecutive purchases: 'active' (> 10 purchases, mean gap < 7), 'moderate'
    (3..10 purchases, mean gap 7..30), else 'low'. Per class: players, mean purchases,
    mean gap and payer share."""
    p = with_purchase_ts(purchases.filter(F.col("amount") > 0)) \
        .withColumn("_day", F.col("purchase_ts").cast("date"))
    # Copies of a transaction share player and day, so deduplicating inside the
    # (player, day) partitioning needs no extra shuffle.
    rows = purchases.count()
    p = spread(p, rows, "id", "_day").dropDuplicates(["id", "_day", "transaction_id"])
    per_player = gap_summary(p, "id", "purchase_ts", "transaction_id", "_day", rows) \
        .withColumn("avg_gap", safe_ratio("gap_sum", "gap_n"))
    n, g = F.col("events"), F.col("avg_gap")
    cls = (F.when((n > 10) & (g < 7), "active")
           .when(n.between(3, 10) & g.between(7, 30), "moderate")
           .otherwise("low"))
    joined = per_player.join(players.select("id", "payer"), "id").withColumn("player_group", cls)
    return joined.groupBy("player_group").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("events").alias("avg_purchases"),
        F.avg("avg_gap").alias("avg_gap"),
        F.avg(F.col("payer").cast("double")).alias("payer_share"),
    )


PURCHASE_FREQUENCY_CLASSES_SQL = f"""
WITH p AS (
  SELECT id, transaction_id,
         CAST(strptime(date || ' ' || coalesce(time, '00:00:00'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
  FROM {DEDUPED_PURCHASES} WHERE amount > 0),
g AS (
  SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts, transaction_id) AS nts FROM p),
per_player AS (
  SELECT id, count(*) AS n, avg(date_part('day', age(nts, ts))) AS avg_gap FROM g GROUP BY id),
c AS (
  SELECT pp.*, u.payer,
         CASE WHEN n > 10 AND avg_gap < 7 THEN 'active'
              WHEN n BETWEEN 3 AND 10 AND avg_gap BETWEEN 7 AND 30 THEN 'moderate'
              ELSE 'low' END AS player_group
  FROM per_player pp JOIN players u ON u.id = pp.id)
SELECT player_group, count(*)::BIGINT AS players, avg(n) AS avg_purchases,
       avg(avg_gap) AS avg_gap, avg(payer::DOUBLE) AS payer_share
FROM c GROUP BY player_group"""


# --- months and coverage -----------------------------------------------------------------

def monthly_purchase_change(purchases: DataFrame) -> DataFrame:
    """Purchases, buyers and spend per calendar month, every month from the first to the
    last present (0 when empty), with spend change against the previous month in percent."""
    def player_months(some: DataFrame, rows: int, key: str) -> DataFrame:
        dated = unique_purchases(some, rows, key).withColumn("_m", F.trunc(parse_date("date"), "month"))
        return dated.filter(F.col("_m").isNotNull()).groupBy("id", "_m").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend"))

    per_month = per_player(purchases, player_months).groupBy("_m").agg(
        F.sum("n").alias("purchases"), F.count("id").alias("buyers"), F.sum("spend").alias("spend"))
    # One row per month: the ordered windows run over a table that grows with the time span only.
    w = Window.orderBy("_m")
    # Each month also fills the months up to the next one that has purchases.
    last = F.coalesce(F.add_months(F.lead("_m").over(w), -1), "_m")
    spans = per_month.withColumn("_last", last).withColumnRenamed("_m", "_from")
    present = F.col("_m") == F.col("_from")
    filled = spans.withColumn("_m", F.explode(F.sequence("_from", "_last", F.expr("INTERVAL 1 MONTH")))).select(
        "_m",
        F.when(present, F.col("purchases")).otherwise(0).alias("purchases"),
        F.when(present, F.col("buyers")).otherwise(0).alias("buyers"),
        F.coalesce(F.when(present, F.col("spend")), F.lit(0.0)).alias("spend"),
    )
    return filled.select(
        year_month("_m").alias("month"), "purchases", "buyers", "spend",
        pct_change(F.col("spend"), F.lag("spend").over(w)).alias("spend_change_pct"),
    )


MONTHLY_PURCHASE_CHANGE_SQL = f"""
WITH p AS {DEDUPED_PURCHASES},
m AS (SELECT strftime(CAST(date AS DATE), '%Y-%m') AS month, count(*) AS purchases,
             count(DISTINCT id) AS buyers, sum(amount) AS spend FROM p GROUP BY 1),
spine AS (
  SELECT strftime(d, '%Y-%m') AS month FROM (
    SELECT unnest(generate_series(min(strptime(month, '%Y-%m')), max(strptime(month, '%Y-%m')),
                                  INTERVAL 1 MONTH)) AS d FROM m)),
f AS (SELECT s.month, coalesce(m.purchases, 0) AS purchases, coalesce(m.buyers, 0) AS buyers,
             coalesce(m.spend, 0.0) AS spend FROM spine s LEFT JOIN m USING (month))
SELECT month, purchases::BIGINT AS purchases, buyers::BIGINT AS buyers, spend,
       CASE WHEN lag(spend) OVER (ORDER BY month) = 0 THEN NULL
            ELSE 100 * (spend - lag(spend) OVER (ORDER BY month)) / lag(spend) OVER (ORDER BY month)
       END AS spend_change_pct
FROM f"""


def players_without_purchases(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per race: players and those who never bought anything; plus one row (race NULL) that
    counts transactions by ids missing from the player table."""
    # Player ids are unique, so flagging by a left join with the distinct buyer ids keeps one
    # row per player and both counts come from one aggregate.
    buyer_ids = purchases.select("id").distinct().withColumn("_bought", F.lit(True))
    per_race = players.join(buyer_ids, "id", "left").groupBy("race").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("_bought").isNull()).alias("inactive")) \
        .withColumn("inactive_share", safe_ratio("inactive", "players"))
    orphans = purchases.join(players.select("id"), "id", "left_anti").agg(
        F.lit(None).cast("string").alias("race"),
        F.lit(0).cast("bigint").alias("players"),
        F.count_distinct("transaction_id").alias("inactive"),
        F.lit(None).cast("double").alias("inactive_share"),
    )
    return per_race.select("race", "players", "inactive", "inactive_share").unionByName(orphans)


PLAYERS_WITHOUT_PURCHASES_SQL = """
SELECT race, count(*)::BIGINT AS players,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM purchases))::BIGINT AS inactive,
       (count(*) FILTER (WHERE id NOT IN (SELECT id FROM purchases)))::DOUBLE / count(*) AS inactive_share
FROM players GROUP BY race
UNION ALL
SELECT NULL, 0, count(DISTINCT transaction_id)::BIGINT, NULL
FROM purchases WHERE id NOT IN (SELECT id FROM players)"""


# --- ingest ------------------------------------------------------------------------------

def validate_purchases(purchases: DataFrame, goods: DataFrame, players: DataFrame) -> DataFrame:
    """One row per transaction with ``purchase_ts`` and ``reasons`` (empty when valid).

    Rules: the date parses as yyyy-MM-dd; a present time parses as HH:mm:ss; the amount is
    present and not negative; the player exists; the item exists in the catalogue.
    """
    p = unique_purchases(purchases)
    known_players = players.select("id", F.lit(True).alias("_known_player"))
    known_items = goods.select("item_code", F.lit(True).alias("_known_item"))
    j = p.join(known_players, "id", "left").join(known_items, "item_code", "left")
    rules = [
        ("bad_date", parse_date("date").isNull()),
        ("bad_time", ~time_is_valid("time")),
        ("bad_amount", F.col("amount").isNull() | (F.col("amount") < 0)),
        ("unknown_player", F.col("_known_player").isNull()),
        ("unknown_item", F.col("_known_item").isNull()),
    ]
    reasons = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])
    return j.withColumn("purchase_ts", parse_timestamp("date", "time")) \
        .withColumn("reasons", reasons).drop("_known_player", "_known_item")


def ingest_purchases(purchases: DataFrame, goods: DataFrame, players: DataFrame, out_path: str) -> DataFrame:
    """Validates raw purchases and writes every row once as the newest version of the table at
    ``out_path``, which replaces that of an earlier run for readers. It is partitioned by
    ``outcome``: 'clean' or 'quarantine' (the latter with its comma-separated ``reasons``).
    One write means the deduplication shuffle and the lookups run a single time, with no
    cached copy to lose with an executor. Returns the clean table, read back with partition
    pruning: transaction_id, player_id, item_code, amount, purchase_ts."""
    checked = validate_purchases(purchases, goods, players)
    outcome = F.when(F.col("reasons") == "", "clean").otherwise("quarantine")
    write_version(checked.withColumn("outcome", outcome), out_path, "outcome")
    written = read_newest(purchases.sparkSession, out_path)
    return written.filter(F.col("outcome") == "clean").select(
        "transaction_id", F.col("id").alias("player_id"), "item_code", "amount", "purchase_ts")


PURCHASE_INGEST_SQL = f"""
SELECT transaction_id, id AS player_id, item_code, amount,
       CAST(strptime(date || ' ' || coalesce(time, '00:00:00'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS purchase_ts
FROM {DEDUPED_PURCHASES} p
WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL AND regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
  AND (time IS NULL OR (regexp_full_match(time, '\\d{{2}}:\\d{{2}}:\\d{{2}}')
                        AND try_strptime(time, '%H:%M:%S') IS NOT NULL))
  AND amount IS NOT NULL AND amount >= 0
  AND id IN (SELECT id FROM players) AND item_code IN (SELECT item_code FROM goods)"""


# --- runners over a data folder ----------------------------------------------------------

def game_payer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return payer_share(load(spark, data_dir, "players"))


def game_payer_share_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return payer_share_by_race(load(spark, data_dir, "players"))


def game_purchase_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_amount_stats(load(spark, data_dir, "purchases"))


def game_zero_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_purchase_share(load(spark, data_dir, "purchases"))


def game_payer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return payer_activity(load(spark, data_dir, "players"), load(spark, data_dir, "purchases"))


def game_item_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_sales_share(load(spark, data_dir, "purchases"), load(spark, data_dir, "goods"))


def game_item_buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_buyer_reach(load(spark, data_dir, "purchases"), load(spark, data_dir, "goods"))


def game_item_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_name_clashes(load(spark, data_dir, "purchases"), load(spark, data_dir, "goods"),
                             load(spark, data_dir, "goods_supplement"))


def game_item_approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_approx_buyers(load(spark, data_dir, "purchases"))


def game_race_purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return race_purchase_activity(load(spark, data_dir, "players"),
                                  load(spark, data_dir, "purchases"))


def game_purchase_frequency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_frequency_classes(load(spark, data_dir, "players"),
                                      load(spark, data_dir, "purchases"))


def game_monthly_purchase_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_purchase_change(load(spark, data_dir, "purchases"))


def game_players_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return players_without_purchases(load(spark, data_dir, "players"),
                                     load(spark, data_dir, "purchases"))


def game_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_purchases(load(spark, data_dir, "purchases"), load(spark, data_dir, "goods"),
                            load(spark, data_dir, "players"), f"{work_dir(spark)}/insightframe/purchases_checked")
