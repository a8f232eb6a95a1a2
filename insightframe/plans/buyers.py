"""How buying players behave over time: monthly cohorts and scores of recency, frequency and spend.

Both start from the same purchases: above zero, each transaction once, with a valid date. They
are reduced to a few rows a player before anything else, so very active players don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightframe.functions import parse_date, round_half_up, safe_ratio, year_month
from insightframe.operators.quantiles import whole_table_quantiles
from insightframe.operators.ranks import mann_whitney_tests
from insightframe.plans.game import DEDUPED_PURCHASES, per_player, unique_purchases
from insightframe.session import materialize, new_output_path
from insightframe.sources.tables import load

SCORES = 5


def paid_purchases(purchases: DataFrame, rows: int | None = None, key: str = "transaction_id") -> DataFrame:
    """Purchases above zero, each transaction once, with ``day``; those without a valid date are left out.

    ``rows`` and ``key`` are those of :func:`unique_purchases`."""
    rows = purchases.count() if rows is None else rows
    valid = purchases.withColumn("day", parse_date("date")).filter((F.col("amount") > 0) & F.col("day").isNotNull())
    return unique_purchases(valid.select("transaction_id", "id", "amount", "day"), rows, key)


PAID_PURCHASES_SQL = f"""(SELECT id, amount, CAST(date AS DATE) AS day FROM {DEDUPED_PURCHASES}
  WHERE amount > 0 AND regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"""


# --- cohorts -----------------------------------------------------------------------------

def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per cohort (players by the month of their first purchase) and month since then: players who
    bought, their share, what they paid, and the revenue per cohort player so far. Every
    month up to the last one with a purchase is there, with 0 if nobody of the cohort bought."""
    def player_months(some: DataFrame, rows: int, key: str) -> DataFrame:
        monthly = paid_purchases(some, rows, key).groupBy("id", F.trunc("day", "month").alias("month")).agg(F.sum("amount").alias("paid"))
        return monthly.withColumn("first", F.min("month").over(Window.partitionBy("id")))

    cohorts = per_player(purchases, player_months)
    since = F.months_between("month", "first").cast("int")
    # One row a cohort and month from here on.
    active = materialize(cohorts.groupBy("first", since.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_players"), F.sum("paid").alias("revenue"), F.max("month").alias("month")), "cohort_months")
    last = active.agg(F.max("month")).scalar()
    starts = active.filter("month_offset = 0").select("first", F.col("active_players").alias("cohort_players"))
    grid = starts.withColumn("month_offset", F.explode(F.sequence(F.lit(0), F.months_between(last, "first").cast("int"))))
    filled = grid.join(active.drop("month"), ["first", "month_offset"], "left").fillna(0, ["active_players", "revenue"])
    so_far = Window.partitionBy("first").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        year_month("first").alias("cohort"), "month_offset", "cohort_players", "active_players",
        safe_ratio("active_players", "cohort_players").alias("retention"), "revenue",
        safe_ratio(F.sum("revenue").over(so_far), "cohort_players").alias("cumulative_per_player"))


COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT id, date_trunc('month', day) AS month, sum(amount) AS paid FROM {PAID_PURCHASES_SQL} GROUP BY 1, 2),
c AS (SELECT *, min(month) OVER (PARTITION BY id) AS first FROM m),
a AS (SELECT first, datediff('month', first, month) AS k, count(*) AS n, sum(paid) AS paid FROM c GROUP BY 1, 2),
g AS (SELECT first, n AS players, unnest(range(datediff('month', first, (SELECT max(month) FROM m)) + 1)) AS k FROM a WHERE k = 0),
f AS (SELECT g.first, g.k, players, coalesce(n, 0) AS n, coalesce(paid, 0.0) AS paid FROM g LEFT JOIN a ON a.first = g.first AND a.k = g.k)
SELECT strftime(first, '%Y-%m') AS cohort, k::INT AS month_offset, players::BIGINT AS cohort_players,
       n::BIGINT AS active_players, n / players AS retention, paid AS revenue,
       sum(paid) OVER (PARTITION BY first ORDER BY k) / players AS cumulative_per_player
FROM f"""


# --- recency, frequency, spend -----------------------------------------------------------

def share_score(value: str, better: int, limits: list[float]) -> Column:
    """1 to ``SCORES``: one point more for each limit that ``better * value`` exceeds."""
    return F.lit(1) + sum(((better * F.col(value) > limit).cast("int") for limit in limits), F.lit(0))


def player_rfm(purchases: DataFrame) -> DataFrame:
    """Per buying player: days since the last purchase, purchases and total spend, each with a score from
    1 (worst) to 5: one plus five times the share of players who are strictly worse, rounded down.

    A player has the score k + 1 or more if at least k fifths of all players are strictly worse,
    that is, if the player beats the one at k fifths of the order. So four exact quantiles a
    measure replace a rank over all players."""
    paid = paid_purchases(purchases)
    totals = materialize(paid.groupBy("id").agg(
        F.max("day").alias("last"), F.count(F.lit(1)).alias("frequency"), round_half_up(F.sum("amount"), 2).alias("monetary")), "player_totals")
    newest = totals.agg(F.max("last")).scalar()
    players = totals.select(F.col("id").alias("player_id"), F.datediff(newest, "last").alias("recency_days"), "frequency", "monetary")
    measures = {"recency_days": -1, "frequency": 1, "monetary": 1}
    levels = {c: {f"{c}_{k}": k / SCORES for k in range(1, SCORES)} for c in measures}
    limits = whole_table_quantiles(players.select(*[(sign * F.col(c)).alias(c) for c, sign in measures.items()]), levels, discrete=True)
    scores = {f"{c[0]}_score": share_score(c, sign, [x for name in levels[c] if (x := limits[name]) is not None])
              for c, sign in measures.items()}
    return players.withColumns(scores).withColumn("rfm", F.concat(*[F.col(name).cast("string") for name in scores]))


PLAYER_RFM_SQL = f"""
WITH p AS {PAID_PURCHASES_SQL},
t AS (SELECT id AS player_id, ((SELECT max(day) FROM p) - max(day))::INT AS recency_days, count(*) AS frequency,
             round(sum(amount), 2) AS monetary FROM p GROUP BY id),
s AS (SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
             (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
             (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score FROM t)
SELECT player_id, recency_days, frequency::BIGINT AS frequency, monetary, r_score, f_score, m_score,
       concat(r_score, f_score, m_score) AS rfm FROM s"""


# --- payers against the rest -------------------------------------------------------------

def payer_rank_tests(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Whether payers buy more often or spend more than other buying players, by ranks, so that a few huge
    purchases don't decide."""
    totals = unique_purchases(purchases).groupBy("id").agg(
        F.count(F.lit(1)).alias("purchases"), round_half_up(F.sum("amount"), 2).alias("spend"))
    known = totals.join(players.select("id", "payer"), "id", "left")
    return mann_whitney_tests(known, ["purchases", "spend"], F.coalesce(F.col("payer") == 1, F.lit(False)))


# --- runners over a data folder ----------------------------------------------------------

def game_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(load(spark, data_dir, "purchases"))


def game_payer_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return payer_rank_tests(load(spark, data_dir, "players"), load(spark, data_dir, "purchases"))


def game_player_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the segment table and returns it."""
    path = f"{new_output_path(spark, 'player_segments')}/player_segments"
    player_rfm(load(spark, data_dir, "purchases")).write.parquet(path)
    return spark.read.parquet(path)
