"""Scooter rental analytics: enriched rides, monthly revenue per rider, demographics,
duration statistics, fitted normal models and one-sided hypothesis tests of the plans.

Inputs are ``riders`` (a rider may appear twice as an identical row), ``rides`` (no ride key)
and ``plans`` (a two-row price list). Riders are deduplicated on ``user_id`` (an even
shuffle), rides join them on ``user_id`` and the price list joins by size-checked broadcast.
Revenue is plain column arithmetic on per-(rider, month) aggregates; the tests reduce each
sample to count, mean and variance before any distribution function is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightframe.functions import parse_date, round_half_even, safe_ratio
from insightframe.operators.compare import top_entity_rows
from insightframe.operators.quantiles import aggregate_with_quantiles
from insightframe.operators.distributions import equal_width_histogram
from insightframe.operators.stats import normal_model as fit_normal
from insightframe.operators.stats import ttest_one_sample, ttest_two_sample
from insightframe.session import materialize, new_output_path
from insightframe.sources.tables import load

PREMIUM, FREE = "ultra", "free"
DISTANCE_MU = 3130.0
NORMAL_THRESHOLDS = {"distance": 3130.0, "duration": 30.0}
ENRICHED_COLUMNS = ["user_id", "name", "age", "city", "subscription_type", "distance", "duration",
                    "minutes", "date", "month", "minute_price", "start_ride_price", "subscription_fee"]


def unique_riders(riders: DataFrame) -> DataFrame:
    """One row per rider (repeated rider rows are identical copies)."""
    return riders.dropDuplicates(["user_id"])


def parsed_rides(rides: DataFrame) -> DataFrame:
    return rides.withColumn("_date", parse_date("date"))


def enrich_rides(riders: DataFrame, rides: DataFrame, plans: DataFrame) -> DataFrame:
    """Each ride with its rider's attributes and plan prices, whole minutes (half to even),
    the parsed date and its month. Rides whose date does not parse are left out."""
    r = parsed_rides(rides).filter(F.col("_date").isNotNull())
    joined = r.join(unique_riders(riders), "user_id", "left").join(plans, "subscription_type", "left")
    return joined.select(
        "user_id", "name", "age", "city", "subscription_type", "distance", "duration",
        round_half_even("duration", 0).cast("int").alias("minutes"),
        F.col("_date").alias("date"), F.month("_date").alias("month"),
        "minute_price", "start_ride_price", "subscription_fee",
    )


def rejected_rides(rides: DataFrame) -> DataFrame:
    """Rides whose date does not parse as yyyy-MM-dd."""
    return parsed_rides(rides).filter(F.col("_date").isNull()).drop("_date")


def write_enriched_rides(riders: DataFrame, rides: DataFrame, plans: DataFrame, path: str,
                         reject_path: str) -> DataFrame:
    """Writes the enriched ride table and the rejected rides; returns the enriched table."""
    rejected_rides(rides).write.parquet(reject_path)
    enrich_rides(riders, rides, plans).write.parquet(path)
    return rides.sparkSession.read.parquet(path)


_UNIQUE_RIDERS_SQL = "(SELECT * FROM riders QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name) = 1)"

ENRICHED_RIDES_SQL = f"""
SELECT r.user_id, u.name, u.age, u.city, u.subscription_type, r.distance, r.duration,
       round_even(r.duration, 0)::INT AS minutes, CAST(r.date AS DATE) AS date,
       month(CAST(r.date AS DATE))::INT AS month, p.minute_price, p.start_ride_price, p.subscription_fee
FROM rides r LEFT JOIN {_UNIQUE_RIDERS_SQL} u ON u.user_id = r.user_id
LEFT JOIN plans p ON p.subscription_type = u.subscription_type"""


# --- revenue -----------------------------------------------------------------------------

def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Per rider and month with rides: rides, distance, minutes and revenue =
    start price * rides + minute price * minutes + monthly fee."""
    per = enriched.filter(F.col("month").isNotNull()).groupBy(
        "user_id", "month", "subscription_type", "start_ride_price", "minute_price",
        "subscription_fee",
    ).agg(F.count(F.lit(1)).alias("rides"), F.sum("distance").alias("distance"),
          F.sum("minutes").cast("bigint").alias("minutes"))
    revenue = (F.col("start_ride_price") * F.col("rides") + F.col("minute_price") * F.col("minutes")
               + F.col("subscription_fee")).cast("double")
    return per.select("user_id", F.col("month").cast("int").alias("month"), "subscription_type",
                      "rides", "distance", "minutes", revenue.alias("revenue"))


MONTHLY_REVENUE_SQL = f"""
WITH e AS ({ENRICHED_RIDES_SQL})
SELECT user_id, month, any_value(subscription_type) AS subscription_type, count(*)::BIGINT AS rides,
       sum(distance) AS distance, sum(minutes)::BIGINT AS minutes,
       (any_value(start_ride_price) * count(*) + any_value(minute_price) * sum(minutes)
        + any_value(subscription_fee))::DOUBLE AS revenue
FROM e GROUP BY user_id, month"""


def plan_revenue_by_month(enriched: DataFrame) -> DataFrame:
    """Per plan and month, from the per-rider monthly revenue: riders who rode, rides, total
    revenue, mean revenue per rider and the plan's share of the month's revenue - the
    subscription comparison followed through the year. The share is a window over the
    (plan, month) aggregate, a table of a few dozen rows."""
    per = monthly_revenue(enriched).groupBy("subscription_type", "month").agg(
        F.count(F.lit(1)).alias("riders"), F.sum("rides").cast("bigint").alias("rides"),
        F.sum("revenue").alias("revenue"), F.avg("revenue").alias("mean_revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("revenue_share", safe_ratio(F.col("revenue"), month_total))


PLAN_REVENUE_BY_MONTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
p AS (SELECT subscription_type, month, count(*)::BIGINT AS riders, sum(rides)::BIGINT AS rides,
             sum(revenue) AS revenue, avg(revenue) AS mean_revenue FROM m GROUP BY 1, 2)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
               THEN revenue / sum(revenue) OVER (PARTITION BY month) END AS revenue_share
FROM p"""


def top_user_rides(enriched: DataFrame) -> DataFrame:
    """Every ride of the rider with the largest total revenue (ties: smallest user_id)."""
    totals = monthly_revenue(enriched).groupBy("user_id").agg(F.sum("revenue").alias("_total"))
    return top_entity_rows(enriched, totals, "user_id", "_total") \
        .select("user_id", "date", "distance", "duration", "minutes", "subscription_type")


TOP_USER_RIDES_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
t AS (SELECT user_id FROM m GROUP BY user_id ORDER BY sum(revenue) DESC, user_id LIMIT 1)
SELECT e.user_id, e.date, e.distance, e.duration, e.minutes, e.subscription_type
FROM ({ENRICHED_RIDES_SQL}) e WHERE e.user_id IN (SELECT user_id FROM t)"""


# --- riders and durations ----------------------------------------------------------------

def user_demographics(riders: DataFrame) -> DataFrame:
    """Riders per city and per plan, and riders under 18, with shares of all riders."""
    u = unique_riders(riders)
    total = u.agg(F.count(F.lit(1))).scalar()
    by_city = u.groupBy(F.col("city").alias("value")).agg(F.count(F.lit(1)).alias("users")) \
        .withColumn("dimension", F.lit("city"))
    by_plan = u.groupBy(F.col("subscription_type").alias("value")) \
        .agg(F.count(F.lit(1)).alias("users")).withColumn("dimension", F.lit("plan"))
    young = u.agg(F.count_if(F.col("age") < 18).alias("users")) \
        .withColumn("value", F.lit("under_18")).withColumn("dimension", F.lit("age"))
    cols = ["dimension", "value", "users"]
    out = by_city.select(cols).unionByName(by_plan.select(cols)).unionByName(young.select(cols))
    return out.withColumn("share", safe_ratio(F.col("users"), total))


USER_DEMOGRAPHICS_SQL = f"""
WITH u AS {_UNIQUE_RIDERS_SQL}, t AS (SELECT count(*) AS n FROM u)
SELECT 'city' AS dimension, city AS value, count(*)::BIGINT AS users, count(*) / any_value(t.n) AS share
FROM u, t GROUP BY city
UNION ALL SELECT 'plan', subscription_type, count(*)::BIGINT, count(*) / any_value(t.n) FROM u, t GROUP BY subscription_type
UNION ALL SELECT 'age', 'under_18', count(*) FILTER (WHERE age < 18)::BIGINT,
                 (count(*) FILTER (WHERE age < 18)) / any_value(t.n) FROM u, t"""


def duration_summary(riders: DataFrame, rides: DataFrame) -> DataFrame:
    """Ride duration count, mean, sample std and quartiles overall ('all') and per plan, each
    rounded to 2 places half to even."""
    r = rides.join(unique_riders(riders).select("user_id", "subscription_type"), "user_id", "left")
    # Each ride counts for its plan and for all rides; partial aggregation brings the rows back
    # to one per plan and duration before they are shuffled.
    keyed = r.select("duration", F.explode(F.array(F.lit("all"), "subscription_type")).alias("plan"))
    d = F.col("duration")
    aggs = [F.count(F.lit(1)).alias("rides"), round_half_even(F.avg(d), 2).alias("mean_duration"),
            round_half_even(F.stddev_samp(d), 2).alias("std_duration")]
    quartiles = {"p25_duration": 0.25, "median_duration": 0.5, "p75_duration": 0.75}
    out = aggregate_with_quantiles(keyed, "duration", aggs, quartiles, ["plan"])
    return out.withColumns({c: round_half_even(c, 2) for c in quartiles})


def _duration_sql(plan: str) -> str:
    return f"""SELECT {plan} AS plan, count(*)::BIGINT AS rides, round_even(avg(duration), 2) AS mean_duration,
       round_even(stddev_samp(duration), 2) AS std_duration,
       round_even(quantile_cont(duration, 0.25), 2) AS p25_duration,
       round_even(quantile_cont(duration, 0.5), 2) AS median_duration,
       round_even(quantile_cont(duration, 0.75), 2) AS p75_duration
FROM rides r LEFT JOIN {_UNIQUE_RIDERS_SQL} u USING (user_id) GROUP BY 1"""


DURATION_SUMMARY_SQL = _duration_sql("'all'") + " UNION ALL " + _duration_sql("u.subscription_type")


# --- models and tests --------------------------------------------------------------------

def normal_models(enriched: DataFrame, thresholds=NORMAL_THRESHOLDS, p: float = 0.9) -> DataFrame:
    """Normal fit per plan and measure: mean, std, P(value > threshold) and the p-quantile."""
    parts = []
    for measure, threshold in thresholds.items():
        m = fit_normal(enriched, measure, threshold, p, by=["subscription_type"])
        parts.append(m.select("subscription_type", F.lit(measure).alias("measure"),
                              "mean", "std", "p_above", "q90"))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def plan_hypothesis_tests(enriched: DataFrame, mu: float = DISTANCE_MU,
                          alpha: float = 0.05) -> DataFrame:
    """Subscribers ride longer than free users; their mean distance exceeds ``mu``; their
    monthly revenue exceeds free users'. One-sided Student tests, pooled variance."""
    duration = ttest_two_sample(enriched, "duration", "subscription_type", PREMIUM, FREE, alpha) \
        .withColumn("test", F.lit("duration"))
    distance = ttest_one_sample(enriched.filter(F.col("subscription_type") == PREMIUM), "distance",
                                mu, alpha).withColumn("test", F.lit("distance"))
    revenue = ttest_two_sample(monthly_revenue(enriched), "revenue", "subscription_type",
                               PREMIUM, FREE, alpha).withColumn("test", F.lit("revenue"))
    cols = ["test", "mean_a", "mean_b", "t", "dof", "p_value", "reject"]
    return duration.select(cols).unionByName(distance.select(cols)).unionByName(revenue.select(cols))


def _upper_tail_sql(stat: str, dof: str | None) -> str:
    """DuckDB: P(X > stat) by Simpson's rule over [stat, stat + 60] for Student's t (or the
    standard normal when ``dof`` is None)."""
    if dof is None:
        dens = "exp(-0.5 * x * x) / sqrt(2 * pi())"
    else:
        dens = (f"exp(lgamma(({dof} + 1) / 2.0) - lgamma({dof} / 2.0)) / sqrt({dof} * pi()) "
                f"* pow(1 + x * x / {dof}, -({dof} + 1) / 2.0)")
    return f"""(SELECT sum(w * {dens}) * 0.001 / 3 FROM (
        SELECT {stat} + i * 0.001 AS x,
               CASE WHEN i = 0 OR i = 60000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w
        FROM range(0, 60001) r(i)))"""


def _two_sample_sql(test: str, source: str, value: str) -> str:
    return f"""SELECT '{test}' AS test, a.m AS mean_a, b.m AS mean_b,
       (a.m - b.m) / sqrt(((a.n - 1) * a.v + (b.n - 1) * b.v) / (a.n + b.n - 2) * (1.0 / a.n + 1.0 / b.n)) AS t,
       (a.n + b.n - 2)::BIGINT AS dof
FROM (SELECT count({value}) n, avg({value}) m, var_samp({value}) v FROM {source} WHERE subscription_type = 'ultra') a,
     (SELECT count({value}) n, avg({value}) m, var_samp({value}) v FROM {source} WHERE subscription_type = 'free') b"""


PLAN_HYPOTHESIS_TESTS_SQL = f"""
WITH e AS ({ENRICHED_RIDES_SQL}), mr AS ({MONTHLY_REVENUE_SQL}),
s AS (
  {_two_sample_sql('duration', 'e', 'duration')}
  UNION ALL
  SELECT 'distance', avg(distance), 3130.0, (avg(distance) - 3130.0) / (stddev_samp(distance) / sqrt(count(distance))),
         (count(distance) - 1)::BIGINT FROM e WHERE subscription_type = 'ultra'
  UNION ALL
  {_two_sample_sql('revenue', 'mr', 'revenue')})
SELECT test, mean_a, mean_b, t, dof, p AS p_value, p < 0.05 AS reject
FROM s, LATERAL {_upper_tail_sql('s.t', 's.dof')} AS q(p)"""


NORMAL_MODEL_SQL = " UNION ALL ".join(f"""
SELECT subscription_type, '{m}' AS measure, mean, std, p AS p_above, mean + 1.2815515655446004 * std AS q90
FROM (SELECT subscription_type, avg({m}) AS mean, stddev_samp({m}) AS std FROM ({ENRICHED_RIDES_SQL}) GROUP BY 1) s,
LATERAL {_upper_tail_sql(f'(({th} - s.mean) / s.std)', None)} AS q(p)""" for m, th in NORMAL_THRESHOLDS.items())


def distance_histogram_by_plan(enriched: DataFrame, bins: int = 30) -> DataFrame:
    """30 equal-width bins per plan over that plan's own distance range, with densities."""
    h = equal_width_histogram(enriched, "distance", bins, by=["subscription_type"], density=True)
    return h.select("subscription_type", "bin", "lo", "hi", "count", "density")


DISTANCE_HISTOGRAM_BY_PLAN_SQL = f"""
WITH e AS ({ENRICHED_RIDES_SQL}),
b AS (SELECT subscription_type, min(distance) AS mn, max(distance) AS mx, count(*) AS n FROM e GROUP BY 1),
c AS (SELECT e.subscription_type,
             CASE WHEN mx > mn THEN least(floor((distance - mn) * 30 / (mx - mn)), 29) ELSE 0 END::INT AS bin,
             count(*) AS c FROM e JOIN b USING (subscription_type) GROUP BY 1, 2),
s AS (SELECT subscription_type, mn, mx, n, unnest(range(0, 30))::INT AS bin FROM b)
SELECT s.subscription_type, s.bin, mn + s.bin * (mx - mn) / 30 AS lo, mn + (s.bin + 1) * (mx - mn) / 30 AS hi,
       coalesce(c.c, 0)::BIGINT AS count,
       CASE WHEN mx > mn THEN coalesce(c.c, 0) / (n * ((mn + (s.bin + 1) * (mx - mn) / 30) - (mn + s.bin * (mx - mn) / 30))) END AS density
FROM s LEFT JOIN c USING (subscription_type, bin)"""


# --- runners over a data folder ----------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str):
    return (load(spark, data_dir, "riders"), load(spark, data_dir, "rides"),
            load(spark, data_dir, "plans"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_rides(*_tables(spark, data_dir))


def _written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched rides, joined once and written for analyses that read them several times."""
    return materialize(_enriched(spark, data_dir), "rides_for_analysis")


def rides_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_path(spark, "rides_enrich")
    return write_enriched_rides(*_tables(spark, data_dir), f"{out}/rides_enriched",
                                f"{out}/rides_rejected")


def rides_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue(_enriched(spark, data_dir))


def rides_plan_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_revenue_by_month(_enriched(spark, data_dir))


def rides_top_user_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_user_rides(_written(spark, data_dir))


def rides_user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_demographics(load(spark, data_dir, "riders"))


def rides_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_summary(load(spark, data_dir, "riders"), load(spark, data_dir, "rides"))


def rides_normal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return normal_models(_written(spark, data_dir))


def rides_plan_hypothesis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_hypothesis_tests(_written(spark, data_dir))


def rides_distance_histogram_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_histogram_by_plan(_enriched(spark, data_dir))
