"""Property listing analytics: outlier trimming, listing speed, seasonality and prices.

Inputs are ``flats`` (one row per flat) and ``listings`` (one advertisement per flat, same
``id``). The two tables join one-to-one on ``id``, so their join is an even shuffle join;
every analysis aggregates right after it. Trimming limits are a single one-row aggregate
read through a scalar subquery, so applying them is a plain filter with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightframe.functions import (
    add_days, decimal_mean, month_name_of_number, safe_ratio, two_digit_month,
    weekday_name, weekday_number,
)
from insightframe.operators.quality import rule_counts
from insightframe.operators.outliers import inside_percentiles
from insightframe.plans.reference_sql import exact_rounded_mean
from insightframe.session import new_output_path
from insightframe.sources.tables import load

MAIN_CITY = "Severograd"
TOWN = "город"


def unit_price() -> Column:
    """Price per square metre; NULL for a zero area."""
    return F.try_divide(F.col("last_price"), F.col("total_area"))


# --- trimming ----------------------------------------------------------------------------

def trimmed_flats(flats: DataFrame, upper: float = 0.99, lower: float = 0.01) -> DataFrame:
    """Flats strictly inside the discrete percentile limits: area below its upper limit
    (a NULL area fails); rooms, balconies and ceiling height NULL or inside theirs, the
    ceiling strictly between its lower and upper limits."""
    return flats.filter(inside_limits(flats, upper, lower))


def inside_limits(flats: DataFrame, upper: float = 0.99, lower: float = 0.01) -> Column:
    """The rule of :func:`trimmed_flats`, with its limits taken over ``flats``."""
    return inside_percentiles(
        flats, upper={"total_area": upper, "rooms": upper, "balcony": upper, "ceiling_height": upper},
        lower={"ceiling_height": lower}, keep_null=["rooms", "balcony", "ceiling_height"])


def _disc(col: str, q: float) -> str:
    return (f"(SELECT min({col}) FROM (SELECT {col}, cume_dist() OVER (ORDER BY {col}) AS cd "
            f"FROM flats WHERE {col} IS NOT NULL) WHERE cd >= {q})")


INSIDE_LIMITS = f"""total_area < {_disc('total_area', 0.99)}
    AND (rooms IS NULL OR rooms < {_disc('rooms', 0.99)})
    AND (balcony IS NULL OR balcony < {_disc('balcony', 0.99)})
    AND (ceiling_height IS NULL OR (ceiling_height < {_disc('ceiling_height', 0.99)}
                                    AND ceiling_height > {_disc('ceiling_height', 0.01)}))"""

TRIMMED_FLAT_IDS = f"(SELECT id FROM flats WHERE {INSIDE_LIMITS})"

TRIMMED_FLATS_SQL = f"SELECT id FROM {TRIMMED_FLAT_IDS}"


# --- mistyped ceiling heights ------------------------------------------------------------

def repaired_height() -> Column:
    """The ceiling height, with a missing decimal point put back where a tenth of it would be
    from 2 to 10 metres."""
    tenth = F.col("ceiling_height") / 10
    return F.when(tenth.between(2, 10), F.round(tenth, 3)).otherwise(F.col("ceiling_height"))


def repair_ceilings(flats: DataFrame, path: str, counts_path: str) -> DataFrame:
    """Repairs ceiling heights before flats are trimmed. Writes the repaired flats with all their
    columns to ``path`` and the numbers of repaired flats, overall and among those kept, to
    ``counts_path``. Returns per flat its height, whether it was repaired and whether trimming keeps it."""
    height = F.col("ceiling_height")
    marked = flats.withColumn("repaired", F.coalesce(repaired_height() != height, F.lit(False)))
    marked.withColumn("ceiling_height", repaired_height()).write.parquet(path)
    written = flats.sparkSession.read.parquet(path)
    kept = F.coalesce(inside_limits(written), F.lit(False))
    result = written.select("id", "ceiling_height", "repaired", kept.alias("kept"))
    result.agg(F.count_if("repaired").alias("repaired"),
               F.count_if(F.col("repaired") & F.col("kept")).alias("repaired_and_kept")).write.parquet(counts_path)
    return result


CEILING_REPAIR_SQL = f"""
WITH mended AS (
  SELECT * REPLACE (CASE WHEN ceiling_height / 10 BETWEEN 2 AND 10
                         THEN round(ceiling_height / 10, 3) ELSE ceiling_height END AS ceiling_height),
         coalesce(ceiling_height / 10 BETWEEN 2 AND 10, false) AS repaired
  FROM flats)
SELECT id, ceiling_height, repaired, coalesce({INSIDE_LIMITS.replace("FROM flats", "FROM mended")}, false) AS kept
FROM mended"""


def listed_flats(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings joined to their flats (one-to-one on ``id``) with the unit price."""
    return listings.join(flats, "id").withColumn("unit_price", unit_price())


# --- trimmed town listings ---------------------------------------------------------------

def speed_group(days: Column) -> Column:
    return (F.when(days.isNull(), "active").when(days <= 30, "<=30").when(days <= 90, "31-90")
            .when(days <= 180, "91-180").otherwise(">180"))


def listing_speed_profile(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Trimmed town listings by city, exposure bucket and publication weekday: count and
    rounded means of the flat features and the unit price."""
    town = trimmed_flats(flats).filter(F.col("type") == TOWN)
    j = listed_flats(town, listings)
    r = decimal_mean
    return j.groupBy(
        "city",
        speed_group(F.col("days_exposition")).alias("speed_group"),
        weekday_name("first_day_exposition").alias("weekday"),
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        r("total_area", 2).alias("avg_area"),
        r("rooms", 1).alias("avg_rooms"),
        r("balcony", 1).alias("avg_balcony"),
        r("ceiling_height", 2).alias("avg_ceiling"),
        r("kitchen_area", 2).alias("avg_kitchen"),
        r("unit_price", 2).alias("avg_unit_price"),
        r("parks_around3000", 1).alias("avg_parks"),
        r("ponds_around3000", 1).alias("avg_ponds"),
    )


LISTING_SPEED_PROFILE_SQL = f"""
SELECT f.city,
       CASE WHEN days_exposition IS NULL THEN 'active' WHEN days_exposition <= 30 THEN '<=30'
            WHEN days_exposition <= 90 THEN '31-90' WHEN days_exposition <= 180 THEN '91-180'
            ELSE '>180' END AS speed_group,
       dayname(first_day_exposition) AS weekday,
       count(*)::BIGINT AS listings,
       {exact_rounded_mean('total_area', 2)} AS avg_area, {exact_rounded_mean('rooms', 1)} AS avg_rooms,
       {exact_rounded_mean('balcony', 1)} AS avg_balcony, {exact_rounded_mean('ceiling_height', 2)} AS avg_ceiling,
       {exact_rounded_mean('kitchen_area', 2)} AS avg_kitchen,
       {exact_rounded_mean('last_price / total_area', 2)} AS avg_unit_price,
       {exact_rounded_mean('parks_around3000', 1)} AS avg_parks, {exact_rounded_mean('ponds_around3000', 1)} AS avg_ponds
FROM listings a JOIN flats f USING (id)
WHERE f.id IN {TRIMMED_FLAT_IDS} AND f.type = '{TOWN}'
GROUP BY 1, 2, 3"""


def listing_seasonality(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Per calendar month (years pooled): distinct listings published and removed, the net
    change and the publish-to-remove ratio, 48 rows; published and removed are ranked."""
    spark = flats.sparkSession
    town = trimmed_flats(flats).filter(F.col("type") == TOWN).select("id")
    j = listings.join(town, "id", "left_semi")
    published = j.groupBy(F.month("first_day_exposition").alias("month_num")) \
        .agg(F.count_distinct("id").alias("published"))
    removed = j.filter(F.col("days_exposition").isNotNull()).groupBy(
        F.month(add_days("first_day_exposition", "days_exposition")).alias("month_num")
    ).agg(F.count_distinct("id").alias("removed"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month_num"))
    per_month = months.join(published, "month_num", "left").join(removed, "month_num", "left") \
        .select("month_num",
                F.coalesce("published", F.lit(0)).cast("double").alias("published"),
                F.coalesce("removed", F.lit(0)).cast("double").alias("removed"))
    per_month = per_month.withColumn("net", F.col("published") - F.col("removed")) \
        .withColumn("ratio", F.when(F.col("removed") != 0, F.col("published") / F.col("removed")))
    longer = per_month.unpivot(["month_num"], ["published", "removed", "net", "ratio"],
                               "measure", "value")
    # Twelve rows per measure: the window is over a fixed-size table.
    w = Window.partitionBy("measure").orderBy(F.col("value").desc())
    ranked = F.when(F.col("measure").isin("published", "removed"), F.rank().over(w))
    return longer.select(
        "measure", "month_num", month_name_of_number("month_num").alias("month_name"),
        "value", ranked.cast("int").alias("rank"),
    )


LISTING_SEASONALITY_SQL = f"""
WITH j AS (SELECT a.* FROM listings a WHERE a.id IN (
             SELECT id FROM flats WHERE type = '{TOWN}' AND id IN {TRIMMED_FLAT_IDS})),
pub AS (SELECT month(first_day_exposition) AS m, count(DISTINCT id) AS n FROM j GROUP BY 1),
rem AS (SELECT month(first_day_exposition + days_exposition * INTERVAL 1 DAY) AS m,
               count(DISTINCT id) AS n FROM j WHERE days_exposition IS NOT NULL GROUP BY 1),
mm AS (SELECT range::INT AS m FROM range(1, 13)),
pm AS (SELECT mm.m, coalesce(pub.n, 0)::DOUBLE AS published, coalesce(rem.n, 0)::DOUBLE AS removed
       FROM mm LEFT JOIN pub ON pub.m = mm.m LEFT JOIN rem ON rem.m = mm.m),
l AS (SELECT 'published' AS measure, m, published AS value FROM pm
      UNION ALL SELECT 'removed', m, removed FROM pm
      UNION ALL SELECT 'net', m, published - removed FROM pm
      UNION ALL SELECT 'ratio', m, CASE WHEN removed = 0 THEN NULL ELSE published / removed END FROM pm)
SELECT measure, m AS month_num, monthname(make_date(2000, m, 1)) AS month_name, value,
       CASE WHEN measure IN ('published', 'removed')
            THEN (rank() OVER (PARTITION BY measure ORDER BY value DESC))::INT END AS rank
FROM l"""


def weekday_activity(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Trimmed town listings published and taken down on each weekday, Monday first, with
    their shares of the week; a listing still online has no removal day."""
    town = trimmed_flats(flats).filter(F.col("type") == TOWN).select("id")
    j = listings.join(town, "id", "left_semi")
    days = F.array(F.struct(weekday_number("first_day_exposition").alias("weekday_num"), F.lit(1).alias("published"),
                            F.lit(0).alias("removed")),
                   F.struct(weekday_number(add_days("first_day_exposition", "days_exposition")).alias("weekday_num"),
                            F.lit(0).alias("published"), F.lit(1).alias("removed")))
    counts = j.select(F.explode(days).alias("d")).select("d.*").groupBy("weekday_num") \
        .agg(F.sum("published").alias("published"), F.sum("removed").alias("removed"))
    week = flats.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday_num"))
    out = week.join(counts, "weekday_num", "left").fillna(0, ["published", "removed"])
    all_days = Window.partitionBy()                                    # seven rows
    return out.select(
        "weekday_num", weekday_name(F.make_date(F.lit(2024), F.lit(1), F.col("weekday_num"))).alias("weekday"),
        "published", "removed",
        safe_ratio(F.col("published"), F.sum("published").over(all_days)).alias("published_share"),
        safe_ratio(F.col("removed"), F.sum("removed").over(all_days)).alias("removed_share")).orderBy("weekday_num")


WEEKDAY_ACTIVITY_SQL = f"""
WITH j AS (SELECT * FROM listings WHERE id IN (
             SELECT id FROM flats WHERE type = '{TOWN}' AND id IN {TRIMMED_FLAT_IDS})),
d AS (SELECT isodow(first_day_exposition) AS d, 1 AS p, 0 AS r FROM j
      UNION ALL SELECT isodow(first_day_exposition + days_exposition * INTERVAL 1 DAY), 0, 1
      FROM j WHERE days_exposition IS NOT NULL),
c AS (SELECT w.range::INT AS weekday_num, coalesce(sum(p), 0)::BIGINT AS published,
             coalesce(sum(r), 0)::BIGINT AS removed FROM range(1, 8) w LEFT JOIN d ON d.d = w.range GROUP BY 1)
SELECT weekday_num, dayname(make_date(2024, 1, weekday_num)) AS weekday, published, removed,
       published / nullif(sum(published) OVER (), 0) AS published_share,
       removed / nullif(sum(removed) OVER (), 0) AS removed_share FROM c"""


def price_by_rooms_rank(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Within each city, room counts ranked by the mean unit price of their trimmed listings."""
    j = listed_flats(trimmed_flats(flats).filter(F.col("rooms").isNotNull()), listings)
    per = j.groupBy("city", "rooms").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("unit_price").alias("avg_unit_price"))
    # One row per (city, rooms): each window partition holds a city's distinct room counts.
    w = Window.partitionBy("city").orderBy(F.col("avg_unit_price").desc())
    return per.withColumn("price_rank", F.rank().over(w).cast("int"))


PRICE_BY_ROOMS_RANK_SQL = f"""
WITH p AS (SELECT f.city, f.rooms, count(*)::BIGINT AS listings,
                  avg(last_price / total_area) AS avg_unit_price
           FROM listings a JOIN flats f USING (id)
           WHERE f.rooms IS NOT NULL AND f.id IN {TRIMMED_FLAT_IDS} GROUP BY 1, 2)
SELECT *, (rank() OVER (PARTITION BY city ORDER BY avg_unit_price DESC))::INT AS price_rank FROM p"""


# --- untrimmed price levels --------------------------------------------------------------

def monthly_unit_price(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean unit price and mean area by two-digit publication month, years pooled."""
    j = listed_flats(flats, listings)
    return j.groupBy(two_digit_month("first_day_exposition").alias("publication_month")).agg(
        F.avg("unit_price").alias("avg_unit_price"), F.avg("total_area").alias("avg_area"))


MONTHLY_UNIT_PRICE_SQL = """
SELECT strftime(first_day_exposition, '%m') AS publication_month,
       avg(last_price / total_area) AS avg_unit_price, avg(total_area) AS avg_area
FROM listings JOIN flats USING (id) GROUP BY 1"""


def outside_main_city(flats: DataFrame, listings: DataFrame, main: str = MAIN_CITY) -> DataFrame:
    return listed_flats(flats.filter(F.col("city") != main), listings)


def city_price_spread(flats: DataFrame, listings: DataFrame, main: str = MAIN_CITY) -> DataFrame:
    """Mean and sample std of unit price and area per city other than the main one."""
    return outside_main_city(flats, listings, main).groupBy("city").agg(
        F.avg("unit_price").alias("avg_unit_price"),
        F.avg("total_area").alias("avg_area"),
        F.stddev_samp("unit_price").alias("std_unit_price"),
        F.stddev_samp("total_area").alias("std_area"),
    )


CITY_PRICE_SPREAD_SQL = f"""
SELECT city, avg(last_price / total_area) AS avg_unit_price, avg(total_area) AS avg_area,
       stddev_samp(last_price / total_area) AS std_unit_price, stddev_samp(total_area) AS std_area
FROM listings JOIN flats USING (id) WHERE city <> '{MAIN_CITY}' GROUP BY city"""


def region_price_level(flats: DataFrame, listings: DataFrame, main: str = MAIN_CITY) -> DataFrame:
    """Mean unit price and area over all listings outside the main city (each listing weighs 1)."""
    return outside_main_city(flats, listings, main).agg(
        F.avg("unit_price").alias("avg_unit_price"), F.avg("total_area").alias("avg_area"))


REGION_PRICE_LEVEL_SQL = f"""
SELECT avg(last_price / total_area) AS avg_unit_price, avg(total_area) AS avg_area
FROM listings JOIN flats USING (id) WHERE city <> '{MAIN_CITY}'"""


def fastest_selling_cities(flats: DataFrame, listings: DataFrame, main: str = MAIN_CITY,
                           min_listings: int = 50, k: int = 15) -> DataFrame:
    """Cities outside the main one with at least ``min_listings`` listings: sold count and
    share, mean days on market; the ``k`` with the smallest mean (NULL last, then by city)."""
    per = outside_main_city(flats, listings, main).groupBy("city").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(F.col("days_exposition") > 0).alias("sold_listings"),
        F.avg("days_exposition").alias("avg_days"),
    ).filter(F.col("total_listings") >= min_listings)
    return per.orderBy(F.col("avg_days").asc_nulls_last(), F.col("city").asc()).limit(k).select(
        "city", "total_listings", "sold_listings",
        safe_ratio("sold_listings", "total_listings", 100.0).alias("sold_percentage"), "avg_days")


FASTEST_SELLING_CITIES_SQL = f"""
SELECT city, count(*)::BIGINT AS total_listings,
       count(*) FILTER (WHERE days_exposition > 0)::BIGINT AS sold_listings,
       100.0 * (count(*) FILTER (WHERE days_exposition > 0)) / count(*) AS sold_percentage,
       avg(days_exposition) AS avg_days
FROM listings JOIN flats USING (id) WHERE city <> '{MAIN_CITY}'
GROUP BY city HAVING count(*) >= 50
ORDER BY avg_days ASC NULLS LAST, city LIMIT 15"""


def listing_anomaly_counts(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Count and share of rows breaking each plausibility rule, over the table the rule
    reads (the joined table for the unit-price rule). NULL never matches a rule."""
    c = F.col
    flat_rules = rule_counts(flats, {
        "ceiling_over_10": c("ceiling_height") > 10,
        "ceiling_under_2": c("ceiling_height") < 2,
        "zero_rooms": c("rooms") == 0,
        "kitchen_over_area": c("kitchen_area") > c("total_area"),
    })
    listing_rules = rule_counts(listings, {"zero_days": c("days_exposition") == 0})
    joined_rules = rule_counts(listed_flats(flats, listings), {"unit_price_under_1000": c("unit_price") < 1000})
    return flat_rules.unionByName(listing_rules).unionByName(joined_rules)


LISTING_ANOMALY_COUNTS_SQL = """
WITH f AS (SELECT count(*) AS total,
                  count(*) FILTER (WHERE ceiling_height > 10) AS a,
                  count(*) FILTER (WHERE ceiling_height < 2) AS b,
                  count(*) FILTER (WHERE rooms = 0) AS c,
                  count(*) FILTER (WHERE kitchen_area > total_area) AS d FROM flats),
l AS (SELECT count(*) AS total, count(*) FILTER (WHERE days_exposition = 0) AS e FROM listings),
j AS (SELECT count(*) AS total, count(*) FILTER (WHERE last_price / total_area < 1000) AS g
      FROM listings JOIN flats USING (id)),
r AS (SELECT 'ceiling_over_10' AS rule, a AS matched, total FROM f
      UNION ALL SELECT 'ceiling_under_2', b, total FROM f
      UNION ALL SELECT 'zero_rooms', c, total FROM f
      UNION ALL SELECT 'kitchen_over_area', d, total FROM f
      UNION ALL SELECT 'zero_days', e, total FROM l
      UNION ALL SELECT 'unit_price_under_1000', g, total FROM j)
SELECT rule, matched::BIGINT AS matched, total::BIGINT AS total, matched::DOUBLE / total AS share FROM r"""


def unit_price_trend(flats: DataFrame, listings: DataFrame, min_points: int = 3) -> DataFrame:
    """Per settlement type: least-squares line of the monthly mean unit price against months
    since the first month of the data (0-based); NULL with fewer than ``min_points`` months."""
    j = listed_flats(flats, listings).withColumn("_m", F.trunc("first_day_exposition", "month"))
    first = j.agg(F.min("_m")).scalar()
    per = j.groupBy("type", "_m").agg(F.avg("unit_price").alias("y")) \
        .withColumn("x", F.months_between("_m", first).cast("double"))
    enough = F.count(F.lit(1)) >= min_points
    return per.groupBy("type").agg(
        F.count(F.lit(1)).alias("points"),
        F.when(enough, F.regr_slope("y", "x")).alias("slope"),
        F.when(enough, F.regr_intercept("y", "x")).alias("intercept"),
    )


UNIT_PRICE_TREND_SQL = """
WITH j AS (SELECT f.type, date_trunc('month', first_day_exposition) AS m,
                  last_price / total_area AS up FROM listings JOIN flats f USING (id)),
p AS (SELECT type, m, avg(up) AS y FROM j GROUP BY 1, 2),
x AS (SELECT type, y, (datediff('month', (SELECT min(m) FROM j), m))::DOUBLE AS x FROM p)
SELECT type, count(*)::BIGINT AS points,
       CASE WHEN count(*) >= 3 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 3 THEN regr_intercept(y, x) END AS intercept
FROM x GROUP BY type"""


# --- time on the market ------------------------------------------------------------------

def time_on_market(flats: DataFrame, listings: DataFrame) -> DataFrame:
    """Per city, the share of listings still up after 30, 90 and 180 days and the median time, with
    listings that are up today counted for as long as they have been seen (Kaplan-Meier).

    A share is NULL where no listing was watched long enough. Listings are reduced to one row a
    city and number of days before anything is put in order."""
    newest = listings.agg(F.max("first_day_exposition")).scalar()
    watched = listings.filter(F.coalesce(F.col("days_exposition") >= 0, F.lit(True))) \
        .withColumn("days", F.coalesce("days_exposition", F.datediff(newest, "first_day_exposition")))
    per_day = watched.join(flats.select("id", "city"), "id").groupBy("city", "days") \
        .agg(F.count(F.lit(1)).alias("n"), F.count("days_exposition").alias("gone"))
    upto = Window.partitionBy("city").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    since = Window.partitionBy("city").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    stay = per_day.withColumn("stay", 1 - F.col("gone") / F.sum("n").over(since)).withColumn("share", F.product("stay").over(upto))

    def still(day: int) -> Column:
        share = F.coalesce(F.min(F.when(F.col("days") <= day, F.col("share"))), F.lit(1.0))
        return F.when((share == 0) | (F.max("days") >= day), share).alias(f"still_{day}")

    median = F.min(F.when(F.col("share") <= 0.5 + 1e-9, F.col("days"))).cast("int")
    return stay.groupBy("city").agg(F.sum("n").alias("listings"), F.sum("gone").alias("removed"), still(30), still(90), still(180),
                                    median.alias("median_days"))


def _still_sql(day: int) -> str:
    share = f"coalesce(min(share) FILTER (WHERE days <= {day}), 1.0)"
    return f"CASE WHEN {share} = 0 OR max(days) >= {day} THEN {share} END AS still_{day}"


TIME_ON_MARKET_SQL = f"""
WITH l AS (SELECT city, days_exposition IS NOT NULL AS gone,
                  coalesce(days_exposition, (SELECT max(first_day_exposition) FROM listings) - first_day_exposition) AS days
           FROM listings JOIN flats USING (id) WHERE coalesce(days_exposition, 0) >= 0),
d AS (SELECT city, days, count(*) AS n, count(*) FILTER (WHERE gone) AS gone FROM l GROUP BY 1, 2),
r AS (SELECT *, 1 - gone / sum(n) OVER (PARTITION BY city ORDER BY days DESC) AS stay FROM d),
s AS (SELECT *, product(stay) OVER (PARTITION BY city ORDER BY days) AS share FROM r)
SELECT city, sum(n)::BIGINT AS listings, sum(gone)::BIGINT AS removed, {", ".join(map(_still_sql, (30, 90, 180)))},
       (min(days) FILTER (WHERE share <= 0.5 + 1e-9))::INT AS median_days FROM s GROUP BY city"""


# --- runners over a data folder ----------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "flats"), load(spark, data_dir, "listings")


def realty_trimmed_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_flats(load(spark, data_dir, "flats")).select("id")


def realty_ceiling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_path(spark, "ceiling_repair")
    return repair_ceilings(load(spark, data_dir, "flats"), f"{out}/flats", f"{out}/counts")


def realty_listing_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_speed_profile(*_tables(spark, data_dir))


def realty_listing_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_seasonality(*_tables(spark, data_dir))


def realty_monthly_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_unit_price(*_tables(spark, data_dir))


def realty_city_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_price_spread(*_tables(spark, data_dir))


def realty_region_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_price_level(*_tables(spark, data_dir))


def realty_fastest_selling_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return fastest_selling_cities(*_tables(spark, data_dir))


def realty_listing_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_anomaly_counts(*_tables(spark, data_dir))


def realty_price_by_rooms_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_by_rooms_rank(*_tables(spark, data_dir))


def realty_weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_activity(*_tables(spark, data_dir))


def listing_unit_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_price_trend(*_tables(spark, data_dir))


def realty_time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_on_market(load(spark, data_dir, "flats"), load(spark, data_dir, "listings"))
