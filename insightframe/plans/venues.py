"""Restaurant market analytics: data quality, duplicates, capacity, ratings, chains, prices and
associations between venue attributes.

Input is one ``venues`` table (one row per venue id). Every analysis is one or two grouped
aggregates over it; per-category fences are a small side table joined back (Spark broadcasts
it once adaptive execution has measured it), so no window ever spans a whole category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightframe.functions import contains_all, null_flag, round_half_even, safe_ratio
from insightframe.operators.compare import one_vs_rest, segment_mix
from insightframe.operators.merging import merged_records, replaced_records, with_survivor
from insightframe.operators.quality import duplicate_rows, duplicate_verdicts, null_rate_by_group, rule_counts
from insightframe.operators.quantiles import aggregate_with_quantiles, exact_quantiles, with_quantiles
from insightframe.operators.stats import linear_trend, pearson_pairs
from insightframe.session import materialize, new_output_path
from insightframe.sources.tables import load

CENTRAL = "Central"
# Districts from the centre outwards, in the order the price gradient uses.
DISTRICT_ORDER = ["Central", "North", "North-East", "East", "South-East", "South",
                  "South-West", "West", "North-West"]
NUMERIC_COLUMNS = ["rating", "chain", "seats", "middle_avg_bill", "middle_coffee_cup"]
MISSINGNESS_COLUMNS = ["seats", "hours", "price", "avg_bill", "middle_avg_bill"]
# Opening-hours words for "daily" and "round the clock" (Russian source text).
DAILY_WORD = "ежедневно"
ROUND_THE_CLOCK_WORD = "круглосуточно"


# --- preparation -------------------------------------------------------------------------

def prepare_venues(venues: DataFrame) -> DataFrame:
    """Every input column plus integer seats, missing flags for seats and bill, and the
    round-the-clock flag (both words in the hours text, any order and case); keeps every row."""
    return venues.select(
        "*",
        F.col("seats").cast("bigint").alias("seats_int"),
        null_flag("seats").alias("seats_missing"),
        null_flag("middle_avg_bill").alias("bill_missing"),
        contains_all("hours", DAILY_WORD, ROUND_THE_CLOCK_WORD).alias("is_24_7"),
    )


def write_prepared_venues(venues: DataFrame, path: str) -> DataFrame:
    """Writes the prepared table to ``path`` and returns it."""
    prepare_venues(venues).write.parquet(path)
    return venues.sparkSession.read.parquet(path)


PREPARE_VENUES_SQL = f"""
SELECT *, CAST(trunc(seats) AS BIGINT) AS seats_int,
       (seats IS NULL)::INT AS seats_missing, (middle_avg_bill IS NULL)::INT AS bill_missing,
       coalesce(regexp_matches(lower(hours), '{DAILY_WORD}')
                AND regexp_matches(lower(hours), '{ROUND_THE_CLOCK_WORD}'), false) AS is_24_7
FROM venues"""


# --- quality -----------------------------------------------------------------------------

def duplicate_audit(venues: DataFrame) -> DataFrame:
    """Groups of venues sharing a normalised name and address (case and white space never
    matter); per group: copies, distinct categories and districts, and the verdict
    'true_duplicate' when both are 1, else 'different'."""
    return duplicate_verdicts(venues, ["name", "address"], {"category": "categories", "district": "districts"})


def _norm_sql(c: str) -> str:
    return rf"lower(regexp_replace(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g'))"


DUPLICATE_AUDIT_SQL = f"""
SELECT {_norm_sql('name')} AS norm_name, {_norm_sql('address')} AS norm_address,
       count(*)::BIGINT AS copies, count(DISTINCT category)::BIGINT AS categories,
       count(DISTINCT district)::BIGINT AS districts,
       CASE WHEN count(DISTINCT category) = 1 AND count(DISTINCT district) = 1
            THEN 'true_duplicate' ELSE 'different' END AS verdict
FROM venues GROUP BY 1, 2 HAVING count(*) >= 2"""

REVIEW_COLUMNS = ["id", "name", "address", "district", "category", "rating", "middle_avg_bill"]


def duplicate_venue_rows(venues: DataFrame) -> DataFrame:
    """The venues behind each group of the duplicate audit, as stored, for a review by eye."""
    return duplicate_rows(venues.select(*REVIEW_COLUMNS), ["name", "address"])


DUPLICATE_ROWS_SQL = f"""
SELECT {_norm_sql('name')} AS norm_name, {_norm_sql('address')} AS norm_address, {", ".join(REVIEW_COLUMNS)}
FROM venues QUALIFY count(*) OVER (PARTITION BY {_norm_sql('name')}, {_norm_sql('address')}) >= 2"""


# What the records of one venue have to agree in before they are merged.
SAME_VENUE = ["category", "rating", "district"]


def merge_duplicates(venues: DataFrame, path: str, replaced_path: str) -> DataFrame:
    """Merges venues entered more than once under one name and address, letter case and white space
    aside, if they agree in category, rating and district. Writes one record a venue with its
    ``copies`` to ``path`` and every replaced record with its replacement's id to
    ``replaced_path``; returns the merged table."""
    marked = materialize(with_survivor(venues, "id", ["name", "address"], SAME_VENUE), "marked_venues")
    merged_records(marked, "id").write.parquet(path)
    replaced_records(marked, "id").write.parquet(replaced_path)
    return venues.sparkSession.read.parquet(path)


_VENUE_VALUES = ["name", "address", "district", "category", "hours", "rating", "chain", "seats", "price", "avg_bill",
                 "middle_avg_bill", "middle_coffee_cup"]

MERGE_DUPLICATES_SQL = f"""
WITH g AS (SELECT *, CASE WHEN {" AND ".join(f"min({c}) OVER same = max({c}) OVER same" for c in SAME_VENUE)}
                          THEN min(id) OVER same ELSE id END AS survivor
           FROM venues WINDOW same AS (PARTITION BY {_norm_sql('name')}, {_norm_sql('address')}))
SELECT survivor AS id, {", ".join(f"arg_min({c}, id) AS {c}" for c in _VENUE_VALUES)}, count(*)::BIGINT AS copies
FROM g GROUP BY survivor"""


def null_rate_by_category(venues: DataFrame, cols=MISSINGNESS_COLUMNS) -> DataFrame:
    """Per category and column: venues, missing values and their percentage, worst first."""
    return null_rate_by_group(venues, "category", cols, rows="venues")


NULL_RATE_BY_CATEGORY_SQL = " UNION ALL ".join(
    f"""SELECT category, '{c}' AS "column", count(*)::BIGINT AS venues,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing,
       100.0 * (count(*) FILTER (WHERE {c} IS NULL)) / count(*) AS missing_pct
FROM venues GROUP BY category""" for c in MISSINGNESS_COLUMNS)


def anomaly_rule_counts(venues: DataFrame) -> DataFrame:
    """Count and share of venues matching each data-quality rule."""
    c = F.col
    rules = {
        "seats_over_500": c("seats") > 500,
        "seats_zero": c("seats") == 0,
        "perfect_rating": c("rating") == 5,
        "rating_out_of_range": (c("rating") < 1) | (c("rating") > 5),
        "no_hours": c("hours").isNull(),
        "bill_without_level": c("middle_avg_bill").isNotNull() & c("price").isNull(),
        "coffee_with_bill": (c("category") == "coffee shop") & c("middle_avg_bill").isNotNull(),
    }
    return rule_counts(venues, rules).select("rule", "matched", "share")


_RULES_SQL = {
    "seats_over_500": "seats > 500", "seats_zero": "seats = 0", "perfect_rating": "rating = 5",
    "rating_out_of_range": "rating < 1 OR rating > 5", "no_hours": "hours IS NULL",
    "bill_without_level": "middle_avg_bill IS NOT NULL AND price IS NULL",
    "coffee_with_bill": "category = 'coffee shop' AND middle_avg_bill IS NOT NULL",
}
ANOMALY_RULE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{k}' AS rule, count(*) FILTER (WHERE {v})::BIGINT AS matched,
       (count(*) FILTER (WHERE {v}))::DOUBLE / count(*) AS share FROM venues"""
    for k, v in _RULES_SQL.items())


# --- categories --------------------------------------------------------------------------

def chain_share_by_category(venues: DataFrame) -> DataFrame:
    """Chain venues, all venues and the chain percentage per category."""
    return venues.groupBy("category").agg(
        F.count_if(F.col("chain") == 1).alias("chain_venues"),
        F.count(F.lit(1)).alias("venues"),
    ).withColumn("chain_pct", safe_ratio("chain_venues", "venues", 100.0))


CHAIN_SHARE_BY_CATEGORY_SQL = """
SELECT category, count(*) FILTER (WHERE chain = 1)::BIGINT AS chain_venues, count(*)::BIGINT AS venues,
       100.0 * (count(*) FILTER (WHERE chain = 1)) / count(*) AS chain_pct
FROM venues GROUP BY category"""


def typical_capacity(venues: DataFrame, cap: float = 500) -> DataFrame:
    """Per category over known seat counts: count, mean, median, median of the counts at or
    below ``cap`` and the number above it."""
    s = F.col("seats")
    seated = venues.filter(s.isNotNull())
    summary = seated.groupBy("category").agg(
        F.count(F.lit(1)).alias("with_seats"),
        F.avg(s).alias("mean_seats"),
        F.count_if(s > cap).alias("dropped"),
    )
    out = with_quantiles(summary, seated, "seats", {"median_seats": 0.5}, ["category"])
    out = with_quantiles(out, seated.filter(s <= cap), "seats", {"median_capped": 0.5}, ["category"])
    return out.select("category", "with_seats", "mean_seats", "median_seats", "median_capped", "dropped")


TYPICAL_CAPACITY_SQL = """
SELECT category, count(*)::BIGINT AS with_seats, avg(seats) AS mean_seats,
       quantile_cont(seats, 0.5) AS median_seats,
       quantile_cont(seats, 0.5) FILTER (WHERE seats <= 500) AS median_capped,
       count(*) FILTER (WHERE seats > 500)::BIGINT AS dropped
FROM venues WHERE seats IS NOT NULL GROUP BY category"""


def rating_by_category(venues: DataFrame) -> DataFrame:
    """Rating count, mean, median, sample std, range and perfect scores per category."""
    r = F.col("rating")
    summary = venues.groupBy("category").agg(
        F.count(F.lit(1)).alias("venues"),
        F.avg(r).alias("mean_rating"),
        F.stddev_samp(r).alias("std_rating"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
        F.count_if(r == 5.0).alias("perfect"),
    )
    return with_quantiles(summary, venues, "rating", {"median_rating": 0.5}, ["category"]).select(
        "category", "venues", "mean_rating", "median_rating", "std_rating", "min_rating", "max_rating",
        "perfect")


RATING_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS venues, avg(rating) AS mean_rating,
       quantile_cont(rating, 0.5) AS median_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       count(*) FILTER (WHERE rating = 5.0)::BIGINT AS perfect
FROM venues GROUP BY category"""


def box_stats(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles per group, fences at ``k`` IQR, whiskers at the furthest observed values
    inside the fences, and the number of values strictly outside them."""
    v = F.col(value)
    fences = exact_quantiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by])
    iqr = F.col("q3") - F.col("q1")
    fences = fences.withColumn("_lo", F.col("q1") - k * iqr).withColumn("_hi", F.col("q3") + k * iqr)
    j = df.select(by, value).join(fences.select(by, "_lo", "_hi"), by)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = j.groupBy(by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).cast("double").alias("low_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).cast("double").alias("high_whisker"),
        F.count_if(v.isNotNull() & ~inside).alias("outliers"),
    )
    return fences.join(whiskers, by).select(by, "q1", "median", "q3", "low_whisker",
                                            "high_whisker", "outliers")


RATING_BOX_STATS_SQL = """
WITH f AS (SELECT category, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
                  quantile_cont(rating, 0.75) AS q3 FROM venues GROUP BY category),
g AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM f)
SELECT g.category, q1, median, q3,
       min(rating) FILTER (WHERE rating >= lo) AS low_whisker,
       max(rating) FILTER (WHERE rating <= hi) AS high_whisker,
       count(*) FILTER (WHERE rating < lo OR rating > hi)::BIGINT AS outliers
FROM venues v JOIN g USING (category) GROUP BY g.category, q1, median, q3"""


def top_chains(venues: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest chains: chain-flagged venues whose exact name is carried by at least
    two venues (chain or not). Per name: venues, rating mean and std (3 places, half to
    even), the category of the smallest id, and the modal district (smallest on a tie)."""
    repeating = venues.groupBy("name").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") >= 2).select("name")
    chains = venues.filter(F.col("chain") == 1).join(repeating, "name", "left_semi")
    per = chains.groupBy("name").agg(
        F.count(F.lit(1)).alias("venues"),
        round_half_even(F.avg("rating"), 3).alias("rating_mean"),
        round_half_even(F.stddev_samp("rating"), 3).alias("rating_std"),
        F.min_by("category", "id").alias("first_category"),
        F.mode("district", deterministic=True).alias("district"),
    )
    return per.orderBy(F.col("venues").desc(), F.col("name").asc()).limit(k)


def top_chain_category_mix(venues: DataFrame, k: int = 15, good: float = 4.5) -> DataFrame:
    """Per category among the ``k`` largest chains: chains, their share of those chains, and
    the chains whose mean rating is at least ``good``."""
    top = top_chains(venues, k)
    mean = F.col("rating_mean")
    counts = top.groupBy(F.col("first_category").alias("category")).agg(
        F.count(F.lit(1)).alias("chains"), F.count_if(mean >= good).alias("well_rated"))
    total = top.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", safe_ratio(F.col("chains"), total))


TOP_CHAINS_SQL = """
WITH c AS (SELECT * FROM venues WHERE chain = 1 AND name IN (
             SELECT name FROM venues GROUP BY name HAVING count(*) >= 2)),
d AS (SELECT name, district, count(*) AS n FROM c GROUP BY 1, 2),
m AS (SELECT name, district FROM d QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, district) = 1)
SELECT c.name, count(*)::BIGINT AS venues, round_even(avg(rating), 3) AS rating_mean,
       round_even(stddev_samp(rating), 3) AS rating_std, arg_min(category, id) AS first_category,
       any_value(m.district) AS district
FROM c JOIN m USING (name) GROUP BY c.name ORDER BY venues DESC, c.name LIMIT 15"""


TOP_CHAIN_CATEGORIES_SQL = f"""
WITH t AS ({TOP_CHAINS_SQL})
SELECT first_category AS category, count(*)::BIGINT AS chains,
       count(*) FILTER (WHERE rating_mean >= 4.5)::BIGINT AS well_rated,
       count(*) / (SELECT count(*) FROM t) AS share
FROM t GROUP BY 1"""


# --- prices ------------------------------------------------------------------------------

def district_prices(venues: DataFrame, focus: str = CENTRAL) -> DataFrame:
    """Bill statistics per district, and per category inside the ``focus`` district; mean
    and median are rounded to whole roubles, half to even."""
    b = F.col("middle_avg_bill")
    # Each venue counts for its district and, inside ``focus``, for its category.
    groups = F.array(F.struct(F.lit("district").alias("scope"), F.col("district").alias("group")),
                     F.when(F.col("district") == focus, F.struct(F.lit(focus).alias("scope"), F.col("category").alias("group"))))
    keyed = venues.filter(b.isNotNull()).select(b, F.explode(F.array_compact(groups)).alias("g")).select("g.*", "middle_avg_bill")
    aggs = [F.count(F.lit(1)).alias("venues"), round_half_even(F.avg(b), 0).alias("mean_bill"),
            F.min(b).alias("min_bill"), F.max(b).alias("max_bill")]
    out = aggregate_with_quantiles(keyed, "middle_avg_bill", aggs, {"median_bill": 0.5}, ["scope", "group"])
    return out.select("scope", "group", "venues", "mean_bill",
                      round_half_even("median_bill", 0).alias("median_bill"), "min_bill", "max_bill")


DISTRICT_PRICES_SQL = """
SELECT 'district' AS scope, district AS "group", count(*)::BIGINT AS venues,
       round_even(avg(middle_avg_bill), 0) AS mean_bill,
       round_even(quantile_cont(middle_avg_bill, 0.5), 0) AS median_bill,
       min(middle_avg_bill) AS min_bill, max(middle_avg_bill) AS max_bill
FROM venues WHERE middle_avg_bill IS NOT NULL GROUP BY district
UNION ALL
SELECT 'Central', category, count(*)::BIGINT, round_even(avg(middle_avg_bill), 0),
       round_even(quantile_cont(middle_avg_bill, 0.5), 0), min(middle_avg_bill), max(middle_avg_bill)
FROM venues WHERE middle_avg_bill IS NOT NULL AND district = 'Central' GROUP BY category"""


def central_bill_premium(venues: DataFrame, focus: str = CENTRAL) -> DataFrame:
    """How much dearer the ``focus`` district is: its mean bill (whole roubles, half to even)
    against the unweighted mean of the other districts' rounded mean bills, with the
    difference and the ratio."""
    return one_vs_rest(venues, "district", "middle_avg_bill", focus, 0)


CENTRAL_BILL_PREMIUM_SQL = """
WITH m AS (SELECT district, round_even(avg(middle_avg_bill), 0) AS mean FROM venues
           WHERE middle_avg_bill IS NOT NULL AND district IS NOT NULL GROUP BY 1),
s AS (SELECT max(mean) FILTER (WHERE district = 'Central') AS focus_mean,
             avg(mean) FILTER (WHERE district <> 'Central') AS rest_mean,
             count(*) FILTER (WHERE district <> 'Central')::BIGINT AS rest_groups FROM m)
SELECT 'Central' AS focus, focus_mean, rest_mean, rest_groups, focus_mean - rest_mean AS difference,
       CASE WHEN rest_mean <> 0 THEN focus_mean / rest_mean END AS ratio FROM s"""


def price_gradient(venues: DataFrame, order=DISTRICT_ORDER) -> DataFrame:
    """Least-squares slope of the rounded district mean bills against the district's position
    in ``order``, renumbered 0, 1, 2 ... after districts without bills are removed."""
    means = venues.filter(F.col("middle_avg_bill").isNotNull()).groupBy("district") \
        .agg(round_half_even(F.avg("middle_avg_bill"), 0).alias("mean_bill"))
    listed = means.withColumn("_pos", F.array_position(F.array(*[F.lit(d) for d in order]),
                                                       F.col("district"))).filter(F.col("_pos") > 0)
    # At most one row per listed district, so the ordering window is over a tiny table.
    w = Window.orderBy("_pos")
    numbered = listed.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
    out = linear_trend(numbered, "x", "mean_bill", min_points=2)
    return out.select(F.col("points").alias("districts"), "slope", "intercept")


def _price_gradient_sql(order=DISTRICT_ORDER) -> str:
    values = ", ".join(f"('{d}', {i})" for i, d in enumerate(order))
    return f"""
WITH m AS (SELECT district, round_even(avg(middle_avg_bill), 0) AS y FROM venues
           WHERE middle_avg_bill IS NOT NULL GROUP BY district),
o AS (SELECT * FROM (VALUES {values}) t(district, pos)),
p AS (SELECT (row_number() OVER (ORDER BY pos) - 1)::DOUBLE AS x, y FROM m JOIN o USING (district))
SELECT count(*)::BIGINT AS districts,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept FROM p"""


PRICE_GRADIENT_SQL = _price_gradient_sql()


def category_mix(venues: DataFrame, focus: str = CENTRAL, k: int = 5) -> DataFrame:
    """Category shares inside the ``focus`` district beside overall shares, each side cut to
    its ``k`` largest categories (ties by name) and outer-aligned."""
    return segment_mix(venues, "category", "district", focus, k, "central_share", "overall_share")


CATEGORY_MIX_SQL = """
WITH c AS (SELECT category, count(*)::DOUBLE / sum(count(*)) OVER () AS s FROM venues
           WHERE district = 'Central' GROUP BY category
           QUALIFY row_number() OVER (ORDER BY count(*) DESC, category) <= 5),
a AS (SELECT category, count(*)::DOUBLE / sum(count(*)) OVER () AS s FROM venues GROUP BY category
      QUALIFY row_number() OVER (ORDER BY count(*) DESC, category) <= 5)
SELECT coalesce(c.category, a.category) AS category, c.s AS central_share, a.s AS overall_share
FROM c FULL OUTER JOIN a ON a.category = c.category"""


# --- associations ------------------------------------------------------------------------

def correlation_matrix(venues: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, pairwise complete."""
    return pearson_pairs(venues, cols)


def missingness_correlation(venues: DataFrame, cols=MISSINGNESS_COLUMNS) -> DataFrame:
    """Pearson correlation between the 0/1 missingness indicators of ``cols``."""
    flags = venues.select(*[null_flag(c).alias(c) for c in cols])
    return pearson_pairs(flags, cols, with_n=False)


def _pairs_sql(cols, source: str, with_n: bool) -> str:
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"{a}::DOUBLE", f"{b}::DOUBLE"
            r = "1.0" if a == b else f"corr({y}, {x})"
            n_col = f", regr_count({y}, {x})::BIGINT AS n" if with_n else ""
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b{n_col}, CASE WHEN regr_count({y}, {x}) >= 2 "
                f"AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN {r} END AS r FROM {source}")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _pairs_sql(NUMERIC_COLUMNS, "venues", True)
MISSINGNESS_CORRELATION_SQL = _pairs_sql(
    MISSINGNESS_COLUMNS,
    "(SELECT " + ", ".join(f"({c} IS NULL)::INT AS {c}" for c in MISSINGNESS_COLUMNS) + " FROM venues)",
    False)


# --- runners over a data folder ----------------------------------------------------------

def _venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "venues")


def venues_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    from insightframe.session import new_output_path

    return write_prepared_venues(_venues(spark, data_dir),
                                 f"{new_output_path(spark, 'venues_prepare')}/venues_prepared")


def venues_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_audit(_venues(spark, data_dir))


def venues_null_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_rate_by_category(_venues(spark, data_dir))


def venue_anomaly_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_rule_counts(_venues(spark, data_dir))


def venues_chain_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain_share_by_category(_venues(spark, data_dir))


def venues_typical_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return typical_capacity(_venues(spark, data_dir))


def venues_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_by_category(_venues(spark, data_dir))


def venue_rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_venues(spark, data_dir), "rating", "category")


def venues_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_chains(_venues(spark, data_dir))


def venues_top_chain_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_chain_category_mix(_venues(spark, data_dir))


def venues_central_bill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return central_bill_premium(_venues(spark, data_dir))


def venues_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_prices(_venues(spark, data_dir))


def venues_price_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_gradient(_venues(spark, data_dir))


def venues_category_mix_central(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mix(_venues(spark, data_dir))


def venues_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_venue_rows(_venues(spark, data_dir))


def venues_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(_venues(spark, data_dir))


def venues_missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return missingness_correlation(_venues(spark, data_dir))


def venues_merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_path(spark, "venues_merged")
    return merge_duplicates(_venues(spark, data_dir), f"{out}/venues", f"{out}/replaced_venues")
