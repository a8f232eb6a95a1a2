"""Bank churn analytics: customer preparation, churn rates by feature, numeric profiles,
distributions per churn class and phi-K associations.

Input is one ``bank_customers`` table (one row per ``userid``). Per-feature breakdowns are
computed by unpivoting the features into (feature, value) rows inside one scan and grouping
once, instead of one pass per feature.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.functions import null_flag, safe_ratio
from insightframe.operators.quantiles import with_quantiles
from insightframe.operators.association import phik_matrix, target_associations
from insightframe.operators.compare import profile_by_flag, rate_by_value
from insightframe.operators.columns import downcast_integers, integer_columns, normalize_column_names
from insightframe.operators.distributions import fixed_width_histogram, gaussian_kde, scatter_points
from insightframe.operators.scoring import out_of_fold_scores
from insightframe.operators.stats import proportion_tests
from insightframe.session import new_output_path
from insightframe.sources.tables import load

KEY = "userid"
CATEGORICAL_FEATURES = ["City", "Gender", "Objects", "Products", "CreditCard", "Loyalty", "has_balance"]
NUMERIC_FEATURES = ["score", "Age", "Balance", "estimated_salary"]
PROFILE_FEATURES = ["score", "Age", "Objects", "Products", "CreditCard", "Loyalty",
                    "estimated_salary", "Churn"]
PHIK_FEATURES = ["score", "City", "Gender", "Age", "Objects", "Balance", "Products",
                 "CreditCard", "Loyalty", "estimated_salary", "Churn"]
PHIK_INTERVAL = ["score", "Age", "Objects", "Balance", "Products", "estimated_salary"]
HISTOGRAM_WIDTHS = {"Age": 1.0, "Balance": 10000.0}
CHURN_TEST_FLAGS = ["Loyalty", "CreditCard", "has_balance"]
SEGMENT_FEATURES = ["City", "Gender", "age_group", "Objects", "Products", "CreditCard", "Loyalty", "has_balance"]
SCORE_CATEGORIES = ["City", "Gender", "Objects", "Products", "CreditCard", "Loyalty"]
SCORE_MEASURES = ["score", "Age", "Balance", "estimated_salary"]


def with_balance_flag(customers: DataFrame, balance: str = "Balance") -> DataFrame:
    return customers.withColumn("has_balance", null_flag(balance, present=True))


# --- preparation -------------------------------------------------------------------------

def prepare_customers(customers: DataFrame, key: str = KEY) -> DataFrame:
    """snake_case column names (failing on a collision), integer columns narrowed to the
    smallest type holding their range (the key keeps its type), and ``has_balance``."""
    named = normalize_column_names(customers)
    narrow = [c for c in integer_columns(named) if c != key]
    return with_balance_flag(downcast_integers(named, narrow), "balance")


def write_prepared_customers(customers: DataFrame, path: str) -> DataFrame:
    prepare_customers(customers).write.parquet(path)
    return customers.sparkSession.read.parquet(path)


PREPARE_CUSTOMERS_SQL = """
SELECT userid, score::SMALLINT AS score, City AS city, Gender AS gender, Age::TINYINT AS age,
       Objects::TINYINT AS objects, Balance AS balance, Products::TINYINT AS products,
       CreditCard::TINYINT AS credit_card, Loyalty::TINYINT AS loyalty, estimated_salary,
       Churn::TINYINT AS churn, LastName AS last_name, FirstName AS first_name,
       (Balance IS NOT NULL)::INT AS has_balance
FROM bank_customers"""


# --- churn by feature --------------------------------------------------------------------

def churn_profile(customers: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """Churn rate per value of each categorical feature beside the overall rate."""
    per = rate_by_value(with_balance_flag(customers), F.col("Churn") == 1, features,
                        rows="customers", positives="churned")
    return per.withColumnRenamed("rate", "churn_rate")


CHURN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feature, {'(Balance IS NOT NULL)::INT' if f == 'has_balance' else f}::VARCHAR AS value,
       count(*)::BIGINT AS customers, count(*) FILTER (WHERE Churn = 1)::BIGINT AS churned,
       (count(*) FILTER (WHERE Churn = 1))::DOUBLE / count(*) AS churn_rate,
       (SELECT (count(*) FILTER (WHERE Churn = 1))::DOUBLE / count(*) FROM bank_customers) AS overall_rate,
       (count(*) FILTER (WHERE Churn = 1))::DOUBLE / count(*)
         - (SELECT (count(*) FILTER (WHERE Churn = 1))::DOUBLE / count(*) FROM bank_customers) AS diff
FROM bank_customers GROUP BY 2""" for f in CATEGORICAL_FEATURES)


def numeric_by_churn(customers: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Non-NULL count, mean and median of each numeric feature per churn class."""
    longer = customers.select(F.col("Churn").alias("churn"),
                              *[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot(["churn"], list(features), "feature", "v")
    summary = longer.groupBy("feature", "churn").agg(F.count("v").alias("n"), F.avg("v").alias("mean"))
    return with_quantiles(summary, longer, "v", {"median": 0.5}, ["feature", "churn"])


NUMERIC_BY_CHURN_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feature, Churn AS churn, count({f})::BIGINT AS n, avg({f}::DOUBLE) AS mean,
       quantile_cont({f}::DOUBLE, 0.5) AS median FROM bank_customers GROUP BY Churn"""
    for f in NUMERIC_FEATURES)


def missing_balance_profile(customers: DataFrame, features=PROFILE_FEATURES) -> DataFrame:
    """Customers with and without a balance: count, mean and median of other features."""
    return profile_by_flag(with_balance_flag(customers), "has_balance", features, rows="customers")


MISSING_BALANCE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT (Balance IS NOT NULL)::INT AS has_balance, '{f}' AS feature, count(*)::BIGINT AS customers,
       avg({f}::DOUBLE) AS mean, quantile_cont({f}::DOUBLE, 0.5) AS median
FROM bank_customers GROUP BY 1""" for f in PROFILE_FEATURES)


def churn_crosstab(customers: DataFrame) -> DataFrame:
    """Customers per number of products held and churn class (0 when absent)."""
    return customers.groupBy(F.col("Products").alias("products")).agg(
        F.count_if(F.col("Churn") == 0).alias("churn_0"),
        F.count_if(F.col("Churn") == 1).alias("churn_1"))


CHURN_CROSSTAB_SQL = """
SELECT Products AS products, count(*) FILTER (WHERE Churn = 0)::BIGINT AS churn_0,
       count(*) FILTER (WHERE Churn = 1)::BIGINT AS churn_1 FROM bank_customers GROUP BY 1"""


# --- distributions -----------------------------------------------------------------------

def histograms_by_churn(customers: DataFrame, widths=HISTOGRAM_WIDTHS) -> DataFrame:
    """Fixed-width histograms of each feature per churn class on shared edges, as densities."""
    parts = []
    for feature, width in widths.items():
        h = fixed_width_histogram(customers.select(F.col("Churn").alias("churn"), feature),
                                  feature, width, by=["churn"])
        parts.append(h.select(F.lit(feature).alias("feature"), "churn", "lo", "hi", "count", "density"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _histogram_sql(feature: str, width: float) -> str:
    return f"""SELECT * FROM (
WITH e AS (SELECT floor(min({feature}))::DOUBLE AS lo, round_even(max({feature}), 0) AS top
           FROM bank_customers WHERE {feature} IS NOT NULL),
b AS (SELECT lo, floor((top - lo) / {width})::INT AS nb FROM e),
cls AS (SELECT Churn, count({feature}) AS n FROM bank_customers WHERE {feature} IS NOT NULL GROUP BY Churn),
spine AS (SELECT Churn, n, unnest(range(0, nb)) AS bin FROM cls, b),
cnt AS (SELECT Churn, least(floor(({feature} - lo) / {width}), nb - 1)::INT AS bin, count(*) AS c
        FROM bank_customers, b WHERE {feature} IS NOT NULL AND {feature} <= lo + nb * {width} GROUP BY 1, 2)
SELECT '{feature}' AS feature, s.Churn AS churn, b.lo + s.bin * {width} AS lo,
       b.lo + (s.bin + 1) * {width} AS hi, coalesce(c.c, 0)::BIGINT AS count,
       coalesce(c.c, 0) / (s.n * {width}) AS density
FROM spine s CROSS JOIN b LEFT JOIN cnt c ON c.Churn = s.Churn AND c.bin = s.bin)"""


HISTOGRAMS_BY_CHURN_SQL = " UNION ALL ".join(_histogram_sql(f, w) for f, w in HISTOGRAM_WIDTHS.items())


def age_density_by_churn(customers: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of age per churn class on a ``points``-point grid."""
    k = gaussian_kde(customers.select(F.col("Churn").alias("churn"), "Age"), "Age", by=["churn"],
                     points=points)
    return k.select("churn", F.col("point").cast("int").alias("point"), "x", "density")


AGE_DENSITY_BY_CHURN_SQL = """
WITH s AS (SELECT Churn, count(Age) AS n, stddev_samp(Age) * pow(count(Age), -0.2) AS h,
                  min(Age) AS mn, max(Age) - min(Age) AS r FROM bank_customers GROUP BY Churn),
g AS (SELECT Churn, n, h, unnest(range(0, 1000)) AS point, mn, r FROM s),
x AS (SELECT Churn, n, h, point, (mn - r / 2) + point * (2 * r / 999) AS x FROM g)
SELECT x.Churn AS churn, point::INT AS point, x.x,
       sum(exp(-0.5 * pow((x.x - a.Age) / x.h, 2)) / sqrt(2 * pi())) / (x.n * x.h) AS density
FROM x JOIN bank_customers a ON a.Churn = x.Churn AND a.Age IS NOT NULL
GROUP BY x.Churn, point, x.x, x.n, x.h"""


def salary_balance_points(customers: DataFrame) -> DataFrame:
    """Distinct complete (salary, balance) pairs per churn class with their weights."""
    points = customers.select(F.col("Churn").alias("churn"), "estimated_salary", F.col("Balance").alias("balance"))
    return scatter_points(points, "estimated_salary", "balance", ["churn"])


SALARY_BALANCE_POINTS_SQL = """
SELECT Churn AS churn, estimated_salary, Balance AS balance, count(*)::BIGINT AS count
FROM bank_customers WHERE estimated_salary IS NOT NULL AND Balance IS NOT NULL GROUP BY 1, 2, 3"""


# --- associations ------------------------------------------------------------------------

def customer_phik(customers: DataFrame, bins: int = 10) -> DataFrame:
    return phik_matrix(customers, PHIK_FEATURES, PHIK_INTERVAL, bins)


def churn_associations(customers: DataFrame) -> DataFrame:
    return target_associations(customer_phik(customers), "Churn")


# --- risk of leaving ---------------------------------------------------------------------

def churn_rate_tests(customers: DataFrame, flags=CHURN_TEST_FLAGS) -> DataFrame:
    """Whether active customers, card holders and those with a balance churn at another rate than the rest."""
    return proportion_tests(with_balance_flag(customers), F.col("Churn") == 1, flags)


def churn_segments(customers: DataFrame, features=SEGMENT_FEATURES) -> DataFrame:
    """Churn of every group of customers that two or three features describe together, with the lower
    end of the rate's 95% Wilson interval (``safe_rate``), so that tiny groups don't lead a ranking.

    Customers are counted once per combination of all features; the groups add up those counts."""
    age = F.when(F.col("Age") < 40, "under_40").when(F.col("Age") <= 60, "40_60").otherwise("over_60")
    known = with_balance_flag(customers).withColumn("age_group", age)
    cells = known.groupBy(*[F.coalesce(F.col(f).cast("string"), F.lit("NULL")).alias(f) for f in features]) \
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("Churn") == 1).alias("_c"))
    pair = lambda f: F.concat(F.lit(f"{f}="), F.col(f))
    names = [F.concat_ws(", ", *map(pair, some)) for size in (2, 3) for some in combinations(features, size)]
    groups = cells.select(F.explode(F.array(*names)).alias("segment"), "_n", "_c").groupBy("segment") \
        .agg(F.sum("_n").alias("customers"), F.sum("_c").alias("churned"))
    overall = customers.agg(safe_ratio(F.count_if(F.col("Churn") == 1), F.count(F.lit(1)))).scalar()
    n, p, z2 = F.col("customers"), F.col("churn_rate"), F.lit(1.959964 ** 2)
    wilson = (p + z2 / (2 * n) - F.sqrt(z2 * (p * (1 - p) / n + z2 / (4 * n * n)))) / (1 + z2 / n)
    return groups.withColumn("churn_rate", safe_ratio("churned", "customers")) \
        .withColumn("lift", safe_ratio("churn_rate", overall)) \
        .withColumn("safe_rate", F.when(F.col("churned") == 0, 0.0).otherwise(wilson))


def _churn_segments_sql(features) -> str:
    of = {"has_balance": "(Balance IS NOT NULL)::INT",
          "age_group": "CASE WHEN Age < 40 THEN 'under_40' WHEN Age <= 60 THEN '40_60' ELSE 'over_60' END"}
    groups = " UNION ALL ".join(
        "SELECT concat({}) AS segment, Churn FROM bank_customers".format(", ', ', ".join(f"'{f}=', {of.get(f, f)}" for f in some))
        for size in (2, 3) for some in combinations(features, size))
    return f"""
WITH s AS (SELECT segment, count(*)::BIGINT AS customers, count(*) FILTER (WHERE Churn = 1)::BIGINT AS churned FROM ({groups}) GROUP BY 1),
r AS (SELECT *, churned / customers AS p, 1.959964::DOUBLE ^ 2 AS z2 FROM s)
SELECT segment, customers, churned, p AS churn_rate,
       p / nullif((SELECT count(*) FILTER (WHERE Churn = 1) / count(*) FROM bank_customers), 0) AS lift,
       CASE WHEN churned = 0 THEN 0 ELSE (p + z2 / (2 * customers) - sqrt(z2 * (p * (1 - p) / customers + z2 / (4.0 * customers ^ 2))))
                                         / (1 + z2 / customers) END AS safe_rate
FROM r"""


CHURN_SEGMENTS_SQL = _churn_segments_sql(SEGMENT_FEATURES)


def churn_scores(customers: DataFrame) -> DataFrame:
    """Every customer's estimated probability of churning, learnt from other customers only."""
    scored = out_of_fold_scores(customers, KEY, F.col("Churn") == 1, SCORE_CATEGORIES, SCORE_MEASURES,
                                carry=[F.col("Churn").alias("churn")])
    return scored.withColumnRenamed("score", "churn_score")


# --- runners over a data folder ----------------------------------------------------------

def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bank_customers")


def bank_prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_prepared_customers(_customers(spark, data_dir),
                                    f"{new_output_path(spark, 'bank_prepare')}/customers_prepared")


def bank_churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_profile(_customers(spark, data_dir))


def bank_numeric_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_by_churn(_customers(spark, data_dir))


def bank_missing_balance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_balance_profile(_customers(spark, data_dir))


def bank_churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_crosstab(_customers(spark, data_dir))


def bank_age_histogram_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms_by_churn(_customers(spark, data_dir))


def bank_age_density_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_density_by_churn(_customers(spark, data_dir))


def bank_salary_balance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_balance_points(_customers(spark, data_dir))


def bank_phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_phik(_customers(spark, data_dir))


def bank_churn_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_associations(_customers(spark, data_dir))


def bank_churn_rate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate_tests(_customers(spark, data_dir))


def bank_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_segments(_customers(spark, data_dir))


def bank_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the score table and returns it."""
    path = f"{new_output_path(spark, 'churn_scores')}/churn_scores"
    churn_scores(_customers(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
