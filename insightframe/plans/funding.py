"""Startup funding analytics: cleaning scraped company rows, funding duration groups, market
tiers and outliers, the typical-company table, funding-type profiles, yearly dynamics,
growing segments and returns over investment.

Inputs are ``companies`` (40 text-heavy columns as scraped, with repeated rows) and
``fund_returns`` (one row per year, one column per funding type). Cleaning is column
expressions plus one ``distinct``; market collapsing and per-market fences are small side
tables joined back; the wide funding-type columns are summed in one aggregate and turned
long with ``unpivot`` rather than looped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightframe.functions import (
    days_between, midpoint, parse_number, parse_timestamp, pct_change,
    safe_ratio,
)
from insightframe.operators.aggregates import top_k_with_other
from insightframe.operators.compare import (
    aligned_ratio, count_and_volume_shares, index_to_base, median_quadrants, period_change, period_value,
)
from insightframe.operators.quantiles import whole_table_quantiles, with_quantiles
from insightframe.operators.stats import series_stability, trend_class, with_trend
from insightframe.operators.outliers import (
    category_sizes, collapse_rare, flag_outliers, mask_outliers, outlier_share_by_group,
    size_tier,
)
from insightframe.session import materialize, new_output_path
from insightframe.sources.tables import load

# The thirteen funding types, as named by the company columns and the returns table.
FUNDING_TYPES = ["seed", "venture", "equity_crowdfunding", "undisclosed", "convertible_note",
                 "debt_financing", "angel", "grant", "private_equity", "post_ipo_equity",
                 "post_ipo_debt", "secondary_market", "product_crowdfunding"]
TEXT_COLUMNS = ["name", "homepage_url", "category_list", "market", "status", "country_code",
                "state_code", "region", "city"]
DATE_COLUMNS = ["founded_at", "first_funding_at", "mid_funding_at", "last_funding_at"]
UNKNOWN = "unknown"
MIN_YEAR = 1000
MIN_COMPANIES_PER_YEAR = 50
BASE_YEAR, TARGET_YEAR = 2013, 2014
# The order in which the dates of a company should follow each other.
DATE_ORDER = ["founded_at", "first_funding_at", "mid_funding_at", "last_funding_at"]
# Funding types common enough for a comparison of their return trends.
MAIN_TYPES = ["venture", "debt_financing", "private_equity", "seed", "angel"]


# --- cleaning ----------------------------------------------------------------------------

def parse_companies(raw: DataFrame) -> DataFrame:
    """Typed columns: the amount parsed (commas and spaces removed, junk NULL, then 0) and the
    four dates parsed as yyyy-MM-dd timestamps (NULL when malformed or before year 1000)."""
    typed = {"funding_total_usd": F.coalesce(parse_number("funding_total_usd"), F.lit(0.0))}
    for c in DATE_COLUMNS:
        typed[c] = parse_timestamp(F.trim(F.col(c)), min_year=MIN_YEAR)
    return raw.withColumns(typed)


def parsing_report(raw: DataFrame) -> DataFrame:
    """Missing values of each parsed column before and after parsing, in one aggregate."""
    parsed = {"funding_total_usd": parse_number("funding_total_usd")}
    for c in DATE_COLUMNS:
        parsed[c] = parse_timestamp(F.trim(F.col(c)), min_year=MIN_YEAR)
    wide = raw.agg(*[F.struct(F.lit(c).alias("column"),
                              F.count_if(F.col(c).isNull()).alias("missing_before"),
                              F.count_if(e.isNull()).alias("missing_after")).alias(c)
                     for c, e in parsed.items()])
    return wide.select(F.explode(F.array(*parsed)).alias("r")).select("r.*")


def prepare_companies(raw: DataFrame) -> DataFrame:
    """In order: parse amounts and dates, fill missing text with 'unknown', drop rows repeated
    in every column, and fill a missing midpoint date with first + (last - first) / 2."""
    p = parse_companies(raw).fillna(UNKNOWN, subset=TEXT_COLUMNS).distinct()
    mid = F.coalesce(F.col("mid_funding_at"), midpoint("first_funding_at", "last_funding_at"))
    return p.withColumn("mid_funding_at", mid)


def date_ranges(raw: DataFrame) -> DataFrame:
    """Per parsed date column, in the order the dates of a company should follow: rows with a
    date, the earliest and latest, and rows whose date lies before the preceding column's."""
    dates = raw.select(*[parse_timestamp(F.trim(F.col(c)), min_year=MIN_YEAR).cast("date").alias(c)
                         for c in DATE_ORDER])
    per = []
    for before, c in zip([None, *DATE_ORDER], DATE_ORDER):
        early = F.count_if(F.col(c) < F.col(before)) if before else F.lit(None).cast("bigint")
        per.append(F.struct(F.lit(c).alias("column"), F.count(c).alias("parsed"), F.min(c).alias("earliest"),
                            F.max(c).alias("latest"), early.alias("before_previous")))
    return dates.agg(F.array(*per).alias("r")).select(F.inline("r"))


def write_prepared_companies(raw: DataFrame, path: str, report_path: str) -> DataFrame:
    """Writes the parsing report and the clean company table; returns the clean table."""
    parsing_report(raw).write.parquet(report_path)
    prepare_companies(raw).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"AND year(try_strptime(trim({c}), '%Y-%m-%d')) >= {MIN_YEAR} "
            f"THEN try_strptime(trim({c}), '%Y-%m-%d') END")


def _prepared_sql() -> str:
    amount = ("coalesce(CASE WHEN isnan(TRY_CAST(regexp_replace(funding_total_usd, '[,\\s]', '', 'g') AS DOUBLE)) "
              "THEN NULL ELSE TRY_CAST(regexp_replace(funding_total_usd, '[,\\s]', '', 'g') AS DOUBLE) END, 0.0)")
    cols = []
    for c in ["name", "homepage_url", "category_list", "market", "funding_total_usd", "status",
              "country_code", "state_code", "region", "city", "funding_rounds", "participants",
              "founded_at", "founded_month", "founded_quarter", "founded_year",
              "first_funding_at", "mid_funding_at", "last_funding_at", *FUNDING_TYPES,
              "round_a", "round_b", "round_c", "round_d", "round_e", "round_f", "round_g", "round_h"]:
        if c in TEXT_COLUMNS:
            cols.append(f"coalesce({c}, '{UNKNOWN}') AS {c}")
        elif c == "funding_total_usd":
            cols.append(f"{amount} AS {c}")
        elif c in DATE_COLUMNS:
            cols.append(f"{_date_sql(c)} AS {c}")
        else:
            cols.append(f'"{c}"')
    return f"""(SELECT * REPLACE (coalesce(mid_funding_at,
      first_funding_at + to_microseconds((epoch_us(last_funding_at) - epoch_us(first_funding_at)) // 2)) AS mid_funding_at)
  FROM (SELECT DISTINCT {", ".join(cols)} FROM companies))"""


DATE_RANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({_date_sql(c)})::BIGINT AS parsed, min({_date_sql(c)})::DATE AS earliest,
       max({_date_sql(c)})::DATE AS latest,
       {f"count(*) FILTER (WHERE {_date_sql(c)} < {_date_sql(before)})" if before else "NULL"}::BIGINT AS before_previous
FROM companies""" for before, c in zip([None, *DATE_ORDER], DATE_ORDER))

PREPARED_COMPANIES = _prepared_sql()
PREPARE_COMPANIES_SQL = f"SELECT * FROM {PREPARED_COMPANIES}"


# --- markets and outliers ----------------------------------------------------------------

def market_tiers(companies: DataFrame, mid: int = 35, mass: int = 120) -> DataFrame:
    """Markets (lower-cased, stripped) by size tier: number of markets and of companies."""
    sizes = category_sizes(companies, "market").withColumn("tier", size_tier(F.col("rows"), mid, mass))
    return sizes.groupBy("tier").agg(F.count(F.lit(1)).alias("markets"),
                                     F.sum("rows").cast("bigint").alias("companies"))


_LABEL_SQL = r"lower(regexp_replace(market, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"
_TIER_SQL = "CASE WHEN n > 120 THEN 'mass' WHEN n >= 35 THEN 'mid' ELSE 'niche' END"

MARKET_TIERS_SQL = f"""
WITH s AS (SELECT {_LABEL_SQL} AS label, count(*) AS n FROM {PREPARED_COMPANIES} GROUP BY 1)
SELECT {_TIER_SQL} AS tier, count(*)::BIGINT AS markets, sum(n)::BIGINT AS companies FROM s GROUP BY 1"""

COLLAPSED_COMPANIES = f"""(
WITH p AS (SELECT *, {_LABEL_SQL} AS label FROM {PREPARED_COMPANIES}),
s AS (SELECT label, count(*) AS n FROM p GROUP BY 1)
SELECT p.*, CASE WHEN n > 120 THEN p.label WHEN n >= 35 THEN 'mid' ELSE 'niche' END AS market_category
FROM p JOIN s USING (label))"""


def with_market_category(companies: DataFrame) -> DataFrame:
    return collapse_rare(companies, "market", "market_category")


def outliers_by_market(companies: DataFrame) -> DataFrame:
    """Per collapsed market: companies, funding outliers (1.5 IQR rule within the market),
    outlier share, median and maximum funding."""
    markets = with_market_category(companies).drop("market").withColumnRenamed("market_category", "market")
    per = outlier_share_by_group(markets, "funding_total_usd", "market")
    return per.select("market", F.col("rows").alias("companies"), "outliers", "outlier_share",
                      F.col("median").alias("median_usd"), F.col("max").alias("max_usd"))


FENCED_COMPANIES = f"""(
WITH c AS {COLLAPSED_COMPANIES},
f AS (SELECT market_category, quantile_cont(funding_total_usd, 0.25) AS q1,
             quantile_cont(funding_total_usd, 0.75) AS q3 FROM c GROUP BY 1)
SELECT c.*, (funding_total_usd < q1 - 1.5 * (q3 - q1) OR funding_total_usd > q3 + 1.5 * (q3 - q1)) AS is_outlier
FROM c JOIN f USING (market_category))"""

OUTLIERS_BY_MARKET_SQL = f"""
SELECT market_category AS market, count(*)::BIGINT AS companies,
       count(*) FILTER (WHERE is_outlier)::BIGINT AS outliers,
       (count(*) FILTER (WHERE is_outlier))::DOUBLE / count(*) AS outlier_share,
       quantile_cont(funding_total_usd, 0.5) AS median_usd, max(funding_total_usd) AS max_usd
FROM {FENCED_COMPANIES} GROUP BY 1"""


def iqr_summary(companies: DataFrame, value: str = "funding_total_usd", k: float = 1.5) -> DataFrame:
    """Quartiles and fences of ``value`` with counts and shares of typical rows (between the
    quartiles, inclusive) and of outliers (strictly outside the fences)."""
    # The quartiles are one row of two numbers: read back and used as literals.
    q = whole_table_quantiles(companies, {value: {"q1": 0.25, "q3": 0.75}})
    if q["q1"] is None:
        fences = {c: None for c in ("q1", "q3", "iqr", "lower_fence", "upper_fence")}
    else:
        iqr = q["q3"] - q["q1"]
        fences = {"q1": q["q1"], "q3": q["q3"], "iqr": iqr,
                  "lower_fence": q["q1"] - k * iqr, "upper_fence": q["q3"] + k * iqr}
    s = {c: F.lit(x).cast("double") for c, x in fences.items()}
    v = F.col(value)
    counts = companies.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((v >= s["q1"]) & (v <= s["q3"])).alias("typical"),
        F.count_if((v < s["lower_fence"]) | (v > s["upper_fence"])).alias("outliers"))
    return counts.select(
        *[s[c].alias(c) for c in ("q1", "q3", "iqr", "lower_fence", "upper_fence")], "typical",
        safe_ratio("typical", "_n").alias("typical_share"), "outliers",
        safe_ratio("outliers", "_n").alias("outlier_share"))


IQR_SUMMARY_SQL = f"""
WITH p AS {PREPARED_COMPANIES},
f AS (SELECT quantile_cont(funding_total_usd, 0.25) AS q1, quantile_cont(funding_total_usd, 0.75) AS q3 FROM p)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (WHERE funding_total_usd BETWEEN q1 AND q3)::BIGINT AS typical,
       (count(*) FILTER (WHERE funding_total_usd BETWEEN q1 AND q3))::DOUBLE / count(*) AS typical_share,
       count(*) FILTER (WHERE funding_total_usd < q1 - 1.5 * (q3 - q1)
                          OR funding_total_usd > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
       (count(*) FILTER (WHERE funding_total_usd < q1 - 1.5 * (q3 - q1)
                          OR funding_total_usd > q3 + 1.5 * (q3 - q1)))::DOUBLE / count(*) AS outlier_share
FROM p, f GROUP BY q1, q3"""


# --- the typical-company table -----------------------------------------------------------

TYPICAL_COLUMNS = ["name", "market_category", "funding_total_usd", "funding_rounds",
                   "mid_funding_year", *FUNDING_TYPES]
TYPICAL_INPUTS = ["name", "market", "funding_total_usd", "funding_rounds", "mid_funding_at", *FUNDING_TYPES]


STAGES = ["prepared", "without_outliers", "dated", "active_years"]


def with_stage(companies: DataFrame, min_per_year: int = MIN_COMPANIES_PER_YEAR) -> DataFrame:
    """Companies with their market category, midpoint year and ``stage``, the last of ``STAGES`` that each
    reaches: 1 if its funding is no outlier of its market, 2 if it also has a midpoint year, 3
    if at least ``min_per_year`` such companies share that year."""
    flagged = flag_outliers(with_market_category(companies), "funding_total_usd", "market_category") \
        .withColumn("mid_funding_year", F.year("mid_funding_at"))
    dated = F.col("mid_funding_year").isNotNull()
    years = flagged.filter(~F.col("is_outlier") & dated).groupBy("mid_funding_year").agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") >= min_per_year)
    stage = F.when(F.col("is_outlier"), 0).when(~dated, 1).when(F.col("_n").isNull(), 2).otherwise(3)
    return flagged.join(years, "mid_funding_year", "left").withColumn("stage", stage).drop("is_outlier", "_n")


def typical_companies(companies: DataFrame, min_per_year: int = MIN_COMPANIES_PER_YEAR) -> DataFrame:
    """Collapsed markets, per-market funding outliers removed, rows without a midpoint year
    removed, and years with fewer than ``min_per_year`` remaining companies removed."""
    return with_stage(companies, min_per_year).filter(F.col("stage") == 3).select(*TYPICAL_COLUMNS)


def stage_report(staged: DataFrame) -> DataFrame:
    """Rows kept and percent lost against the first stage, per stage, counted in one pass."""
    kept = [F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.count_if(F.col("stage") >= i).alias("rows"))
            for i, name in enumerate(STAGES)]
    counts = staged.agg(F.count(F.lit(1)).alias("_all"), F.array(*kept).alias("_kept"))
    return counts.select("_all", F.inline("_kept")) \
        .select("step", "stage", "rows", (100 - safe_ratio("rows", "_all", 100.0)).alias("pct_lost"))


def write_typical_companies(companies: DataFrame, path: str, report_path: str) -> DataFrame:
    """Writes the typical-company table (persisted, since six analyses read it) and the stage
    report; returns the written table."""
    staged = materialize(with_stage(companies).select(*TYPICAL_COLUMNS, "stage"), "staged_companies")
    staged.filter(F.col("stage") == 3).drop("stage").write.parquet(path)
    stage_report(staged).write.parquet(report_path)
    return companies.sparkSession.read.parquet(path)


TYPICAL_COMPANIES = f"""(
WITH d AS (SELECT *, year(mid_funding_at)::INT AS mid_funding_year FROM {FENCED_COMPANIES}
           WHERE NOT is_outlier AND mid_funding_at IS NOT NULL)
SELECT name, market_category, funding_total_usd, funding_rounds, mid_funding_year, {", ".join(FUNDING_TYPES)}
FROM d WHERE mid_funding_year IN (SELECT mid_funding_year FROM d GROUP BY 1 HAVING count(*) >= 50))"""

TYPICAL_COMPANIES_SQL = f"SELECT * FROM {TYPICAL_COMPANIES}"

CLEANING_STAGES_SQL = f"""
WITH d AS (SELECT *, year(mid_funding_at) AS y FROM {FENCED_COMPANIES} WHERE NOT is_outlier),
s AS (SELECT 0 AS step, 'prepared' AS stage, (SELECT count(*) FROM {PREPARED_COMPANIES}) AS rows
      UNION ALL SELECT 1, 'without_outliers', (SELECT count(*) FROM d)
      UNION ALL SELECT 2, 'dated', (SELECT count(*) FROM d WHERE y IS NOT NULL)
      UNION ALL SELECT 3, 'active_years', (SELECT count(*) FROM {TYPICAL_COMPANIES}))
SELECT step, stage, rows::BIGINT AS rows,
       100 - 100.0 * rows / (SELECT rows FROM s WHERE step = 0) AS pct_lost FROM s"""


# --- groups and years --------------------------------------------------------------------

def duration_groups(companies: DataFrame) -> DataFrame:
    """Single-round, funded within a year, or over more than a year (first to last funding,
    whole days floored); count and volume shares, mean and median funding per group."""
    days = days_between("first_funding_at", "last_funding_at")
    group = (F.when(F.col("funding_rounds") == 1, "single_round")
             .when(days <= 365, "within_year").otherwise("over_year"))
    g = companies.withColumn("funding_group", group)
    per = count_and_volume_shares(g, "funding_group", "funding_total_usd")
    return per.select("funding_group", F.col("rows").alias("companies"), F.col("row_share").alias("company_share"),
                      F.col("total").alias("total_usd"), "volume_share", F.col("mean").alias("mean_usd"),
                      F.col("median").alias("median_usd"))


DURATION_GROUPS_SQL = f"""
WITH g AS (SELECT *, CASE WHEN funding_rounds = 1 THEN 'single_round'
                          WHEN floor((epoch_us(last_funding_at) - epoch_us(first_funding_at)) / 86400000000) <= 365
                          THEN 'within_year' ELSE 'over_year' END AS funding_group
           FROM {PREPARED_COMPANIES})
SELECT funding_group, count(*)::BIGINT AS companies, count(*) / (SELECT count(*) FROM g) AS company_share,
       sum(funding_total_usd) AS total_usd, sum(funding_total_usd) / (SELECT sum(funding_total_usd) FROM g) AS volume_share,
       avg(funding_total_usd) AS mean_usd, quantile_cont(funding_total_usd, 0.5) AS median_usd
FROM g GROUP BY 1"""


def year_completeness(companies: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Per founding year from the first to the last present: companies, the previous year's
    count (0 if absent) and 'complete' / 'incomplete' / 'no_data'."""
    y = companies.filter(F.col("founded_at").isNotNull()).select(F.year("founded_at").alias("year"))
    per = y.groupBy("year").agg(F.count(F.lit(1)).alias("companies"))
    bounds = per.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    prev = per.select((F.col("year") + 1).alias("year"), F.col("companies").alias("previous"))
    out = spine.join(per, "year", "left").join(prev, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
        F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"))
    status = (F.when(F.col("companies") == 0, "no_data")
              .when(F.col("companies") >= ratio * F.col("previous"), "complete").otherwise("incomplete"))
    return out.withColumn("status", status)


YEAR_COMPLETENESS_SQL = f"""
WITH y AS (SELECT year(founded_at) AS year, count(*) AS n FROM {PREPARED_COMPANIES}
           WHERE founded_at IS NOT NULL GROUP BY 1),
s AS (SELECT unnest(range((SELECT min(year) FROM y), (SELECT max(year) FROM y) + 1)) AS year)
SELECT s.year::INT AS year, coalesce(a.n, 0)::BIGINT AS companies, coalesce(b.n, 0)::BIGINT AS previous,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 'no_data'
            WHEN coalesce(a.n, 0) >= 0.8 * coalesce(b.n, 0) THEN 'complete' ELSE 'incomplete' END AS status
FROM s LEFT JOIN y a ON a.year = s.year LEFT JOIN y b ON b.year = s.year - 1"""


def yearly_dynamics(typical: DataFrame) -> DataFrame:
    """Per funding year: companies, total funding, median and mean round size
    (funding / rounds), and the median's change against exactly the previous year."""
    r = typical.withColumn("round_usd", safe_ratio("funding_total_usd", "funding_rounds")) \
        .withColumnRenamed("mid_funding_year", "year")
    per = r.groupBy("year").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("funding_total_usd").alias("total_usd"),
        F.avg("round_usd").alias("mean_round"))
    per = with_quantiles(per, r, "round_usd", {"median_round": 0.5}, ["year"])
    prev = per.select((F.col("year") + 1).alias("year"), F.col("median_round").alias("_prev"))
    return per.join(prev, "year", "left").select(
        F.col("year").cast("int").alias("year"), "companies", "total_usd", "median_round", "mean_round",
        pct_change(F.col("median_round"), F.col("_prev")).alias("median_change_pct"))


YEARLY_DYNAMICS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN funding_rounds <> 0 THEN funding_total_usd / funding_rounds END AS round_usd
           FROM {TYPICAL_COMPANIES}),
p AS (SELECT mid_funding_year AS year, count(*)::BIGINT AS companies, sum(funding_total_usd) AS total_usd,
             quantile_cont(round_usd, 0.5) AS median_round, avg(round_usd) AS mean_round FROM r GROUP BY 1)
SELECT a.year::INT AS year, a.companies, a.total_usd, a.median_round, a.mean_round,
       CASE WHEN b.median_round <> 0 THEN 100 * (a.median_round - b.median_round) / b.median_round END AS median_change_pct
FROM p a LEFT JOIN p b ON b.year = a.year - 1"""


# --- funding types -----------------------------------------------------------------------

def type_totals(typical: DataFrame, types=FUNDING_TYPES) -> DataFrame:
    """Per funding type: total (0 when empty) and companies with a positive amount; one wide
    aggregate over the table turned into one row per type."""
    wide = typical.agg(*[F.struct(F.lit(t).alias("funding_type"),
                                  F.coalesce(F.sum(t), F.lit(0.0)).cast("double").alias("total_usd"),
                                  F.count_if(F.col(t) > 0).alias("users")).alias(t) for t in types])
    return wide.select(F.explode(F.array(*types)).alias("r")).select("r.*")


def type_profile(typical: DataFrame, types=FUNDING_TYPES) -> DataFrame:
    """Volume, users and mean per user for each funding type, with 'popular_small' (users
    above and per-user below the medians over types) and 'rare_large' (the reverse)."""
    t = type_totals(typical, types).withColumn("per_user", safe_ratio("total_usd", "users"))
    return median_quadrants(t, "users", "per_user", "popular_small", "rare_large")


def _types_long_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS funding_type, coalesce(sum({t}), 0)::DOUBLE AS total_usd, "
        f"count(*) FILTER (WHERE {t} > 0)::BIGINT AS users FROM {source}" for t in FUNDING_TYPES)


TYPE_PROFILE_SQL = f"""
WITH t AS (SELECT *, CASE WHEN users > 0 THEN total_usd / users END AS per_user
           FROM ({_types_long_sql(TYPICAL_COMPANIES)})),
m AS (SELECT quantile_cont(users, 0.5) AS mu, quantile_cont(per_user, 0.5) AS mp FROM t)
SELECT funding_type, total_usd, users, per_user,
       CASE WHEN users > mu AND per_user < mp THEN 'popular_small'
            WHEN users < mu AND per_user > mp THEN 'rare_large' END AS quadrant
FROM t, m"""


def top_types_with_other(typical: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` largest funding types by volume plus 'other' for the rest when positive."""
    totals = type_totals(typical).select("funding_type", "total_usd")
    return top_k_with_other(totals, "funding_type", "total_usd", k)


TOP_TYPES_WITH_OTHER_SQL = f"""
WITH t AS (SELECT funding_type, total_usd,
                  row_number() OVER (ORDER BY total_usd DESC, funding_type) AS pos
           FROM ({_types_long_sql(TYPICAL_COMPANIES)})),
a AS (SELECT funding_type, total_usd FROM t WHERE pos <= 8
      UNION ALL SELECT 'other', sum(total_usd) FROM t WHERE pos > 8 HAVING sum(total_usd) > 0)
SELECT funding_type, total_usd, total_usd / (SELECT sum(total_usd) FROM t) AS share FROM a"""


def returns_long(returns: DataFrame, types=FUNDING_TYPES) -> DataFrame:
    return returns.select(F.col("year").cast("int").alias("year"), *types) \
        .unpivot(["year"], list(types), "funding_type", "returned_m")


def returns_vs_investment(typical: DataFrame, returns: DataFrame) -> DataFrame:
    """All-time returns (millions, NULL years counted as 0) over all-time investment
    (millions) per funding type; years are not aligned."""
    invested = type_totals(typical).select("funding_type", (F.col("total_usd") / 1e6).alias("invested_m"))
    returned = returns_long(returns).groupBy("funding_type") \
        .agg(F.coalesce(F.sum("returned_m"), F.lit(0.0)).alias("returns_m"))
    return invested.join(returned, "funding_type", "left") \
        .withColumn("returns_m", F.coalesce("returns_m", F.lit(0.0))) \
        .withColumn("ratio", safe_ratio("returns_m", "invested_m"))


RETURNS_VS_INVESTMENT_SQL = f"""
WITH t AS ({_types_long_sql(TYPICAL_COMPANIES)}),
r AS ({" UNION ALL ".join(f"SELECT '{t}' AS funding_type, coalesce(sum({t}), 0)::DOUBLE AS returns_m FROM fund_returns" for t in FUNDING_TYPES)})
SELECT t.funding_type, t.total_usd / 1e6 AS invested_m, r.returns_m,
       CASE WHEN t.total_usd <> 0 THEN r.returns_m / (t.total_usd / 1e6) END AS ratio
FROM t JOIN r USING (funding_type)"""


def growing_segments(typical: DataFrame, base: int = BASE_YEAR, target: int = TARGET_YEAR,
                     k: int = 8) -> DataFrame:
    """Mass segments whose funding grew from ``base`` to ``target`` (target > base > 0): the
    ``k`` with the highest growth rate (ties by segment), each with every year of the data,
    the growth and a yearly index rebased so that ``base`` is 100."""
    mass = typical.filter(~F.col("market_category").isin("mid", "niche"))
    per = mass.groupBy(F.col("market_category").alias("segment"), F.col("mid_funding_year").alias("year")) \
        .agg(F.sum("funding_total_usd").alias("f"))
    seg = period_change(per, ["segment"], "year", "f", base, target, fill=0.0).select(
        "segment", F.col("base_value").alias("f2013"), F.col("target_value").alias("f2014"),
        F.col("change").alias("growth_amount"), F.col("change_pct").alias("growth_rate"))
    seg = seg.filter((F.col("f2014") > F.col("f2013")) & (F.col("f2013") > 0))
    # One row per qualifying segment: the ranking window runs over a small aggregate.
    w = Window.orderBy(F.col("growth_rate").desc(), F.col("segment"))
    top = seg.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
    years = mass.agg(F.sort_array(F.collect_set("mid_funding_year"))).scalar()
    grid = top.withColumn("year", F.explode(years))
    out = grid.join(per, ["segment", "year"], "left").withColumn("f", F.coalesce("f", F.lit(0.0)))
    out = index_to_base(out, ["segment"], "year", "f", base)
    return out.select("segment", F.col("year").cast("int").alias("year"), "f2013", "f2014",
                      "growth_amount", "growth_rate", "index")


GROWING_SEGMENTS_SQL = f"""
WITH m AS (SELECT * FROM {TYPICAL_COMPANIES} WHERE market_category NOT IN ('mid', 'niche')),
p AS (SELECT market_category AS segment, mid_funding_year AS year, sum(funding_total_usd) AS f FROM m GROUP BY 1, 2),
s AS (SELECT segment, coalesce(sum(f) FILTER (WHERE year = 2013), 0.0) AS f2013,
             coalesce(sum(f) FILTER (WHERE year = 2014), 0.0) AS f2014 FROM p GROUP BY 1),
g AS (SELECT *, f2014 - f2013 AS growth_amount, 100 * (f2014 - f2013) / f2013 AS growth_rate
      FROM s WHERE f2014 > f2013 AND f2013 > 0
      QUALIFY row_number() OVER (ORDER BY 100 * (f2014 - f2013) / f2013 DESC, segment) <= 8),
y AS (SELECT DISTINCT mid_funding_year AS year FROM m)
SELECT g.segment, y.year::INT AS year, f2013, f2014, growth_amount, growth_rate,
       100 * coalesce(p.f, 0.0) / f2013 AS index
FROM g CROSS JOIN y LEFT JOIN p ON p.segment = g.segment AND p.year = y.year"""


def segment_year_totals(typical: DataFrame) -> DataFrame:
    """Companies and funding of every segment in every year of the table, 0 where a segment
    had none."""
    per = typical.groupBy(F.col("market_category").alias("segment"), F.col("mid_funding_year").cast("int").alias("year")) \
        .agg(F.count(F.lit(1)).alias("companies"), F.sum("funding_total_usd").alias("total_usd"))
    years = typical.agg(F.collect_set(F.col("mid_funding_year").cast("int"))).scalar()
    grid = typical.select(F.col("market_category").alias("segment")).distinct().withColumn("year", F.explode(years))
    return grid.join(per, ["segment", "year"], "left").fillna(0, ["companies", "total_usd"])


SEGMENT_YEAR_TOTALS_SQL = f"""
WITH t AS (SELECT market_category AS segment, mid_funding_year AS year, funding_total_usd AS f FROM {TYPICAL_COMPANIES}),
s AS (SELECT DISTINCT segment FROM t), y AS (SELECT DISTINCT year FROM t)
SELECT s.segment, y.year::INT AS year, count(t.f)::BIGINT AS companies, coalesce(sum(t.f), 0.0) AS total_usd
FROM s CROSS JOIN y LEFT JOIN t ON t.segment = s.segment AND t.year = y.year GROUP BY 1, 2"""


def yearly_return_ratios(typical: DataFrame, returns: DataFrame, k: float = 1.5) -> DataFrame:
    """Per year present in both tables and funding type: returns in dollars over investment
    (NULL unless investment is positive), with ratios outside the type's fences masked."""
    invested = typical.groupBy(F.col("mid_funding_year").cast("int").alias("year")) \
        .agg(*[F.coalesce(F.sum(t), F.lit(0.0)).alias(t) for t in FUNDING_TYPES])
    returned = returns.select(F.col("year").cast("int").alias("year"),
                              *[F.col(t).cast("double").alias(t) for t in FUNDING_TYPES])
    ratios = aligned_ratio(returned, invested, ["year"], FUNDING_TYPES, scale=1e6,
                           measure="funding_type", out="raw_ratio")
    # One row per shared year and type: a bounded summary, so single-pass quartiles suffice.
    return mask_outliers(ratios, "raw_ratio", "funding_type", k, out="ratio", small=True) \
        .select("year", "funding_type", "raw_ratio", "ratio")


def _return_ratios_sql() -> str:
    inv = " UNION ALL ".join(f"SELECT mid_funding_year AS year, '{t}' AS funding_type, coalesce(sum({t}), 0) AS invested "
                             f"FROM {TYPICAL_COMPANIES} GROUP BY 1" for t in FUNDING_TYPES)
    ret = " UNION ALL ".join(f"SELECT year, '{t}' AS funding_type, {t} AS returned FROM fund_returns" for t in FUNDING_TYPES)
    return f"""(
WITH i AS ({inv}), r AS ({ret}),
x AS (SELECT i.year::INT AS year, i.funding_type,
             CASE WHEN invested > 0 THEN returned * 1e6 / invested END AS raw_ratio
      FROM i JOIN r ON r.year = i.year AND r.funding_type = i.funding_type),
f AS (SELECT funding_type, quantile_cont(raw_ratio, 0.25) AS q1, quantile_cont(raw_ratio, 0.75) AS q3
      FROM x WHERE raw_ratio IS NOT NULL GROUP BY 1)
SELECT year, x.funding_type, raw_ratio,
       CASE WHEN raw_ratio BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN raw_ratio END AS ratio
FROM x LEFT JOIN f USING (funding_type))"""


RETURN_RATIOS = _return_ratios_sql()
YEARLY_RETURN_RATIOS_SQL = f"SELECT * FROM {RETURN_RATIOS}"


def rising_return_types(ratios: DataFrame, types=MAIN_TYPES) -> DataFrame:
    """Among the types whose masked ratio rises over the years, the one with the smallest
    relative spread ('steadiest') and the one with the largest slope ('steepest'); ties go to
    the first name. Types with fewer than three ratios have no slope and take no part."""
    rising = series_stability(ratios.filter(F.col("funding_type").isin(types)), ["funding_type"], "year", "ratio",
                              extra=[F.count("ratio").alias("points")]).filter(F.col("slope") > 0)
    row = F.struct("funding_type", "points", F.col("mean").alias("mean_ratio"), "slope", "cv")
    steadiest = F.min_by(row, F.struct(F.col("cv").isNull(), F.col("cv"), F.col("funding_type")))
    steepest = F.min_by(row, F.struct(-F.col("slope"), F.col("funding_type")))
    picks = rising.agg(F.array(F.struct(F.lit("steadiest").alias("pick"), steadiest.alias("r")),
                               F.struct(F.lit("steepest").alias("pick"), steepest.alias("r"))).alias("p"))
    return picks.select(F.inline("p")).filter(F.col("r").isNotNull()).select("pick", "r.*")


RISING_RETURN_TYPES_SQL = f"""
WITH s AS (SELECT funding_type, count(ratio)::BIGINT AS points, avg(ratio) AS mean_ratio,
                  regr_slope(ratio, year::DOUBLE) AS slope,
                  CASE WHEN avg(ratio) > 0 THEN stddev_samp(ratio) / avg(ratio) END AS cv
           FROM {RETURN_RATIOS} WHERE funding_type IN ({", ".join(f"'{t}'" for t in MAIN_TYPES)})
           GROUP BY 1 HAVING count(ratio) >= 3),
r AS (SELECT * FROM s WHERE slope > 0)
SELECT * FROM (SELECT 'steadiest' AS pick, * FROM r ORDER BY cv NULLS LAST, funding_type LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'steepest' AS pick, * FROM r ORDER BY slope DESC, funding_type LIMIT 1)"""


def return_trend_lines(ratios: DataFrame, types=MAIN_TYPES) -> DataFrame:
    """Each year's masked ratio of the main types beside the type's least-squares line."""
    main = ratios.filter(F.col("funding_type").isin(types)).select("funding_type", "year", "ratio")
    return with_trend(main, "year", "ratio", ["funding_type"])


RETURN_TREND_LINES_SQL = f"""
SELECT funding_type, year, ratio, CASE WHEN count(*) OVER t >= 3
       THEN avg(ratio) OVER t + regr_slope(ratio, year::DOUBLE) OVER t * (year - avg(year) OVER t) END AS trend
FROM {RETURN_RATIOS} WHERE ratio IS NOT NULL AND funding_type IN ({", ".join(f"'{t}'" for t in MAIN_TYPES)})
WINDOW t AS (PARTITION BY funding_type)"""


def return_scorecard(ratios: DataFrame, min_coverage: float = 0.3, band: float = 0.01,
                     base: int = BASE_YEAR, target: int = TARGET_YEAR) -> DataFrame:
    """Per funding type from the masked ratios: level, stability (cv = std / mean, NULL for a
    mean at or below 0), coverage, least-squares trend class and the base-to-target change."""
    per = series_stability(ratios, ["funding_type"], "year", "ratio", extra=[
        period_value("year", "ratio", base).alias("_b"), period_value("year", "ratio", target).alias("_t")])
    return per.filter(F.col("coverage") > min_coverage).select(
        "funding_type", "mean", "median", "std", "cv", "coverage", "slope",
        trend_class("slope", band).alias("trend"), (F.col("cv") < 1).alias("stable"),
        pct_change(F.col("_t"), F.col("_b")).alias("change_pct"))


RETURN_SCORECARD_SQL = f"""
WITH s AS (SELECT funding_type, avg(ratio) AS mean, quantile_cont(ratio, 0.5) AS median,
                  stddev_samp(ratio) AS std, count(ratio)::DOUBLE / count(*) AS coverage,
                  CASE WHEN regr_count(ratio, year::DOUBLE) >= 3 THEN regr_slope(ratio, year::DOUBLE) END AS slope,
                  max(ratio) FILTER (WHERE year = 2013) AS b, max(ratio) FILTER (WHERE year = 2014) AS t
           FROM {RETURN_RATIOS} GROUP BY 1)
SELECT funding_type, mean, median, std, CASE WHEN mean > 0 THEN std / mean END AS cv, coverage, slope,
       CASE WHEN slope > 0.01 THEN 'growing' WHEN slope < -0.01 THEN 'declining'
            WHEN slope IS NOT NULL THEN 'flat' END AS trend,
       (CASE WHEN mean > 0 THEN std / mean END) < 1 AS stable,
       CASE WHEN b <> 0 THEN 100 * (t - b) / b END AS change_pct
FROM s WHERE coverage > 0.3"""


# --- runners over a data folder ----------------------------------------------------------

def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_companies(load(spark, data_dir, "companies"))


def _written(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the clean company rows, written once for an analysis that reads
    them several times (market sizes, fences, the rows themselves)."""
    return materialize(_prepared(spark, data_dir).select(*columns), "companies_clean")


def _typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical-company table, written once so that an analysis on top of it scans a
    narrow table instead of re-running the fences of every market."""
    return materialize(typical_companies(_written(spark, data_dir, *TYPICAL_INPUTS)), "typical_companies")


def funding_prepare_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_path(spark, "funding_prepare")
    return write_prepared_companies(load(spark, data_dir, "companies"), f"{out}/companies_clean",
                                    f"{out}/parsing_report")


def funding_typical_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_path(spark, "funding_typical")
    return write_typical_companies(_written(spark, data_dir, *TYPICAL_INPUTS), f"{out}/typical_companies",
                                   f"{out}/stage_report")


def funding_cleaning_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_report(with_stage(_written(spark, data_dir, "market", "funding_total_usd", "mid_funding_at")))


def funding_parsing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing_report(load(spark, data_dir, "companies"))


def funding_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_ranges(load(spark, data_dir, "companies"))


def funding_segment_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_year_totals(_typical(spark, data_dir))


def funding_rising_return_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return rising_return_types(yearly_return_ratios(_typical(spark, data_dir),
                                                    load(spark, data_dir, "fund_returns")))


def funding_duration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_groups(_written(spark, data_dir, "funding_rounds", "first_funding_at", "last_funding_at",
                                    "funding_total_usd"))


def funding_market_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_tiers(_prepared(spark, data_dir))


def funding_outliers_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers_by_market(_written(spark, data_dir, "market", "funding_total_usd"))


def funding_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return iqr_summary(_written(spark, data_dir, "funding_total_usd"))


def funding_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_completeness(_prepared(spark, data_dir))


def funding_yearly_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_dynamics(_typical(spark, data_dir))


def funding_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_profile(_typical(spark, data_dir))


def funding_top_types_with_other(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_types_with_other(_typical(spark, data_dir))


def funding_returns_vs_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_vs_investment(_typical(spark, data_dir), load(spark, data_dir, "fund_returns"))


def funding_growing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return growing_segments(_typical(spark, data_dir))


def funding_yearly_return_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_return_ratios(_typical(spark, data_dir), load(spark, data_dir, "fund_returns"))


def funding_return_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_scorecard(yearly_return_ratios(_typical(spark, data_dir),
                                                 load(spark, data_dir, "fund_returns")))


def funding_return_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_trend_lines(yearly_return_ratios(_typical(spark, data_dir),
                                                   load(spark, data_dir, "fund_returns")))
