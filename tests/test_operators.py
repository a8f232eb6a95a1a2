"""Operators on small rows built here, with the edge cases that matter: ties, NULLs, constant
columns, boundaries. Expected values are worked out by hand or by NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from insightframe.functions import (
    age_day_part, contains_all, days_between, midpoint, normalize_text, parse_number,
    parse_timestamp,
)
from insightframe.operators.association import phik_from_chi2, phik_matrix
from insightframe.operators.columns import downcast_integers, normalize_column_names, snake_case
from insightframe.operators.distributions import (
    equal_width_histogram, fixed_width_histogram, gaussian_kde,
)
from insightframe.operators.stats import (
    linear_trend, normal_model, pearson_pairs, ttest_one_sample, ttest_two_sample,
)
from insightframe.plans import funding, realty, rides, venues


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_age_day_part_drops_whole_months(spark):
    df = spark.createDataFrame([
        (dt.datetime(2021, 1, 20), dt.datetime(2021, 3, 5)),
        (dt.datetime(2021, 1, 20, 12), dt.datetime(2021, 1, 22, 11)),
        (dt.datetime(2021, 2, 28), dt.datetime(2021, 3, 1)),
        (dt.datetime(2021, 5, 5), dt.datetime(2021, 5, 5)),
    ], "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(age_day_part("s", "e")).collect()]
    assert got == [16, 1, 1, 0]


def test_days_between_floors_and_midpoint_may_land_on_noon(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 4))],
                               "s timestamp_ntz, e timestamp_ntz")
    r = df.select(days_between("s", "e").alias("d"), midpoint("s", "e").alias("m")).first()
    assert r.d == 3 and r.m == dt.datetime(2020, 1, 2, 12)


def test_parsers_turn_junk_into_null(spark):
    df = spark.createDataFrame([(" 1,250,000 ",), (" - ",), ("nan",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [1250000.0, None, None, None]
    d = spark.createDataFrame([("2021-01-05", "10:00:00"), ("2021-02-30", None), ("2021-1-5", None),
                               ("2021-01-05", None), ("2021-01-05", "25:00:00"), ("0019-01-01", None)],
                              "d string, t string")
    got = [r[0] for r in d.select(parse_timestamp("d", "t", min_year=1000)).collect()]
    assert got == [dt.datetime(2021, 1, 5, 10), None, None, dt.datetime(2021, 1, 5), None, None]


def test_text_normalisation_and_flags(spark):
    # Made-up opening-hours texts for the test.
    df = spark.createDataFrame([("  Cafe  One\t",), ("ЕЖЕДНЕВНО, круглосуточно",),
                                ("пн круглосуточно",), (None,)], "t string")
    norm = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert norm[0] == "cafe one"
    flags = [r[0] for r in df.select(contains_all("t", "ежедневно", "круглосуточно")).collect()]
    assert flags == [False, True, False, False]


def test_snake_case_and_collisions(spark):
    assert [snake_case(c) for c in ["CreditCard", " LastName ", "userid", "estimated_salary"]] == \
        ["credit_card", "last_name", "userid", "estimated_salary"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "CreditCard int, credit_card int"))


def test_downcast_picks_narrowest_type(spark):
    df = spark.createDataFrame([(1, 300, 70000, None), (-5, -300, 1, None)],
                               "a bigint, b bigint, c bigint, d bigint")
    types = {f.name: f.dataType.simpleString() for f in downcast_integers(df).schema.fields}
    assert types == {"a": "tinyint", "b": "smallint", "c": "int", "d": "bigint"}


def test_trimmed_flats_uses_discrete_percentiles(spark):
    flats = spark.createDataFrame([(i, float(i), None, None, None) for i in range(1, 101)],
                                  "id bigint, total_area double, rooms int, balcony int, ceiling_height double")
    assert realty.trimmed_flats(flats).count() == 98


def test_market_tier_boundaries(spark):
    sizes = [("a", 34), ("b", 35), ("c", 120), ("d", 121)]
    df = spark.createDataFrame([(m,) for m, n in sizes for _ in range(n)], "market string")
    got = {r.tier: (r.markets, r.companies) for r in funding.market_tiers(df).collect()}
    assert got == {"niche": (1, 34), "mid": (2, 155), "mass": (1, 121)}


def test_equal_width_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "amount double")
    got = [(r.bin, r["count"]) for r in equal_width_histogram(df, "amount", 2).orderBy("bin").collect()]
    assert got == [(0, 2), (1, 3)]
    same = spark.createDataFrame([(7.0,), (7.0,)], "amount double")
    counts = [r["count"] for r in equal_width_histogram(same, "amount", 3).orderBy("bin").collect()]
    assert counts == [2, 0, 0]


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(3).gamma(2.0, 10.0, 500)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r["count"] for r in equal_width_histogram(df, "x", 30).orderBy("bin").collect()]
    assert got == np.histogram(values, bins=30)[0].tolist()


def test_fixed_width_histogram_shared_edges(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.5), (1, 3.0), (1, 3.6)], "g int, v double")
    out = fixed_width_histogram(df, "v", 1.0, by=["g"]).orderBy("g", "lo").collect()
    # Edges 1, 2, 3, 4 (round(3.6) = 4): three bins per group, last one closed.
    assert [(r.g, r.lo, r["count"]) for r in out] == [
        (0, 1.0, 1), (0, 2.0, 1), (0, 3.0, 0), (1, 1.0, 0), (1, 2.0, 0), (1, 3.0, 2)]
    assert out[0].density == pytest.approx(0.5)


def test_kde_matches_direct_sum(spark):
    ages = [20, 25, 25, 30, 41]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    out = gaussian_kde(df, "age", points=11).orderBy("point").collect()
    s = np.std(ages, ddof=1)
    h = s * len(ages) ** -0.2
    x = np.linspace(min(ages) - 10.5, max(ages) + 10.5, 11)
    expected = [np.exp(-0.5 * ((xi - np.array(ages)) / h) ** 2).sum() / (len(ages) * h * math.sqrt(2 * math.pi))
                for xi in x]
    assert [r.x for r in out] == pytest.approx(x.tolist())
    assert [r.density for r in out] == pytest.approx(expected)


def test_student_tests_match_worked_example(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 4.0), ("a", 5.0), ("b", 1.0), ("b", 2.0), ("b", 3.0)],
                               "g string, v double")
    r = ttest_two_sample(df, "v", "g", "a", "b").first()
    assert r.t == pytest.approx(2.449490, abs=1e-6) and r.dof == 4
    assert r.p_value == pytest.approx(0.035242, abs=1e-6) and r.reject
    one = ttest_one_sample(df.filter("g = 'a'"), "v", 3.0).first()
    assert one.t == pytest.approx(math.sqrt(3)) and one.dof == 2


def test_normal_model_matches_worked_example(spark):
    df = spark.createDataFrame([(8.0,), (10.0,), (12.0,)], "v double")
    r = normal_model(df, "v", 12.0, 0.9).first()
    assert r.p_above == pytest.approx(0.158655, abs=1e-6)
    assert r.q90 == pytest.approx(12.563103, abs=1e-6)


def test_pearson_pairs_handle_constant_and_sparse_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 6.3, 5.0, None)],
                               "a double, b double, c double, d double")
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in pearson_pairs(df, ["a", "b", "c", "d"]).collect()}
    assert got[("a", "a")] == (3, 1.0)
    assert got[("a", "b")][1] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6.3])[0, 1])
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")][1] is None and got[("a", "d")] == (1, None)


def test_linear_trend_worked_example(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], "x double, y double")
    r = linear_trend(df, "x", "y").first()
    assert (r.points, r.slope, r.intercept) == (3, pytest.approx(2.0), pytest.approx(1.0))
    short = linear_trend(df.limit(2), "x", "y").first()
    assert short.slope is None


def test_box_stats_worked_example(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 100]], "category string, rating double")
    r = venues.box_stats(df, "rating", "category").first()
    assert (r.q1, r.q3, r.low_whisker, r.high_whisker, r.outliers) == (2.0, 4.0, 1.0, 4.0, 1)


def test_monthly_revenue_rounds_minutes_half_to_even(spark):
    enriched = spark.createDataFrame(
        [(1, "ultra", 1000.0, 10.5, 10, 6, 50, 8, 0), (1, "ultra", 500.0, 11.5, 12, 6, 50, 8, 0)],
        "user_id long, subscription_type string, distance double, duration double, minutes int, "
        "month int, start_ride_price int, minute_price int, subscription_fee int")
    r = rides.monthly_revenue(enriched).first()
    assert (r.minutes, r.revenue) == (22, 276.0)
    assert spark.range(1).select(F.bround(F.lit(10.5), 0), F.bround(F.lit(11.5), 0)).first() == Row(10.0, 12.0)


def test_phik_is_zero_for_independence_and_grows_with_dependence(spark):
    assert phik_from_chi2(3.0, 1000, 3, 3) == 0.0
    assert phik_from_chi2(5.0, 1000, 1, 3) is None
    rng = np.random.default_rng(7)
    x = rng.normal(size=3000)
    y = 0.8 * x + 0.6 * rng.normal(size=3000)
    z = rng.normal(size=3000)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x, y, z)],
                               "x double, y double, z double")
    m = {(r.col_a, r.col_b): r.phik for r in phik_matrix(df, ["x", "y", "z"], ["x", "y", "z"]).collect()}
    assert m[("x", "y")] == m[("y", "x")] and 0.6 < m[("x", "y")] <= 1.0
    assert m[("x", "z")] < 0.15 and m[("x", "x")] == 1.0


def test_phik_finds_the_correlation_of_tables_of_any_shape():
    def chi2(rho, r, k):
        """Of a normal relation cut into r x k cells, summed over a fine mesh of normal strips."""
        x = np.linspace(-5, 5, r * 600 + 1)
        mid = (x[:-1] + x[1:]) / 2
        weight = np.exp(-mid * mid / 2) * (x[1] - x[0]) / math.sqrt(2 * math.pi)
        edges = np.linspace(-5, 5, k + 1)
        spread = math.sqrt(max(1 - rho * rho, 1e-12))
        below = np.array([[math.erfc(-(b - rho * m) / spread / math.sqrt(2)) / 2 for b in edges] for m in mid])
        p = (np.diff(below, axis=1) * weight[:, None]).reshape(r, 600, k).sum(axis=1)
        p /= p.sum()
        independent = np.outer(p.sum(axis=1), p.sum(axis=0))
        return ((p - independent) ** 2 / independent).sum()

    n = 10 ** 6
    for r, k in [*((c, c) for c in range(2, 14)), (7, 10), (7, 2), (13, 11)]:
        pedestal, most = (r - 1) * (k - 1), n * min(r - 1, k - 1)
        observed = pedestal + (most - pedestal) * chi2(0.5, r, k) / chi2(1.0, r, k)
        assert phik_from_chi2(observed, n, r, k) == pytest.approx(0.5, abs=0.01), (r, k)


def test_exact_quantiles_match_brute_force(spark):
    from insightframe.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in rng.integers(0, 50, 3000)]            # one group holds most rows, many ties
    rows += [("wide", float(x)) for x in rng.normal(0, 1e6, 400)]
    rows += [("one", 5.0), ("nulls", None), ("wide", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = {"q0": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.9, "q4": 1.0}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    for discrete in (False, True):
        got = {r.g: r for r in exact_quantiles(df, "x", qs, ["g"], discrete=discrete).collect()}
        assert set(got) == set(groups)                      # an all-NULL group yields no row
        for g, xs in groups.items():
            a = np.sort(np.array(xs))
            for name, q in qs.items():
                if discrete:
                    want = a[max(math.ceil(q * len(a)) - 1, 0)]
                else:
                    want = np.quantile(a, q)                 # linear interpolation
                assert math.isclose(got[g][name], want, rel_tol=1e-12, abs_tol=1e-9), (g, name, discrete)


def test_whole_table_quantiles_match_brute_force(spark):
    from insightframe.operators.quantiles import whole_table_quantiles

    rng = np.random.default_rng(11)
    xs = [float(x) for x in rng.integers(0, 30, 500)] + [None, None]
    ys = [float(y) for y in rng.normal(2.7, 0.3, 502)]
    df = spark.createDataFrame(list(zip(xs, ys, [None] * len(xs))), "x double, y double, z double")
    spec = {"x": {"x_hi": 0.99}, "y": {"y_hi": 0.99, "y_lo": 0.01}, "z": {"z_mid": 0.5}}
    a, b = np.sort([x for x in xs if x is not None]), np.sort(ys)
    disc = whole_table_quantiles(df, spec, discrete=True)
    assert disc["x_hi"] == a[math.ceil(0.99 * len(a)) - 1]
    assert disc["y_hi"] == b[math.ceil(0.99 * len(b)) - 1] and disc["y_lo"] == b[math.ceil(0.01 * len(b)) - 1]
    assert disc["z_mid"] is None                              # an all-NULL column has no quantile
    cont = whole_table_quantiles(df, spec)
    assert math.isclose(cont["y_lo"], np.quantile(b, 0.01), rel_tol=1e-12)


def test_period_change_matches_periods_by_value_across_gaps(spark):
    from insightframe.operators.compare import index_to_base, period_change

    rows = [("a", 2010, 10.0), ("a", 2014, 15.0), ("b", 2013, 0.0), ("b", 2014, 5.0), ("c", 2014, 3.0)]
    df = spark.createDataFrame(rows, "g string, year int, v double")
    got = {r.g: r for r in period_change(df, ["g"], "year", "v", 2010, 2014).collect()}
    assert (got["a"].change, got["a"].change_pct) == (5.0, 50.0)     # 2010 -> 2014, not a lag
    assert got["b"].base_value is None and got["b"].change_pct is None
    filled = {r.g: r for r in period_change(df, ["g"], "year", "v", 2013, 2014, fill=0.0).collect()}
    assert filled["c"].change == 3.0 and filled["c"].change_pct is None  # zero base: no percent
    idx = {(r.g, r.year): r["index"] for r in index_to_base(df, ["g"], "year", "v", 2014).collect()}
    assert math.isclose(idx[("a", 2010)], 100.0 * 10 / 15) and idx[("b", 2013)] == 0.0
    assert index_to_base(df, ["g"], "year", "v", 2013).filter("g = 'b'").first()["index"] is None


def test_one_vs_rest_uses_unweighted_rounded_means(spark):
    from insightframe.operators.compare import one_vs_rest

    rows = [("C", 10.4), ("C", 11.0), ("N", 1.0), ("N", 2.0), ("N", 3.0), ("S", 4.5), (None, 99.0), ("S", None)]
    r = one_vs_rest(spark.createDataFrame(rows, "d string, v double"), "d", "v", "C").first()
    # C: mean 10.7 -> 11; N: 2; S: 4.5 -> 4 (half to even); rest = (2 + 4) / 2
    assert (r.focus_mean, r.rest_mean, r.rest_groups, r.difference) == (11.0, 3.0, 2, 8.0)
    assert math.isclose(r.ratio, 11 / 3)


def test_median_quadrants_leave_rows_on_a_median_out(spark):
    from insightframe.operators.compare import median_quadrants

    rows = [("a", 1.0, 9.0), ("b", 5.0, 1.0), ("c", 3.0, 5.0), ("d", 4.0, 2.0), ("e", 2.0, None)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = {r.k: r.quadrant for r in median_quadrants(df, "x", "y", "high_low", "low_high").collect()}
    # median x = 3, median y = (2 + 5) / 2 = 3.5
    assert got == {"a": "low_high", "b": "high_low", "c": None, "d": "high_low", "e": None}


def test_top_entity_rows_breaks_ties_by_key(spark):
    from insightframe.operators.compare import top_entity_rows

    details = spark.createDataFrame([(2, "x"), (2, "y"), (1, "z"), (3, "w")], "e int, v string")
    totals = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "e int, t double")
    assert sorted(r.v for r in top_entity_rows(details, totals, "e", "t").collect()) == ["z"]


def test_series_stability_and_trend_bands(spark):
    from insightframe.operators.stats import series_stability, trend_class

    rows = [("up", 2010, 1.0), ("up", 2011, 2.0), ("up", 2012, 3.0), ("up", 2013, None),
            ("flat", 2010, 5.0), ("flat", 2011, 5.005), ("flat", 2012, 5.0),
            ("short", 2010, -1.0), ("short", 2011, 1.0)]
    df = spark.createDataFrame(rows, "s string, year int, v double")
    got = {r.s: r for r in series_stability(df, ["s"], "year", "v")
           .withColumn("trend", trend_class("slope", 0.01)).collect()}
    assert got["up"].coverage == 0.75 and math.isclose(got["up"].slope, 1.0) and got["up"].trend == "growing"
    assert math.isclose(got["up"].cv, 1.0 / 2.0)              # std 1, mean 2
    assert got["flat"].trend == "flat" and abs(got["flat"].slope) < 0.01
    assert got["short"].slope is None and got["short"].trend is None   # fewer than 3 points
    assert got["short"].cv is None                            # mean 0: no cv


def test_count_and_volume_shares(spark):
    from insightframe.operators.compare import count_and_volume_shares

    rows = [("a", 1.0), ("a", 3.0), ("b", 6.0), ("b", None)]
    got = {r.g: r for r in count_and_volume_shares(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert (got["a"].rows, got["a"].row_share, got["a"].total, got["a"].volume_share) == (2, 0.5, 4.0, 0.4)
    assert (got["b"].mean, got["b"].median, got["a"].median) == (6.0, 6.0, 2.0)


def test_segment_mix_aligns_two_top_lists(spark):
    from insightframe.operators.compare import segment_mix

    rows = [("C", "cafe")] * 3 + [("C", "bar")] + [("N", "bar")] * 4 + [("N", "pub")] * 2
    got = {r.k: (r.segment_share, r.overall_share)
           for r in segment_mix(spark.createDataFrame(rows, "s string, k string"), "k", "s", "C", k=2).collect()}
    # inside C: cafe 3/4, bar 1/4; overall top 2: bar 5/10, cafe 3/10 (pub 2/10 cut)
    assert got == {"cafe": (0.75, 0.3), "bar": (0.25, 0.5)}


def test_rate_by_value_counts_null_feature_values_as_a_value(spark):
    from insightframe.operators.compare import rate_by_value

    rows = [("a", 1), ("a", 0), ("b", 1), (None, 0)]
    df = spark.createDataFrame(rows, "f string, y int")
    got = {(r.feature, r.value): (r.rows, r.positives, r.rate) for r in rate_by_value(df, F.col("y") == 1, ["f"]).collect()}
    assert got == {("f", "a"): (2, 1, 0.5), ("f", "b"): (1, 1, 1.0), ("f", None): (1, 0, 0.0)}
    assert rate_by_value(df, F.col("y") == 1, ["f"]).first().overall_rate == 0.5


def test_quality_operators_on_small_rows(spark):
    from insightframe.operators.quality import duplicate_verdicts, null_rate_by_group, rule_counts

    rows = [("Cafe  One", "Main St", "cafe", None), ("cafe one", " main st ", "cafe", "N"),
            ("Bar", "X", "bar", "C"), ("bar", "x", "pub", "C"), ("Solo", "Y", None, None)]
    df = spark.createDataFrame(rows, "name string, address string, category string, district string")
    v = {r.norm_name: (r.copies, r.categories, r.districts, r.verdict)
         for r in duplicate_verdicts(df, ["name", "address"], {"category": "categories", "district": "districts"}).collect()}
    assert v == {"cafe one": (2, 1, 1, "true_duplicate"), "bar": (2, 2, 1, "different")}
    rc = {r.rule: (r.matched, r.total) for r in rule_counts(df, {"no_district": F.col("district").isNull(),
                                                                 "is_bar": F.col("category") == "bar"}).collect()}
    assert rc == {"no_district": (2, 5), "is_bar": (1, 5)}               # NULL category is no match
    nr = [(r.category, r.column, r.rows, r.missing) for r in null_rate_by_group(df, "category", ["district"]).collect()]
    assert nr[0] == (None, "district", 1, 1) and ("cafe", "district", 2, 1) in nr


def test_aligned_ratio_keeps_shared_cells_and_needs_a_positive_denominator(spark):
    from insightframe.operators.compare import aligned_ratio

    num = spark.createDataFrame([(2013, 2.0, 1.0), (2014, 3.0, None)], "year int, a double, b double")
    den = spark.createDataFrame([(2014, 6.0, 0.0), (2015, 1.0, 1.0)], "year int, a double, b double")
    got = {(r.year, r.measure): r.ratio for r in aligned_ratio(num, den, ["year"], ["a", "b"], scale=10).collect()}
    assert got == {(2014, "a"): 5.0, (2014, "b"): None}


def test_kde_with_far_values_equals_the_full_sum_at_every_grid_point(spark):
    from insightframe.operators.distributions import gaussian_kde

    rng = np.random.default_rng(5)
    xs = np.concatenate([rng.normal(0, 1, 300), [40.0, 40.0, 80.0, -60.0]])  # far values: many buckets
    df = spark.createDataFrame([("a", float(x)) for x in xs] + [("b", 1.0), ("b", 2.0), ("b", 2.0)],
                               "g string, x double")
    got = {(r.g, r.point): (r.x, r.density) for r in gaussian_kde(df, "x", ["g"], points=200).collect()}
    assert len(got) == 400                                   # every grid point of both groups is kept
    for g, sample in (("a", xs), ("b", np.array([1.0, 2.0, 2.0]))):
        h = sample.std(ddof=1) * len(sample) ** -0.2
        for p in range(200):
            x, d = got[(g, p)]
            want = np.exp(-0.5 * ((x - sample) / h) ** 2).sum() / (len(sample) * h * math.sqrt(2 * math.pi))
            assert math.isclose(d, want, rel_tol=1e-9, abs_tol=1e-300), (g, p)


def test_percentile_trim_keeps_nulls_only_where_asked(spark):
    from insightframe.operators.outliers import percentile_trim

    rows = [(float(i), float(i % 10) if i % 7 else None) for i in range(1, 101)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = percentile_trim(df, upper={"a": 0.99, "b": 0.99}, lower={"b": 0.2}, keep_null=["b"]).collect()
    # a: p99 (discrete) = 99, so a < 99 and a NULL a fails; b: p20 = 1 and p99 = 9 over 87 values
    assert all(r.a is not None and r.a < 99 for r in got)
    assert all(r.b is None or 1 < r.b < 9 for r in got)
    assert any(r.b is None for r in got)


def test_outlier_share_by_group_and_scatter_points(spark):
    from insightframe.operators.distributions import scatter_points
    from insightframe.operators.outliers import outlier_share_by_group

    rows = [("m", float(v)) for v in (1, 2, 3, 4, 100)] + [("n", 5.0), ("n", None)]
    got = {r.g: r for r in outlier_share_by_group(spark.createDataFrame(rows, "g string, v double"), "v", "g").collect()}
    assert (got["m"].rows, got["m"].outliers, got["m"].outlier_share, got["m"].median, got["m"].max) == (5, 1, 0.2, 3.0, 100.0)
    assert (got["n"].rows, got["n"].outliers) == (2, 0)          # a NULL value is no outlier
    pts = spark.createDataFrame([(1, 1.0, 2.0), (1, 1.0, 2.0), (0, 1.0, None)], "c int, x double, y double")
    assert [tuple(r) for r in scatter_points(pts, "x", "y", ["c"]).collect()] == [(1, 1.0, 2.0, 2)]


def test_gap_summary_stitches_day_boundaries(spark):
    from insightframe.operators.sequences import gap_summary

    ts = [dt.datetime(2021, 1, 1, 10), dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 5, 9),
          dt.datetime(2021, 2, 7, 8)]
    rows = [(1, t, i) for i, t in enumerate(ts)] + [(2, dt.datetime(2021, 3, 1), 9)]
    df = spark.createDataFrame(rows, "e int, ts timestamp_ntz, k int").withColumn("d", F.col("ts").cast("date"))
    got = {r.e: (r.events, r.gap_sum, r.gap_n) for r in gap_summary(df, "e", "ts", "k", "d").collect()}
    # day fields of the gaps: 0 (same day), 3 (Jan 1 12:00 -> Jan 5 09:00),
    # 1 (Jan 5 09:00 -> Feb 7 08:00 is 1 month, 1 day and 23 hours: the month is dropped)
    assert got == {1: (4, 4, 3), 2: (1, 0, 0)}


def test_tasks_of_gap_summaries_stay_small_as_events_grow(spark, monkeypatch):
    from insightframe import session
    from insightframe.operators.sequences import gap_summary

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    df = spark.range(4000).select(F.col("id").alias("e"), F.lit(dt.datetime(2021, 1, 1)).alias("ts"), F.lit(1).alias("k"))
    per_task = gap_summary(df.withColumn("d", F.to_date("ts")), "e", "ts", "k", "d").groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count"), F.sum("count")).first()[0] < 200


def test_summaries_carry_quantiles_of_each_group(spark):
    from insightframe.operators.quantiles import aggregate_with_quantiles

    rows = [("a", float(x)) for x in (1, 2, 2, 7, 10)] + [("b", None), ("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = aggregate_with_quantiles(df, "v", [F.count("v").alias("n"), F.max("v").alias("mx")],
                                   {"q1": 0.25, "med": 0.5}, ["g"])
    got = {r.g: (r.n, r.mx, r.q1, r.med) for r in out.collect()}
    assert got == {"a": (5, 10.0, 2.0, 2.0), "b": (0, None, None, None), "c": (1, 4.0, 4.0, 4.0)}
    assert out.columns == ["g", "n", "mx", "q1", "med"]
