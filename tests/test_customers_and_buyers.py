"""Churn scores and tests, buyer cohorts and scores, and merged venues, on small rows worked out by hand
and on properties that must hold on any table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from insightframe import session
from insightframe.operators.merging import merged_records, replaced_records, with_survivor
from insightframe.operators.stats import proportion_tests
from insightframe.plans import bank, buyers, game, realty, venues


def purchase_rows(spark, rows):
    """Purchases (player, date, amount) with a transaction id each; the first one comes twice."""
    table = [(i, player, 1, float(amount), day, None) for i, (player, day, amount) in enumerate(rows)]
    return spark.createDataFrame(table + table[:1], "transaction_id long, id long, item_code int, amount double, date string, time string")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(params=[500_000, 20], ids=["usual players", "busy players apart"])
def task_rows(request, monkeypatch):
    """With 20 rows for a task, players with more than two purchases are summarised apart."""
    monkeypatch.setattr(session, "TASK_ROWS", request.param)


# --- churn -------------------------------------------------------------------------------

def test_churn_scores_put_likely_churners_first(spark, sf_dir):
    scored = [tuple(r) for r in bank.bank_churn_scores(spark, sf_dir).collect()]
    customers = spark.read.parquet(os.path.join(sf_dir, "bank_customers.parquet"))
    assert sorted(r[:2] for r in scored) == sorted(tuple(r) for r in customers.select("userid", "Churn").collect())
    assert all(0 <= score <= 1 for *_, score in scored)
    churned, stayed = ([score for _, churn, score in scored if churn == c] for c in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in churned for b in stayed)
    assert wins >= 0.72 * len(churned) * len(stayed)
    assert abs(sum(r[2] for r in scored) / len(scored) - len(churned) / len(scored)) < 0.03


def test_own_outcome_never_moves_own_score(spark, sf_dir):
    customers = spark.read.parquet(os.path.join(sf_dir, "bank_customers.parquet")).orderBy("userid").limit(300)
    one = customers.agg(F.min("userid")).first()[0]
    turned = customers.withColumn("Churn", F.when(F.col("userid") == one, 1 - F.col("Churn")).otherwise(F.col("Churn")))
    before, after = (bank.churn_scores(t).filter(F.col("userid") == one).first().churn_score for t in (customers, turned))
    assert before == pytest.approx(after, abs=1e-9)


def test_churn_scores_of_very_few_customers(spark, sf_dir):
    customers = spark.read.parquet(os.path.join(sf_dir, "bank_customers.parquet"))
    assert bank.churn_scores(customers.limit(0)).collect() == []
    assert bank.churn_scores(customers.limit(1)).first().churn_score == 0.5
    alike = bank.churn_scores(customers.filter("Churn = 0").limit(8)).collect()
    assert len(alike) == 8 and all(0 <= r.churn_score <= 0.5 for r in alike)


def test_proportion_test_on_worked_example(spark):
    rows = [(1, 1, 0)] * 30 + [(1, 0, 0)] * 70 + [(0, 1, 0)] * 20 + [(0, 0, 0)] * 80
    df = spark.createDataFrame(rows, "a int, hit int, empty int")
    got = {r.feature: r for r in proportion_tests(df, F.col("hit") == 1, ["a", "empty"]).collect()}
    a = got["a"]
    assert (a.n1, a.n0, a.rate1, a.rate0, a.reject) == (100, 100, 0.3, 0.2, False)
    assert (a.diff, a.z, a.p_value) == pytest.approx((0.1, 1.632993, 0.102470), abs=1e-6)
    assert (a.ci_low, a.ci_high) == pytest.approx((-0.019220, 0.219220), abs=1e-6)
    assert tuple(got["empty"]) == ("empty", 0, 200, None, 0.25) + (None,) * 6


def test_proportion_test_without_any_difference_in_outcome(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (0, 0)], "a int, hit int")
    r = proportion_tests(df, F.col("hit") == 1, ["a"]).first()
    assert (r.diff, r.z, r.p_value, r.reject, r.ci_low, r.ci_high) == (0.0, None, None, None, 0.0, 0.0)
    nothing = proportion_tests(df.limit(0), F.col("hit") == 1, ["a"]).first()
    assert tuple(nothing) == ("a", 0, 0) + (None,) * 8


def test_churn_rate_tests_cover_all_customers(spark, sf_dir):
    got = bank.bank_churn_rate_tests(spark, sf_dir).collect()
    assert [r.feature for r in got] == ["Loyalty", "CreditCard", "has_balance"]
    n = spark.read.parquet(os.path.join(sf_dir, "bank_customers.parquet")).count()
    assert all(r.n1 + r.n0 == n and 0 <= r.p_value <= 1 for r in got)


# --- months ------------------------------------------------------------------------------

def test_months_count_each_purchase_and_buyer_once(spark, task_rows):
    rows = [(1, "2021-01-30", 10), (1, "2021-01-01", 5), (1, "2021-04-01", 6), (1, "2021-04-01", 6), (2, "2021-01-09", 0),
            (None, "2021-04-02", 3), (None, "2021-04-03", 3), (3, "2021-02-31", 9), (3, None, 9)]
    got = [tuple(r) for r in game.monthly_purchase_change(purchase_rows(spark, rows)).orderBy("month").collect()]
    assert got == [("2021-01", 3, 2, 15.0, None), ("2021-02", 0, 0, 0.0, -100.0), ("2021-03", 0, 0, 0.0, None), ("2021-04", 4, 1, 18.0, None)]
    assert game.monthly_purchase_change(purchase_rows(spark, [(1, "soon", 1)])).collect() == []


def test_months_shuffle_purchases_once(spark):
    plan = plan_of(game.monthly_purchase_change(purchase_rows(spark, [(1, "2021-01-30", 10)])))
    assert plan.count("Scan ExistingRDD") == 1
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and sum("REPARTITION" in line for line in shuffles) == 1  # purchases by player, then months


def test_reach_counts_each_buyer_once(spark, task_rows):
    sales = [(1, 10), (1, 10), (1, 10), (1, 20), (2, 10), (2, 30), (3, 30), (3, None), (4, None), (None, 10), (None, 20)]
    table = [(i, player, item, 0.0) for i, (player, item) in enumerate(sales)]
    purchases = spark.createDataFrame(table + table[:2], "transaction_id long, id long, item_code int, amount double")
    goods = spark.createDataFrame([(10, "sword"), (20, "bow"), (40, "unsold")], "item_code int, game_items string")
    got = sorted(tuple(r) for r in game.item_buyer_reach(purchases, goods).collect())
    assert got == [(10, "sword", 5, 5 / 11, 2, 2 / 4), (20, "bow", 2, 2 / 11, 1, 1 / 4)]
    assert game.item_buyer_reach(purchases.limit(0), goods).collect() == []


def test_reach_reads_purchases_only_for_the_items(spark):
    purchases = spark.createDataFrame([(1, 1, 10, 5.0)], "transaction_id long, id long, item_code int, amount double")
    goods = spark.createDataFrame([(10, "sword")], "item_code int, game_items string")
    plan = plan_of(game.item_buyer_reach(purchases, goods))
    assert plan.count("Scan ExistingRDD") == 1 and "transaction_id" not in plan  # the goods; item totals are read as written


def test_players_with_too_many_rows_for_a_task_are_found(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    players = spark.createDataFrame([(p,) for p, n in {1: 10, 2: 11, 3: 400, None: 50}.items() for _ in range(n)], "id long")
    assert sorted(session.crowded_values(players, "id")) == [2, 3]
    assert session.crowded_values(players.limit(0), "id") == []


# --- buyers ------------------------------------------------------------------------------

def test_scores_count_the_players_who_are_strictly_worse(spark):
    counts = {1: 1, 2: 1, 3: 2, 4: 3, 5: 9}
    rows = [(player, f"2021-01-{player:02d}", 1) for player, n in counts.items() for _ in range(n)]
    rows += [(6, "2021-01-09", 0), (6, "soon", 5)]  # no purchase that counts
    got = {r.player_id: r for r in buyers.player_rfm(purchase_rows(spark, rows)).collect()}
    assert [got[p].f_score for p in range(1, 6)] == [1, 1, 3, 4, 5]
    assert [got[p].r_score for p in range(1, 6)] == [1, 2, 3, 4, 5]
    assert [(got[p].recency_days, got[p].frequency, got[p].monetary) for p in (1, 5)] == [(4, 1, 1.0), (0, 9, 9.0)]
    assert got[3].rfm == "333" and len(got) == 5


def test_tasks_of_paid_purchases_stay_small_as_purchases_grow(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    paid = buyers.paid_purchases(purchase_rows(spark, [(player, "2021-01-01", 5) for player in range(4000)]))
    rows = [r["count"] for r in paid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 4000 and max(rows) < 200


def test_cohorts_have_every_month(spark):
    rows = [(1, "2020-11-30", 10), (1, "2021-01-01", 5), (2, "2020-11-01", 2), (3, "2021-01-15", 4), (3, "2021-01-16", 4), (4, "2021-02-31", 9)]
    got = sorted(tuple(r) for r in buyers.cohort_retention(purchase_rows(spark, rows)).collect())
    assert got == [
        ("2020-11", 0, 2, 2, 1.0, 12.0, 6.0),
        ("2020-11", 1, 2, 0, 0.0, 0.0, 6.0),
        ("2020-11", 2, 2, 1, 0.5, 5.0, 8.5),
        ("2021-01", 0, 1, 1, 1.0, 8.0, 8.0),
    ]


def test_cohorts_follow_each_player_from_the_first_month(spark, task_rows):
    rows = [(1, "2021-02-01", 1), (1, "2021-01-31", 2), (1, "2021-02-03", 4), (1, "2021-02-03", 4), (2, "2021-02-09", 5),
            (None, "2021-01-02", 3), (None, "2021-01-03", 3), (3, "2021-01-01", 0), (3, None, 9)]
    got = sorted(tuple(r) for r in buyers.cohort_retention(purchase_rows(spark, rows)).collect())
    assert got == [
        ("2021-01", 0, 2, 2, 1.0, 8.0, 4.0),
        ("2021-01", 1, 2, 1, 0.5, 9.0, 8.5),
        ("2021-02", 0, 1, 1, 1.0, 5.0, 5.0),
    ]


def test_cohorts_shuffle_purchases_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(buyers, "materialize", lambda df, job: plans.append(plan_of(df)) or session.materialize(df, job))
    buyers.cohort_retention(purchase_rows(spark, [(1, "2021-01-30", 10)]))
    shuffles = [line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and sum("REPARTITION" in line for line in shuffles) == 1  # purchases by player, then cohorts


def test_no_purchases_no_buyers(spark):
    nothing = purchase_rows(spark, [(1, "2021-01-01", 0)])
    assert buyers.player_rfm(nothing).collect() == []
    assert buyers.cohort_retention(nothing).collect() == []


def test_payers_against_others_on_worked_example(spark):
    rows = [(player, "2021-01-01", 1) for player, n in {1: 3, 2: 5, 3: 5, 4: 1, 5: 3}.items() for _ in range(n)]
    players = spark.createDataFrame([(p, int(p <= 3)) for p in range(1, 7)], "id long, payer int")
    got = {r.measure: r for r in buyers.payer_rank_tests(players, purchase_rows(spark, rows)).collect()}
    for r in got.values():  # every purchase costs 1, so both measures are alike
        assert (r.n1, r.n0, r.u, r.reject) == (3, 2, 5.5, False)
        assert (r.superiority, r.z, r.p_value) == pytest.approx((5.5 / 6, 1.521452, 0.064073), abs=1e-6)
    nobody = buyers.payer_rank_tests(players.filter("payer = 0"), purchase_rows(spark, rows)).collect()
    assert [tuple(r)[1:] for r in nobody] == [(0, 5) + (None,) * 5] * 2


def test_listings_still_up_count_for_their_time(spark):
    import datetime as dt

    listings = [(1, dt.date(2020, 1, 1), 10), (2, dt.date(2020, 1, 1), 30), (3, dt.date(2020, 1, 1), None), (4, dt.date(2020, 1, 21), -1)]
    flats = spark.createDataFrame([(i, "a") for i in range(1, 5)], "id long, city string")
    r = realty.time_on_market(flats, spark.createDataFrame(listings, "id long, first_day_exposition date, days_exposition int")).first()
    assert tuple(r) == ("a", 3, 2, 0.0, 0.0, 0.0, 30)
    # Watched for 20 days at most, so nothing is known about day 30.
    short = [(1, dt.date(2020, 1, 1), 10), (2, dt.date(2020, 1, 1), None), (3, dt.date(2020, 1, 21), None)]
    r = realty.time_on_market(flats, spark.createDataFrame(short, "id long, first_day_exposition date, days_exposition int")).first()
    assert tuple(r) == ("a", 3, 1, None, None, None, 10)


# --- merged records ----------------------------------------------------------------------

def test_merging_fills_gaps_and_keeps_a_log(spark):
    rows = [
        ("b", "Cafe  One", "Main St", 4.0, None, "09-18"),
        ("a", "cafe one ", "MAIN ST", 4.0, None, None),
        ("c", " CAFE ONE", "main st", 4.0, 30, "always"),
        ("d", "Bar", "Main St", 4.0, 10, None),
        ("e", "bar", "Main St", 3.0, 20, None),   # another rating: not the same place
        ("f", None, "Main St", 1.0, None, None),
        ("g", None, "Main St", 1.0, None, None),  # nameless records are never merged
    ]
    df = spark.createDataFrame(rows, "id string, name string, address string, rating double, seats int, hours string")
    marked = with_survivor(df, "id", ["name", "address"], ["rating"])
    merged = merged_records(marked, "id")
    assert merged.columns == [*df.columns, "copies"]
    got = {r.id: tuple(r)[1:] for r in merged.collect()}
    assert got["a"] == ("cafe one ", "MAIN ST", 4.0, 30, "09-18", 3)
    assert {key: row[-1] for key, row in got.items()} == {"a": 3, "d": 1, "e": 1, "f": 1, "g": 1}
    assert {(r.id, r.replaced_by) for r in replaced_records(marked, "id").collect()} == {("b", "a"), ("c", "a")}


def test_merging_venues_twice_merges_nothing_more(spark, sf_dir, tmp_path):
    table = spark.read.parquet(os.path.join(sf_dir, "venues.parquet"))
    again = table.filter("rating > 4.5").withColumns({"id": F.concat(F.lit("z"), "id"), "name": F.upper("name"), "hours": F.lit(None).cast("string")})
    both = table.unionByName(again)
    once = venues.merge_duplicates(both, str(tmp_path / "merged"), str(tmp_path / "replaced"))
    assert once.agg(F.sum("copies")).first()[0] == both.count()
    assert spark.read.parquet(str(tmp_path / "replaced")).count() == both.count() - once.count() > 0.9 * again.count() > 0
    marked = with_survivor(once.drop("copies"), "id", ["name", "address"], venues.SAME_VENUE)
    assert replaced_records(marked, "id").count() == 0
