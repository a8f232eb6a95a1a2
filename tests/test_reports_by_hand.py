"""Reports without reference SQL, on small made-up rows with results worked out by hand."""

from __future__ import annotations

from insightframe.operators.association import target_associations
from insightframe.plans import funding, game


def test_parsing_report_counts_values_that_parsing_loses(spark):
    dates = funding.DATE_COLUMNS
    rows = [(" 1,000 ", *["2001-02-03"] * len(dates)), ("-", *["2001-02-30"] * len(dates)), (None, *[None] * len(dates))]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["funding_total_usd", *dates]))
    report = {r.column: (r.missing_before, r.missing_after) for r in funding.parsing_report(raw).collect()}
    assert report == dict.fromkeys(["funding_total_usd", *dates], (1, 2))


def test_approximate_buyers_ignore_copies(spark):
    rows = [("t1", "a", 1, 2.0), ("t1", "a", 1, 2.0), ("t2", "b", 1, 4.0), ("t3", "b", 1, 6.0), ("t4", "a", 2, None)]
    purchases = spark.createDataFrame(rows, "transaction_id string, id string, item_code int, amount double")
    found = {r.item_code: (r.approx_buyers, r.approx_median_amount) for r in game.item_approx_buyers(purchases).collect()}
    assert found == {1: (2, 2.0), 2: (1, None)}


def test_associations_are_ranked_for_one_target(spark):
    rows = [("y", "y", 1.0), ("y", "b", 0.2), ("y", "a", 0.2), ("y", "c", 0.9), ("y", "d", None), ("a", "b", 0.7)]
    ranked = target_associations(spark.createDataFrame(rows, "col_a string, col_b string, phik double"), "y")
    assert [(r.rank, r.feature) for r in ranked.orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]
