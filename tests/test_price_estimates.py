"""Estimated prices: how close they are, and that no listing's own price enters its estimate."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from insightframe.plans.prices import price_estimates, realty_price_estimates
from insightframe.sources.tables import load


def test_half_of_the_estimates_are_close(spark, sf_dir):
    rows = realty_price_estimates(spark, sf_dir).collect()
    assert len(rows) == load(spark, sf_dir, "listings").join(load(spark, sf_dir, "flats"), "id").count() >= 1000
    assert all(r.estimated_price > 0 and math.isfinite(r.estimated_price) for r in rows)
    errors = sorted(abs(r.estimated_price / r.last_price - 1) for r in rows)
    ratios = sorted(r.price_ratio for r in rows)
    assert errors[len(rows) // 2] <= 0.26
    assert 0.95 <= ratios[len(rows) // 2] <= 1.05


def test_own_price_does_not_enter_the_estimate(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    flats, listings = load(spark, folder, "flats"), load(spark, folder, "listings")
    some = listings.agg(F.min("id")).first()[0]
    raised = listings.withColumn("last_price", F.when(F.col("id") == some, F.col("last_price") * 1000).otherwise(F.col("last_price")))
    before, after = (price_estimates(flats, table).filter(F.col("id") == some).first() for table in (listings, raised))
    assert math.isclose(after.last_price, before.last_price * 1000)
    assert math.isclose(after.estimated_price, before.estimated_price, rel_tol=1e-6)
    assert price_estimates(flats, listings.limit(0)).count() == 0
