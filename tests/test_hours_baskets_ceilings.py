"""Opening hours, items bought together and repaired ceilings on rows worked out by hand."""

from __future__ import annotations

import math

from insightframe.plans.baskets import items_bought_together
from insightframe.plans.opening_hours import write_weekly_hours
from insightframe.plans.realty import repair_ceilings

# Made-up opening hours: those in UNREADABLE depart from the form on purpose.
READABLE = {
    "a": ("пн-вс 12:00–00:00", {d: ("12:00", "00:00", 720) for d in range(1, 8)}),
    "b": ("пн-пт 08:00–20:00; сб,вс 10:00–18:00",
          {d: ("08:00", "20:00", 720) for d in range(1, 6)} | {d: ("10:00", "18:00", 480) for d in (6, 7)}),
    "c": ("КРУГЛОСУТОЧНО, Ежедневно", {d: ("00:00", "00:00", 1440) for d in range(1, 8)}),
    "d": ("daily  09:30 - 02:00", {d: ("09:30", "02:00", 990) for d in range(1, 8)}),
    "e": (" вс , ПН — ср\u00a018:00−18:00 ", {d: ("18:00", "18:00", 1440) for d in (1, 2, 3, 7)}),
    "f": ("чт круглосуточно", {4: ("00:00", "00:00", 1440)}),
}
UNREADABLE = ["", "closed", "пн 10:00–22:00;", "пн-ср,вт 10:00–22:00", "пн 10:00–12:00; пн 13:00–15:00", "вс-пн 10:00–22:00",
              "пн 10:00", "пн 24:00–25:00", "пн пт 10:00–22:00", "пн 9:00–22:00", "ежедневно, ср 10:00–22:00", "пн-пн 10:00–12:00"]


def test_weekly_hours(spark, tmp_path):
    rows = [(key, text, 1) for key, (text, _) in READABLE.items()] + [("none", None, 1)]
    rows += [(f"bad{i}", text, 1) for i, text in enumerate(UNREADABLE)]
    venues = spark.createDataFrame(rows, "id string, hours string, weekday_num int")
    hours = write_weekly_hours(venues, str(tmp_path / "hours"), str(tmp_path / "review"))
    got: dict = {}
    for r in hours.collect():
        assert r.weekday_num not in got.setdefault(r.id, {})
        got[r.id][r.weekday_num] = (r.opens, r.closes, r.open_minutes)
    assert got == {key: days for key, (_, days) in READABLE.items()}
    review = spark.read.parquet(str(tmp_path / "review"))
    assert review.columns == venues.columns
    assert sorted(r.hours for r in review.collect()) == sorted(UNREADABLE)


def test_items_bought_together(spark):
    bought = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 1), (3, 1), (4, 3), (None, 3), (None, 1)]
    purchases = spark.createDataFrame(bought, "id long, item_code int")
    (row,) = items_bought_together(purchases).collect()
    assert tuple(row)[:5] == (1, 2, 3, 2, 2) and math.isclose(row.lift, 4 / 3)
    assert items_bought_together(purchases.limit(0)).collect() == []


def test_ceiling_repair(spark, tmp_path):
    heights = [27.0, 15.0, 270.0, 1.0, None, 2.5, 100.0, 20.0, 2.6]
    flats = spark.createDataFrame([(i, h, 40.0 + i, 2, None) for i, h in enumerate(heights)],
                                  "id long, ceiling_height double, total_area double, rooms int, balcony int")
    got = repair_ceilings(flats, str(tmp_path / "flats"), str(tmp_path / "counts")).orderBy("id").collect()
    assert [r.ceiling_height for r in got] == [2.7, 15.0, 270.0, 1.0, None, 2.5, 10.0, 2.0, 2.6]
    assert [r.id for r in got if r.repaired] == [0, 6, 7]
    written = spark.read.parquet(str(tmp_path / "flats"))
    again = repair_ceilings(written.drop("repaired"), str(tmp_path / "flats2"), str(tmp_path / "counts2"))
    assert [r.ceiling_height for r in again.orderBy("id").collect()] == [r.ceiling_height for r in got]
    assert again.filter("repaired").count() == 0
    (counts,) = spark.read.parquet(str(tmp_path / "counts")).collect()
    assert tuple(counts) == (3, sum(r.repaired and r.kept for r in got))
