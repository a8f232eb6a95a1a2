"""Event sequences: gaps between consecutive events of each entity.

The ordered work is partitioned by entity *and* day, so an entity holding a large share of
the log is still spread over many tasks; the day boundaries are stitched over per-day
summaries (one row per entity and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from insightframe.functions import age_day_part
from insightframe.session import spread


def gap_summary(events: DataFrame, entity: str, ts: str, tie: str, day: str, rows: int | None = None) -> DataFrame:
    """Per entity: events, and the sum and count of day-field gaps to the next event.

    The ordered scan is partitioned by entity *and* day, so a single entity with a huge
    share of the log is still spread over many tasks. Each day contributes its inner gaps
    plus one boundary gap from its last event to the first event of the entity's next day,
    found over the per-day summaries (one row per entity and day). ``rows`` is the most events there
    can be, which sets the number of tasks for the summaries; without it they are counted.
    """
    rows = events.count() if rows is None else rows
    w_day = Window.partitionBy(entity, day).orderBy(ts, tie)
    inner = events.withColumn("_next", F.lead(ts).over(w_day)).groupBy(entity, day).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(age_day_part(F.col(ts), F.col("_next"))).alias("_gap_sum"),
        F.count("_next").alias("_gap_n"),
        F.min(F.struct(ts, tie)).getField(ts).alias("_first"),
        F.max(F.struct(ts, tie)).getField(ts).alias("_last"),
    )
    w_days = Window.partitionBy(entity).orderBy(day)
    bounded = spread(inner, rows, entity).withColumn("_next_first", F.lead("_first").over(w_days)) \
        .withColumn("_edge", age_day_part(F.col("_last"), F.col("_next_first")))
    return bounded.groupBy(entity).agg(
        F.sum("_n").alias("events"),
        (F.coalesce(F.sum("_gap_sum"), F.lit(0)) + F.coalesce(F.sum("_edge"), F.lit(0)))
        .alias("gap_sum"),
        (F.sum("_gap_n") + F.count("_edge")).alias("gap_n"),
    )
