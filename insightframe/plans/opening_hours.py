"""Opening hours written as text, turned into opening and closing times per weekday.

A text holds entries separated by semicolons, each with days and one time span in either order:
``пн-пт 08:00–20:00; сб,вс 10:00–18:00``. Everything runs on Spark's text and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightframe.session import new_output_path
from insightframe.sources.tables import load

# Monday to Sunday, and the words for every day and for round the clock, as the texts have them.
DAYS = ["пн", "вт", "ср", "чт", "пт", "сб", "вс"]
EVERY_DAY = "ежедневно|daily"
ROUND_THE_CLOCK = "круглосуточно"

_SPACE = r"[\s\p{Z}]*"
_DAY = f"(?:{'|'.join(DAYS)})"
_DAY_LIST = f"{_DAY}(?:-{_DAY})?(?:,{_DAY}(?:-{_DAY})?)*"
_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SPAN = f"{_CLOCK}-{_CLOCK}"
_ENTRY = f"^(?:{_DAY_LIST}(?:,|{_SPACE}){_SPAN}|{_SPAN}(?:,|{_SPACE}){_DAY_LIST})$"


def _plain(text: Column) -> Column:
    """Lower case, one kind of dash, no white space around separators, words spelt as days and times."""
    text = F.regexp_replace(F.lower(text), r"[\p{Pd}−]", "-")
    text = F.regexp_replace(text, f"{_SPACE}([-,;]){_SPACE}", "$1")
    text = F.regexp_replace(text, f"^{_SPACE}|{_SPACE}$", "")
    text = F.regexp_replace(text, EVERY_DAY, f"{DAYS[0]}-{DAYS[-1]}")
    return F.regexp_replace(text, ROUND_THE_CLOCK, "00:00-00:00")


def _numbers(entry: Column) -> Column:
    """The weekday numbers that an entry names, in its order; a backward range gives a 0."""
    number = lambda day: F.array_position(F.array(*map(F.lit, DAYS)), day).cast("int")

    def days(part: Column) -> Column:
        first, last = number(F.substring(part, 1, 2)), number(F.substring(part, -2, 2))
        backward = F.contains(part, F.lit("-")) & (first >= last)
        return F.when(backward, F.array(F.lit(0))).otherwise(F.sequence(first, F.greatest(first, last)))

    return F.flatten(F.transform(F.split(F.regexp_extract(entry, f"({_DAY_LIST})", 1), ","), days))


def parsed_hours(venues: DataFrame) -> DataFrame:
    """``venues`` with ``weekdays``, an array of weekday_num, opens and closes. It is NULL where
    ``hours`` departs from the form anywhere, names a day twice or is NULL itself."""
    entries = venues.withColumn("_entries", F.split(_plain(F.col("hours")), ";"))
    well_formed = F.forall("_entries", lambda e: e.rlike(_ENTRY))
    per_day = F.flatten(F.transform("_entries", lambda e: F.transform(_numbers(e), lambda day: F.struct(
        day.alias("weekday_num"), F.regexp_extract(e, f"({_CLOCK})-", 1).alias("opens"),
        F.regexp_extract(e, f"-({_CLOCK})", 1).alias("closes")))))
    read = entries.withColumn("weekdays", F.when(well_formed, per_day)).drop("_entries")
    numbers = F.col("weekdays.weekday_num")
    sound = (F.size(F.array_distinct(numbers)) == F.size(numbers)) & ~F.array_contains(numbers, 0)
    return read.withColumn("weekdays", F.when(sound, F.col("weekdays")))


def weekly_hours(parsed: DataFrame) -> DataFrame:
    """One row per venue and day it is open, with the minutes from opening to closing. A closing
    time that isn't after the opening time falls on the next day."""
    minutes = lambda clock: F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")
    days = parsed.select("id", F.inline("weekdays"))
    return days.withColumn("open_minutes", 1440 - F.pmod(minutes("opens") - minutes("closes"), F.lit(1440)))


def write_weekly_hours(venues: DataFrame, path: str, review_path: str) -> DataFrame:
    """Writes the weekly hours to ``path`` and the venues whose hours can't be read, with all their
    columns, to ``review_path``; returns the weekly hours."""
    parsed = parsed_hours(venues)
    weekly_hours(parsed).write.parquet(path)
    parsed.filter(F.col("hours").isNotNull() & F.col("weekdays").isNull()).drop("weekdays").write.parquet(review_path)
    return venues.sparkSession.read.parquet(path)


def venues_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_path(spark, "weekly_hours")
    return write_weekly_hours(load(spark, data_dir, "venues"), f"{out}/hours", f"{out}/unreadable")
