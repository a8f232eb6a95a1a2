"""File ingest (CSV, ZIP) and the streaming purchase totals, on small files written here."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from insightframe.sources.csv import ingest_csv, read_csv_checked
from insightframe.sources.zipped import ingest_zipped_csv, read_zipped_csv
from insightframe.sources.tables import read_newest
from insightframe.streaming.purchase_totals import read_totals, run_purchase_totals

RIDER_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("name", T.StringType()),
                             T.StructField("age", T.IntegerType())])


def test_csv_with_columns_in_another_order_stops(spark, tmp_path):
    (tmp_path / "riders.csv").write_text("name,user_id,age\nAnn,1,30\n")  # a made-up rider
    with pytest.raises(Exception, match="another order than declared.*riders.csv"):
        read_csv_checked(spark, str(tmp_path), RIDER_SCHEMA).collect()


def test_csv_ingest_sets_aside_malformed_lines(spark, tmp_path):
    folder = tmp_path / "riders"
    folder.mkdir()
    # Made-up rider lines; the last three are malformed on purpose.
    (folder / "part-1.csv").write_text("user_id,name,age\n1,Ann,30\n2,\"Lee, Jr\",41\n3,,\n")
    (folder / "part-2.csv").write_text("user_id,name,age\n4,Bo,abc\n5,Cy\n6,Di,22,extra\n")
    lines = read_csv_checked(spark, str(folder), RIDER_SCHEMA)
    good = lines.filter(F.col("_corrupt_record").isNull()).orderBy("user_id").collect()
    assert [(r.user_id, r.name, r.age) for r in good] == [(1, "Ann", 30), (2, "Lee, Jr", 41), (3, None, None)]
    loaded, rejected = ingest_csv(spark, str(folder), RIDER_SCHEMA, str(tmp_path / "t"), str(tmp_path / "r"))
    assert (loaded, rejected) == (3, 3)
    rej = spark.read.parquet(str(tmp_path / "r")).collect()
    assert all(r.source_file.endswith("part-2.csv") for r in rej)


def test_csv_ingest_reads_back_what_spark_writes(spark, tmp_path):
    names = ['5" pipe, long', 'a "quoted" name', "back\\slash", "plain, comma", '"', ",,", None]
    rows = spark.createDataFrame([(i, n, i) for i, n in enumerate(names)], RIDER_SCHEMA)
    rows.write.option("header", True).csv(str(tmp_path / "csv"))
    lines = read_csv_checked(spark, str(tmp_path / "csv"), RIDER_SCHEMA).orderBy("user_id").collect()
    assert [(r.name, r._corrupt_record) for r in lines] == [(n, None) for n in names]


def _zip(path, name, header, rows, sep=";"):
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=sep, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(name, buf.getvalue())


def test_zip_ingest_reads_many_archives_and_rejects_broken_ones(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("amount", T.DoubleType())])
    folder = tmp_path / "zips"
    folder.mkdir()
    _zip(folder / "a.zip", "a.csv", ["name", "amount"], [["x", "1.5"], [None, "nan"], ["", "2"]])
    _zip(folder / "b.zip", "b.csv", ["name", "amount"], [["y", "3"]])
    (folder / "c.zip").write_bytes(b"this is not an archive")
    _zip(folder / "d.zip", "d.csv", ["name", "amount"], [["z", "not-a-number"]])
    counts = ingest_zipped_csv(spark, str(folder), schema, str(tmp_path / "t"), str(tmp_path / "r"))
    assert {r.archive: r.rows for r in counts.collect()} == {"a.zip": 3, "b.zip": 1}
    table = spark.read.parquet(str(tmp_path / "t")).collect()
    values = sorted(((r.name, r.amount) for r in table), key=str)
    assert ("", 2.0) in values and ("x", 1.5) in values and ("y", 3.0) in values
    assert any(n is None and a != a for n, a in values)  # NULL name kept apart from NaN amount
    rejected = {r.archive for r in spark.read.parquet(str(tmp_path / "r")).collect()}
    assert rejected == {"c.zip", "d.zip"}


def test_zip_rows_arrive_in_chunks_and_late_errors_keep_all_of_them_out(spark, tmp_path):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("amount", T.LongType())])
    _zip(tmp_path / "good.zip", "g.csv", ["name", "amount"], [[f"n{i}", str(i)] for i in range(10)])
    _zip(tmp_path / "empty.zip", "e.csv", ["name", "amount"], [])
    # Made-up damage: the last of many chunks holds a value that is no number.
    _zip(tmp_path / "late.zip", "l.csv", ["name", "amount"], [["x", str(i)] for i in range(9)] + [["x", "?"]])
    rows = read_zipped_csv(spark, str(tmp_path), schema, chunk_rows=3).collect()
    assert sorted(r.amount for r in rows if r._archive == "good.zip") == list(range(10))
    assert [r._error is not None for r in rows if r._archive == "late.zip"] == [True]
    assert [r for r in rows if r._archive == "empty.zip"] == []


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "transaction_id long, id long, item_code int, amount double, "
                                       "date string, time string")


def test_stream_totals_count_each_transaction_once_across_restarts(spark, tmp_path):
    source, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    wave1 = [(1, 10, 7, 5.0, "2021-01-01", "10:00:00"), (2, 11, 7, 1.0, "2021-01-02", None),
             (3, 10, 8, 2.0, "2021-01-03", "09:00:00")]
    wave2 = [(1, 10, 7, 5.0, "2021-01-01", "10:00:00"),   # a copy arriving in a later batch
             (4, 12, 7, 0.0, "2021-01-10", "08:00:00"),
             (5, 11, 8, 4.0, "2019-12-05", "07:00:00"),   # late by more than a year
             (5, 11, 8, 4.0, "2019-12-05", "07:00:00"),   # repeated inside the same batch
             (6, 13, 8, 1.0, "2020-12-21", None),         # late, without a time
             (7, 13, 8, 1.0, "2020-12-21", "08:00:00")]   # exactly 20 days behind the newest
    _purchases(spark, wave1).coalesce(1).write.mode("append").parquet(source)
    run_purchase_totals(spark, source, ckpt, out, files_per_batch=1)
    first = {r.item_code: (r.purchases, r.buyers, r.total_amount) for r in read_totals(spark, out).collect()}
    assert first == {7: (2, 2, 6.0), 8: (1, 1, 2.0)}
    _purchases(spark, wave2).coalesce(1).write.mode("append").parquet(source)
    run_purchase_totals(spark, source, ckpt, out, files_per_batch=1)
    final = {r.item_code: (r.purchases, r.buyers, r.total_amount) for r in read_totals(spark, out).collect()}
    assert final == {7: (3, 3, 6.0), 8: (4, 3, 8.0)}
    # A rerun with no new files changes nothing.
    run_purchase_totals(spark, source, ckpt, out, files_per_batch=1)
    again = {r.item_code: (r.purchases, r.buyers, r.total_amount) for r in read_totals(spark, out).collect()}
    assert again == final and os.path.isdir(ckpt)


def test_purchase_ingest_writes_once_and_sets_aside_bad_rows(spark, tmp_path):
    from insightframe.plans.game import ingest_purchases

    players = spark.createDataFrame([(10, 1, "elf"), (11, 0, "orc")], "id long, payer int, race string")
    goods = spark.createDataFrame([(7, "sword")], "item_code int, game_items string")
    rows = [(1, 10, 7, 5.0, "2021-01-01", "10:00:00"), (1, 10, 7, 5.0, "2021-01-01", "10:00:00"),
            (2, 11, 7, 0.0, "2021-01-02", None),
            (3, 99, 7, 1.0, "2021-01-03", "09:00:00"),    # unknown player
            (4, 10, 8, 1.0, "2021-01-03", "09:00:00"),    # unknown item
            (5, 10, 7, 1.0, "2021-02-30", "09:00:00"),    # impossible date
            (6, 10, 7, -1.0, "2021-01-03", "25:00:00")]   # negative amount and bad time
    out = str(tmp_path / "checked")
    clean = ingest_purchases(_purchases(spark, rows), goods, players, out)
    assert sorted(r.transaction_id for r in clean.collect()) == [1, 2]
    assert clean.columns == ["transaction_id", "player_id", "item_code", "amount", "purchase_ts"]
    bad = {r.transaction_id: set(r.reasons.split(","))
           for r in read_newest(spark, out).filter("outcome = 'quarantine'").collect()}
    assert bad == {3: {"unknown_player"}, 4: {"unknown_item"}, 5: {"bad_date"},
                   6: {"bad_amount", "bad_time"}}
    again = ingest_purchases(_purchases(spark, [(8, 10, 7, 3.0, "2021-02-01", None)]), goods, players, out)
    assert [r.transaction_id for r in again.collect()] == [8]       # a rerun replaces the table
    assert read_newest(spark, out).count() == 1
    assert sorted(r.transaction_id for r in clean.collect()) == [1, 2]  # earlier readers keep their files


def test_writes_never_replace_an_existing_folder(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from insightframe.plans.bank import write_prepared_customers
    from insightframe.session import materialize

    customers = spark.createDataFrame([(1, 30, 1000.0), (2, 40, None)], "userid long, Age long, Balance double")
    path = str(tmp_path / "prepared")
    first = write_prepared_customers(customers, path)
    assert first.count() == 2
    with pytest.raises(AnalysisException):
        write_prepared_customers(customers.limit(1), path)
    assert spark.read.parquet(path).count() == 2            # the first output is untouched
    a, b = materialize(customers, "same_job"), materialize(customers, "same_job")
    assert a.inputFiles()[0].rsplit("/", 1)[0] != b.inputFiles()[0].rsplit("/", 1)[0]  # one folder per run
