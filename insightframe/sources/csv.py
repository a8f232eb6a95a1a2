"""Headered CSV ingest with a declared schema and rejected-line capture.

Lines are read in parallel across file splits and parsed by Spark's CSV parser. Lines with a
wrong field count or a value that does not fit its declared type are kept aside instead of
failing the job: they are written, with their source file, to a reject table. The good rows
are written as Parquet. Nothing is cached: each output is one scan of the files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """All data lines of the headered CSV files under ``path`` parsed with the declared
    ``schema``; ``_corrupt_record`` holds the raw text of a malformed line (a value that does
    not fit its type, or a wrong number of fields) and ``_source_file`` names its file.

    Lines are read as text and parsed with ``from_csv``, which also marks those with too few or
    too many fields. Values must not span lines. A file whose header names the declared columns in
    another order stops the job, as its values would land in the wrong columns.
    """
    names = [f.name for f in schema.fields]
    header = sep.join(names)
    fields = F.array_sort(F.split("value", re.escape(sep)))
    reordered = fields == F.array_sort(F.array(*map(F.lit, names)))
    wrong_order = F.raise_error(F.concat(F.lit("columns stand in another order than declared: "), F.input_file_name()))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + f", {CORRUPT} string"
    lines = spark.read.text(path).withColumn("_source_file", F.input_file_name()) \
        .filter((F.col("value") != header) & (F.col("value") != "")) \
        .filter(F.when(reordered, wrong_order.cast("boolean")).otherwise(True))
    parsed = F.from_csv("value", ddl, {"sep": sep, "mode": "PERMISSIVE",
                                       "columnNameOfCorruptRecord": CORRUPT})
    out = lines.select(parsed.alias("r"), "value", "_source_file")
    bad = F.col("r").getField(CORRUPT).isNotNull()
    return out.select(*[F.col("r").getField(n).alias(n) for n in names],
                      F.when(bad, F.col("value")).alias(CORRUPT), "_source_file")


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, table_path: str,
               reject_path: str, sep: str = ",") -> tuple[int, int]:
    """Writes the well-formed rows to ``table_path`` and the malformed lines with their file
    to ``reject_path``; returns (rows loaded, rows rejected),
    counted from the written tables' metadata-backed scans."""
    lines = read_csv_checked(spark, path, schema, sep)
    data_cols = [f.name for f in schema.fields]
    lines.filter(F.col(CORRUPT).isNull()).select(*data_cols).write.parquet(table_path)
    lines.filter(F.col(CORRUPT).isNotNull()) \
        .select(F.col(CORRUPT).alias("line"), F.col("_source_file").alias("source_file"), *data_cols) \
        .write.parquet(reject_path)
    return spark.read.parquet(table_path).count(), spark.read.parquet(reject_path).count()


def ingest_csv_tables(spark: SparkSession, sources: dict[str, tuple[str, T.StructType]], out_dir: str,
                      sep: str = ",") -> DataFrame:
    """Ingests several CSV tables (name -> (path, schema)) into ``out_dir``; one summary row
    per table: table, rows_read, rows_rejected."""
    rows = []
    for name, (path, schema) in sources.items():
        loaded, rejected = ingest_csv(spark, path, schema, f"{out_dir}/{name}",
                                      f"{out_dir}/{name}_rejected", sep)
        rows.append((name, loaded, rejected))
    summary = T.StructType([T.StructField("table", T.StringType()),
                            T.StructField("rows_read", T.LongType()),
                            T.StructField("rows_rejected", T.LongType())])
    return spark.createDataFrame(rows, summary)
