"""Ingest of delimited text files delivered inside ZIP archives, many archives at once.

Archives are listed and read with Spark's ``binaryFile`` source, one archive per row, so
archives are unpacked in parallel across executors. A ``mapInPandas`` function opens each
archive from its bytes and streams every member through Python's CSV reader twice: once to
check all rows, once to yield them as typed pandas chunks of bounded size. A task so holds an
archive's compressed bytes and a single chunk of rows. An archive that cannot be read yields
one row naming it and the error instead of failing the job, and none of its rows.

The files are expected to carry a header line and to quote every non-NULL value, so an
unquoted empty field is NULL and a quoted empty field is an empty string.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from insightframe.session import ship_by_value

ship_by_value(__name__)

CHUNK_ROWS = 50_000
ARCHIVE, ERROR = "_archive", "_error"
_FLOAT_TYPES = (T.DoubleType, T.FloatType)
_INT_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _floats(values) -> pd.api.extensions.ExtensionArray:
    """Text to doubles keeping NULL (no value) apart from NaN (the value 'nan')."""
    mask = np.array([v is None for v in values], dtype=bool)
    data = np.array([0.0 if v is None else float(v) for v in values], dtype="float64")
    return pd.arrays.FloatingArray(data, mask)


def _ints(values) -> pd.api.extensions.ExtensionArray:
    mask = np.array([v is None for v in values], dtype=bool)
    data = np.array([0 if v is None else int(v) for v in values], dtype="int64")
    return pd.arrays.IntegerArray(data, mask)


def _frame(rows: list, schema: T.StructType, archive: str) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=[f.name for f in schema.fields], dtype=object)
    for f in schema.fields:
        if isinstance(f.dataType, _FLOAT_TYPES):
            pdf[f.name] = _floats(pdf[f.name].tolist())
        elif isinstance(f.dataType, _INT_TYPES):
            pdf[f.name] = _ints(pdf[f.name].tolist())
    pdf[ARCHIVE] = archive
    pdf[ERROR] = None
    return pdf


def _chunks(content: bytes, archive: str, schema: T.StructType, sep: str, chunk_rows: int):
    """The typed rows of all members of one archive, ``chunk_rows`` at a time."""
    names = [f.name for f in schema.fields]
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for member in z.namelist():
            with z.open(member) as fh:
                text = io.TextIOWrapper(fh, encoding="utf-8", newline="")
                reader = csv.reader(text, delimiter=sep, quoting=csv.QUOTE_NOTNULL)
                if [h.strip() for h in next(reader, [])] != names:
                    raise ValueError(f"{member}: unexpected header")
                while rows := list(itertools.islice(reader, chunk_rows)):
                    for row in rows:
                        if len(row) != len(names):
                            raise ValueError(f"{member}: line with {len(row)} fields")
                    yield _frame(rows, schema, archive)


def _unpack(schema: T.StructType, sep: str, chunk_rows: int):
    names = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = path.rsplit("/", 1)[-1]
                try:
                    for _ in _chunks(content, archive, schema, sep, chunk_rows):
                        pass  # an error in any row keeps the whole archive out
                except Exception as exc:
                    bad = pd.DataFrame({n: [None] for n in names})
                    bad[ARCHIVE] = archive
                    bad[ERROR] = f"{type(exc).__name__}: {exc}"
                    yield bad
                else:
                    yield from _chunks(content, archive, schema, sep, chunk_rows)

    return run


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType, sep: str = ";",
                    pattern: str = "*.zip", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows of every archive under ``folder`` with ``_archive`` (file name) and ``_error``
    (set on the single row that stands for an unreadable archive)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder) \
        .select("path", "content")
    out = T.StructType(list(schema.fields) + [T.StructField(ARCHIVE, T.StringType()),
                                              T.StructField(ERROR, T.StringType())])
    return files.mapInPandas(_unpack(schema, sep, chunk_rows), out)


def ingest_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType, table_path: str,
                      reject_path: str, sep: str = ";") -> DataFrame:
    """Writes the rows of all readable archives to ``table_path`` and the unreadable archives
    with their error to ``reject_path``; returns rows per readable archive."""
    parsed = read_zipped_csv(spark, folder, schema, sep)
    # Written once, then split: unpacking runs a single time however many outputs follow.
    staged = f"{table_path}_staged"
    parsed.write.parquet(staged)
    st = spark.read.parquet(staged)
    names = [f.name for f in schema.fields]
    st.filter(F.col(ERROR).isNull()).select(*names).write.parquet(table_path)
    st.filter(F.col(ERROR).isNotNull()).select(F.col(ARCHIVE).alias("archive"), F.col(ERROR).alias("error")) \
        .write.parquet(reject_path)
    return st.filter(F.col(ERROR).isNull()).groupBy(F.col(ARCHIVE).alias("archive")) \
        .agg(F.count(F.lit(1)).alias("rows"))
