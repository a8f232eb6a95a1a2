"""Loading the named input tables of a data folder, and tables that reruns replace."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``data_dir``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


def write_version(df: DataFrame, path: str, *partition_by: str) -> None:
    """Writes ``df`` as the newest version of the table at ``path``.

    Each version has its own folder, so a rerun replaces what readers see without touching any
    file that someone may still be reading."""
    df.write.partitionBy(*partition_by).parquet(f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex}")


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path`` that was written to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    versions = sorted(status.getPath().getParent().toString() for status in found)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table under {path}")
    return spark.read.parquet(versions[-1])
