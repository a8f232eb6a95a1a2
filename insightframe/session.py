"""Session-level helpers: the shared work folder and recommended settings.

Joins in this package are written as plain equi-joins. Spark decides whether to broadcast a
side from its measured size: at planning time from file statistics
(``spark.sql.autoBroadcastJoinThreshold``) and at run time from the shuffle output of an
aggregated side (adaptive execution). Beyond those thresholds a join stays a shuffle join
and adaptive skew handling splits hot partitions, so no side is broadcast on faith.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 500_000  # rows that a task sorts or groups at once, see spread()

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)

# Settings for large clusters. Adaptive execution is on by default in Spark 4; these make
# the choices explicit so a cluster profile cannot silently switch them off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate and output tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh private folder, so tests and laptops work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="insightframe-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared work folder for one run of ``job``."""
    return f"{work_dir(spark)}/insightframe/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared work folder and reads it back.

    Used for a multi-stage table that several later steps read (the typical-company table,
    the clean company rows): they scan the written files, with column pruning and filter
    pushdown, instead of re-running the chain once for every use, and a lost executor costs
    a re-read of files rather than a re-run of the whole lineage."""
    path = new_output_path(df.sparkSession, job)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_alone(build: Callable[[], DataFrame], job: str) -> DataFrame:
    """Writes the table that ``build`` returns like :func:`materialize`, then removes every table that
    was materialised to make it.

    For long chains, whose intermediate tables would otherwise fill the work folder until the end.
    Nothing but the result may be read after that."""
    on_the_way: list[str] = []
    outer = _written.set(on_the_way)
    try:
        made = build()
    finally:
        _written.reset(outer)
    result = materialize(made, job)
    spark = result.sparkSession
    for name in on_the_way:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    return result


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Brings rows with equal ``keys`` together, in one more task for every ``TASK_ROWS`` of the ``rows`` that
    ``df`` has at most.

    For tables that are sorted or grouped by nearly unique keys: what a task holds in memory then
    doesn't grow with the table, whatever number of shuffle partitions the session has."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return df.repartition(tasks, *keys)


def crowded_values(df: DataFrame, key: str) -> list:
    """The values of ``key`` with so many rows that :func:`spread` by it would make one task much larger than
    others: more than a tenth of ``TASK_ROWS``.

    Takes one scan with a sketch of fixed size, which misses no value with over a thousandth of all rows."""
    top = df.agg(F.expr(f"approx_top_k({key}, 1000)").alias("top")).first()["top"]
    return [x["item"] for x in top if x["item"] is not None and x["count"] > TASK_ROWS / 10]


def ship_by_value(module_name: str) -> None:
    """Serialises the Python functions of ``module_name`` by value when Spark sends them to
    executors, so workers can run them without this package being installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
