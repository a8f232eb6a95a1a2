"""Running purchase totals per item from a stream of purchase files.

The stream is read with Structured Streaming from a folder of Parquet files that grows over
time. The running totals live in the query's checkpointed state, so each micro-batch costs
work in proportion to its own rows, not to the history:

* ``dropDuplicates`` on the transaction id counts each transaction once, however late it or a
  copy of it arrives. Its state holds every id seen, once, so it is kept in RocksDB, on the
  executors' disks and spread by id, instead of in their memory;
* purchases and amounts are summed by item and player. Both keys together spread a popular
  item over all tasks, and the pairs of an item are its buyers.

In update mode every micro-batch emits the pairs whose totals changed, with their new
cumulative values. ``foreachBatch`` appends them, tagged with the batch id, to the totals log.
Readers take the latest row of every pair and add those up by item. A batch replayed after a
failure emits the same values again, so a restart never double counts and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("item_code", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
])


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def buyer_running_totals(purchases: DataFrame) -> DataFrame:
    """Streaming purchases and amount per item and player, each transaction counted once."""
    return purchases.dropDuplicates(["transaction_id"]).groupBy("item_code", "id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total_amount"))


def latest_totals(log: DataFrame) -> DataFrame:
    """Current purchases, buyers and amount per item from the log of per-batch updates: the
    newest row of each item and player, added up. Purchases without a player count no buyer."""
    latest = log.groupBy("item_code", "id").agg(
        F.max_by(F.struct("purchases", "total_amount"), "batch_id").alias("v"))
    return latest.groupBy("item_code").agg(
        F.sum("v.purchases").alias("purchases"), F.count("id").alias("buyers"),
        F.sum("v.total_amount").alias("total_amount"))


def run_purchase_totals(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                        files_per_batch: int | None = None) -> None:
    """Processes every purchase file available in ``source_dir`` (in one or more micro-batches)
    and stops; rerunning picks up only new files. Appends the changed totals of each
    batch to ``{output_dir}/totals``."""
    reader = spark.readStream.schema(PURCHASE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = buyer_running_totals(reader.parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(f"{output_dir}/totals")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (totals.writeStream.outputMode("update").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_totals(spark.read.parquet(f"{output_dir}/totals"))
