"""Structured Streaming ingest of transaction lines as feed files arrive.

Each micro-batch (the waiting files, oldest first, up to ``BATCH_BYTES``) is parsed where it is
read; lines that do not parse go to the quarantine and the others are appended to the line store. Both
writes overwrite the batch's own folder, so a batch replayed after a restart (the
checkpoint records committed batches) never duplicates rows. Facts are read from the
line store with the same deduplication and conflict rules as the daily load: identical
lines count once with the earliest file day, a ``trans_id`` with differing lines is
quarantined whole, and nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.plans import facts as facts_mod

LINE_SCHEMA = ("trans_id string, trans_date string, amt string, card_num string, oper_type string, "
               "oper_result string, terminal string, file_name string, file_date date")
# Size of the files that one micro-batch takes, so that a backlog keeps all tasks busy.
BATCH_BYTES = 2 * 1024 ** 3


def start_transaction_ingest(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                             available_now: bool = True):
    """Start the ingest stream from a folder of arriving line files (Parquet, picked up oldest
    first). Returns the StreamingQuery."""
    source = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxBytesPerTrigger", BATCH_BYTES)
              .parquet(landing_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = facts_mod.parsed_lines(batch)
        bad = parsed.where(F.col("parse_reason").isNotNull()).distinct()
        good = parsed.where(F.col("parse_reason").isNull())
        (bad.select("file_name", "trans_id", "trans_date", "amt", F.col("parse_reason").alias("reason"), "file_date")
         .write.mode("overwrite").parquet(f"{store_dir}/quarantine/batch_id={batch_id}"))
        (good.select(*facts_mod.RAW_TXN, "file_name", "file_date")
         .write.mode("overwrite").parquet(f"{store_dir}/lines/batch_id={batch_id}"))

    writer = (source.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stored_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA + ", batch_id long").parquet(f"{store_dir}/lines")


def ingested_facts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Facts of every line ingested so far, as the batch load makes them: one row per ``trans_id``."""
    classified = facts_mod.classify_transaction_lines(_stored_lines(spark, store_dir).drop("batch_id"))
    return facts_mod.transaction_facts(classified)


def ingest_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Unparseable lines of every batch plus lines of conflicting ids."""
    parse = spark.read.parquet(f"{store_dir}/quarantine").drop("batch_id")
    classified = facts_mod.classify_transaction_lines(_stored_lines(spark, store_dir).drop("batch_id"))
    return parse.unionByName(facts_mod.transaction_quarantine(classified))
