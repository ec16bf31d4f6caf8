"""Where jobs keep intermediate tables: under the shared folder the cluster names in
``spark.checkpoint.dir`` (never a machine-local temporary folder)."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nightledger.functions.frames import small_frame


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job (created by the first write into it)."""
    return f"{shared_root(spark)}/nightledger/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder and read it back: later steps read only the
    columns and row groups they need, and do not depend on the executors that made them."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store a table that several parts of a plan read, once, in the shared folder
    (``spark.checkpoint.dir``). Without such a folder the table stays lazy."""
    spark = df.sparkSession
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        return df
    return stored(df, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


class DayPartitions:
    """A table stored by day, whose days are replaced as a whole.

    Every write goes to a folder of its own; which folder holds a day is noted last, for all
    days of the write at once. A stopped write therefore changes nothing, writing again
    replaces, and a day written without rows becomes empty."""

    def __init__(self, spark: SparkSession, root: str, day: str):
        self.spark, self.root, self.day = spark, root.rstrip("/"), day

    def is_empty(self) -> bool:
        return not path_exists(self.spark, f"{self.root}/days")

    def _notes(self) -> DataFrame:
        return self.spark.read.schema(f"{self.day} date, load string, turn int").parquet(f"{self.root}/days")

    def replace(self, rows: DataFrame, days: Sequence[dt.date]) -> None:
        """Store ``rows`` as the whole content of ``days``."""
        load = uuid.uuid4().hex[:12]
        rows.write.partitionBy(self.day).parquet(f"{self.root}/rows/load={load}")
        turn = 0 if self.is_empty() else (self._notes().agg(F.max("turn")).first()[0] or 0) + 1
        (small_frame(self.spark, [(d, load, turn) for d in days], f"{self.day} date, load string, turn int")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/days"))

    def read(self, schema: StructType) -> DataFrame:
        """The rows now stored, with the columns of ``schema``."""
        # One row per day.
        latest = self._notes().groupBy(self.day).agg(F.max_by("load", "turn").alias("load"))
        held = self.spark.read.schema(StructType([*schema, StructField("load", StringType())])).parquet(f"{self.root}/rows")
        return held.join(F.broadcast(latest), [self.day, "load"], "left_semi").select(*schema.names)
