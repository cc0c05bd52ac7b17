"""Parquet tables partitioned by service day, updated one touched part at a time.

No table format with MERGE is assumed.  Tables of departures split each day into
buckets of stations, and an upsert is: compute the new contents of the touched
buckets into a stage folder named after the batch, then overwrite exactly those
buckets from the stage (dynamic partition overwrite).  The stage is complete
before anything is replaced, and a rerun of the same batch reuses a complete
stage instead of merging twice, so a batch applied twice has the effect of
applying it once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    if path_exists(spark, os.path.join(path, "_SUCCESS")) or path_exists(spark, path):
        try:
            return spark.read.parquet(path)
        except Exception as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
                return None
            raise
    return None


def with_bucket(df: DataFrame) -> DataFrame:
    """``df`` with the bucket of each row's station.

    ``spark.delaycast.stationBuckets`` (default 8) sets how many a day has: choose it so
    that one fits a task, and keep it for as long as the table lives.
    """
    n = int(df.sparkSession.conf.get("spark.delaycast.stationBuckets", "8"))
    return df.withColumn("bucket", F.pmod(F.xxhash64("station_id"), F.lit(n)).cast("int"))


def overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace the days' buckets that ``df`` has rows in; others stay."""
    # rebalancing gathers small buckets and splits those of a hub station
    rows = with_bucket(df).hint("rebalance", F.col("service_date"), F.col("bucket"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("service_date", "bucket").parquet(path)


def upsert_buckets(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    stage_path: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> bool:
    """Merge ``batch`` into the touched buckets of ``table_path`` exactly once per stage path.

    Only these buckets are read and rewritten.  Returns whether this call made the
    stage; its maker may remove it once the batch can't come again.
    """
    made = not path_exists(spark, os.path.join(stage_path, "_SUCCESS"))
    if made:
        current = read_if_exists(spark, table_path)
        if current is not None:
            # made of partition columns alone, so the scan opens no other folders; as many names as buckets
            name = F.concat_ws("/", F.col("service_date").cast("string"), F.col("bucket").cast("string"))
            touched = [r[0] for r in with_bucket(batch).select(name).distinct().collect()]
            current = current.where(name.isin(touched)).drop("bucket")
        merge(current, batch).write.mode("overwrite").parquet(stage_path)
    overwrite_buckets(spark.read.parquet(stage_path), table_path)
    return made


def remove_stage(spark: SparkSession, stage_path: str) -> None:
    """Remove a stage folder that the calling run made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage_path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table read with its schema; empty when nothing was ever written there."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_days(df: DataFrame, path: str, chosen: Callable[[DataFrame], DataFrame], key: str,
                 partition_cols: tuple[str, ...] = ("service_date",)) -> DataFrame:
    """Make ``df`` the stored rows of the days that ``chosen`` selects, and return those days from storage.

    Other days stay as they are.  A stored day that has no rows any more is
    overwritten with one row whose ``key``, never null in real rows, is null;
    readers leave such rows out.
    """
    spark, schema = df.sparkSession, df.schema
    if path_exists(spark, path):
        stage = scratch_path(spark, "replaced_days")
        df.write.parquet(stage)
        df = spark.read.schema(schema).parquet(stage)
        old = chosen(spark.read.schema(schema).parquet(path)).select(*partition_cols).distinct()
        emptied = old.join(df.select(*partition_cols).distinct(), list(partition_cols), "left_anti")
        df = df.unionByName(emptied, allowMissingColumns=True)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)
    stored = spark.read.schema(schema).parquet(path).where(F.col(key).isNotNull())
    return chosen(stored).select(*schema.fieldNames())
