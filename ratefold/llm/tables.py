"""Reading tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from ratefold.sources.tables import work_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a folder; the path may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch(spark: SparkSession) -> str:
    """A new folder for one table, under the folder that the session's executors share."""
    return f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"


#: Where ``stored`` has written a DataFrame that is still in use.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
#: Spark's setting for removing a query's shuffle files as soon as it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write a DataFrame to a new shared folder and read it back.

    Later steps then start from files instead of repeating the work before,
    also when an executor is lost. So the shuffle files of that work are not
    needed any more and go at once; else they would fill the disks until the
    driver happens to collect its garbage.
    """
    spark = frame.sparkSession
    path, before = scratch(spark), spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        frame.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    result = spark.read.schema(frame.schema).parquet(path)
    _folders[result] = path
    return result


def release(frame: DataFrame) -> None:
    """Empty the folder of a DataFrame that ``stored`` returned; nothing may read it afterwards."""
    frame.sparkSession.createDataFrame([], frame.schema).coalesce(1).write.mode("overwrite").parquet(_folders.pop(frame))
