import glob
import time

from pyspark.sql import functions as F

from ratefold.llm.tables import release, stored


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in glob.glob(f"{folder}/**/shuffle_*.data", recursive=True)}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    kept = stored(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert kept.count() == 100


def test_a_released_table_is_empty(spark):
    kept = stored(spark.range(1000))
    folder = kept.inputFiles()[0].rsplit("/", 1)[0]
    release(kept)
    assert spark.read.parquet(folder).count() == 0
