"""Intermediate tables in the shared folder, and the input tables of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_path

_MADE: set[str] = set()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the shared folder and continue from the stored rows.

    This cuts the lineage: a lost executor costs the tasks of the current step only.
    """
    path = new_work_path(df.sparkSession, name)
    _MADE.add(path.rsplit("/", 1)[-1])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that ``written`` made in this run, once nothing reads it any more."""
    spark = table.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        if folder.rsplit("/", 1)[-1] in _MADE:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
