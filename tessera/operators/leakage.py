"""How well single features tell two classes apart, to expose columns that give the label away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def single_feature_auc(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """``auc`` of each feature: the share of all pairs of a class 1 and a class 0 row in which the former is greater.

    Equal values count half, repeated rows count each time, and a class without rows gives NULL.  Rows are counted
    per value first, so no pairs are formed and the running count sees each value of a feature once.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("value")) for f in features]))
    values = rows.select(F.col(label).alias("y"), cells.alias("c")).groupBy("c.feature", "c.value").agg(
        F.count_if(F.col("y") == 1).cast("double").alias("ones"), F.count_if(F.col("y") == 0).cast("double").alias("zeros"))
    lower = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("ones") * (F.coalesce(F.sum("zeros").over(lower), F.lit(0.0)) + F.col("zeros") / 2)
    found = values.withColumn("won", won).groupBy("feature").agg(
        F.try_divide(F.sum("won"), F.sum("ones") * F.sum("zeros")).alias("auc"))
    every = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return every.join(found, "feature", "left")
