"""Running totals over ordered rows without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that one key range holds on average.
RANGE_ROWS = 20_000


def uniform_key(seed: int, *columns: Column | str) -> Column:
    """A repeatable pseudo-random number in [0, 1) for each row's values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def ranges_for(rows: int) -> int:
    return 1 + rows // RANGE_ROWS


def with_running_total(rows: DataFrame, group: str, key: str, amount: str, ranges: int, ties: list[str],
                       name: str) -> DataFrame:
    """Add ``name``: the total ``amount`` of the group's rows that come before this one by ``key``.

    ``key`` lies in [0, 1) and is spread evenly, so it is cut into ``ranges`` equal ranges.  Each range
    is summed before the shuffle; a window over these few sums gives where a range starts, and a
    window within each range does the rest.  ``group`` holds no NULL.
    """
    cut = rows.withColumn("_range", F.least(F.floor(F.col(key) * ranges), F.lit(ranges - 1)).cast("int"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_range").agg(F.sum(amount).alias("_sum")).select(
        group, "_range", F.coalesce(F.sum("_sum").over(
            earlier.partitionBy(group).orderBy("_range")), F.lit(0)).alias("_start"))
    within = F.sum(amount).over(earlier.partitionBy(group, "_range").orderBy(key, *ties))
    return cut.join(starts, [group, "_range"]) \
        .withColumn(name, (F.col("_start") + F.coalesce(within, F.lit(0))).cast("long")).drop("_range", "_start")
