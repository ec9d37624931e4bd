"""Run array code over many groups per call.

A pandas function called once per group pays for each call; with a hundred thousand small
groups that is nearly all of the time.  Here a call gets many whole groups at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.session import ship_package

# Rows that a call gets at least, unless its task has fewer; whole groups may make it more.
ROWS_PER_CALL = 100_000


def gather(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring each group's rows together, one after the other, over the session's number of shuffle partitions.

    Groups take much more work than their few bytes suggest, so small partitions shouldn't be merged.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)


def _group_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Whether each row begins another group."""
    new = np.arange(len(rows)) == 0
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], at_least: int = ROWS_PER_CALL) -> Iterator[pd.DataFrame]:
    """Join batches of gathered rows and cut them between groups only."""
    held, n, limit = [], 0, at_least
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= limit:
            rows = pd.concat(held, ignore_index=True)
            cut = int(np.flatnonzero(_group_starts(rows, keys))[-1])
            if cut:
                yield rows.iloc[:cut].reset_index(drop=True)
            held, n = [rows.iloc[cut:]], len(rows) - cut
            limit = max(at_least, 2 * n)
    if n:
        yield pd.concat(held, ignore_index=True)


def map_groups(rows: DataFrame, keys: list[str], run: Callable[[np.ndarray, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``run`` to gathered rows, many whole groups at a time.

    ``run`` gets each row's group number, ascending from 0, and the rows.  It returns rows with their number in a
    column ``group``, which is replaced by those of the ``keys`` that ``schema`` names.
    """
    ship_package(rows.sparkSession)
    names = T.StructType.fromDDL(schema).names

    def call(batches):
        for pdf in whole_groups(batches, keys):
            new = _group_starts(pdf, keys)
            out = run(np.cumsum(new) - 1, pdf)
            heads = pdf.loc[new, [k for k in keys if k in names]]
            at = out["group"].to_numpy()
            yield out.assign(**{k: heads[k].to_numpy()[at] for k in heads})[names]

    return rows.mapInPandas(call, schema)
