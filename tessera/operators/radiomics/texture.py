"""Texture relations of the ROI: neighbour pairs, runs, zones, dependence, tone differences.

Voxel keys are ``(subject, k, r, c)``.  Every relation is grouped by subject *and* position, so one
large region spreads over all tasks instead of sitting in one.  A call of the array code handles a few
planes of a large image, or many small regions at once.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.groups import gather, map_groups
from tessera.session import shared_dir

_log = logging.getLogger(__name__)

# The 13 forward 3-D offsets (dk, dr, dc): components in -1, 0, 1, first nonzero positive.  Number 9 dk + 3 dr + dc - 1.
DIRECTIONS = [(dk, dr, dc) for dk in (-1, 0, 1) for dr in (-1, 0, 1) for dc in (-1, 0, 1)
              if (dk, dr, dc) != (0, 0, 0) and next(x for x in (dk, dr, dc) if x != 0) > 0]
DIR_COLS = ["dk", "dr", "dc"]
# Slices, or other planes through an image, that a task looks at together.
PLANES = 16
# Bits per coordinate in a voxel's packed id (slices, rows and columns below 2**20).
_BITS = 20


def packed_rows(voxels: DataFrame) -> DataFrame:
    """One row per image row of a region, with the columns ``c`` of its voxels and their grey levels as arrays."""
    return voxels.groupBy("subject", "k", "r").agg(F.collect_list(F.struct("c", "level")).alias("v")) \
        .select("subject", "k", "r", F.col("v.c").alias("c"), F.col("v.level").alias("level"))


def _unpacked(rows: DataFrame) -> DataFrame:
    """One row per voxel again; the order of the packed rows stays."""
    return rows.select("*", F.explode(F.arrays_zip("c", "level")).alias("v")).drop("c", "level").select("*", "v.*").drop("v")


class _Places:
    """Voxels of many groups in order of their place, to look up neighbours."""

    def __init__(self, group: np.ndarray, v: pd.DataFrame):
        at = [v[x].to_numpy(dtype=np.int64) for x in "krc"]
        # an empty place on either side keeps steps from leading into another line or group
        self.size = [int(np.ptp(x)) + 3 for x in at]
        place = np.ravel_multi_index([group, *(x - x.min() + 1 for x in at)], [int(group[-1]) + 1, *self.size])
        self.order = np.argsort(place)
        self.place = place[self.order]

    def pairs(self, direction: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers, in this order, of voxels and of their neighbours one forward step away."""
        dk, dr, dc = direction
        aim = self.place + (dk * self.size[1] + dr) * self.size[2] + dc
        at = np.minimum(np.searchsorted(self.place, aim), len(aim) - 1)
        found = np.flatnonzero(self.place[at] == aim)
        return found, at[found]


def _tally(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of some columns of non-negative integers, and how often each occurs."""
    sizes = [int(c.max(initial=0)) + 1 for c in columns]
    rows, n = np.unique(np.ravel_multi_index(columns, sizes), return_counts=True)
    return *np.unravel_index(rows, sizes), n


def _by_direction(tally: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
    """Output columns of a tally whose second column numbers the directions."""
    group, way, i, j, n = tally
    return {"group": group} | dict(zip(DIR_COLS, np.array(DIRECTIONS)[way].T)) | {"i": i, "j": j, "n": n}


_COUNTS = "subject string, kind string, dk int, dr int, dc int, i int, j int, n long, s double"


def _block_neighbours(group: np.ndarray, v: pd.DataFrame) -> pd.DataFrame:
    """What the voxels of blocks of slices see in their 26 neighbours; the slices next to a block come along."""
    places = _Places(group, v)
    group, v = group[places.order], v.iloc[places.order]
    own, inside = v["level"].to_numpy(dtype=np.int64), (v["k"] // PLANES == v["block"]).to_numpy()
    same, known, total = (np.zeros(len(own), dtype=np.int64) for _ in range(3))
    pairs = []
    for way, direction in enumerate(DIRECTIONS):
        here, there = places.pairs(direction)
        for a, b in ((here, there), (there, here)):
            same[a] += own[a] == own[b]
            known[a] += 1
            total[a] += own[b]
        here, there = here[inside[here]], there[inside[here]]
        pairs.append((group[here], np.full(len(here), way), own[here], own[there]))
    dependence = dict(zip(("group", "i", "j", "n"), _tally(group[inside], own[inside], 1 + same[inside])))
    seen = inside & (known > 0)
    cells, at, n = np.unique(group[seen] * (own.max() + 1) + own[seen], return_inverse=True, return_counts=True)
    tone = {"group": cells // (own.max() + 1), "i": cells % (own.max() + 1), "n": n,
            "s": np.bincount(at, np.abs(own[seen] - total[seen] / known[seen]), len(cells))}
    return pd.concat([pd.DataFrame({"kind": kind} | columns) for kind, columns in (
        ("pair", _by_direction(_tally(*map(np.concatenate, zip(*pairs))))), ("dependence", dependence), ("tone", tone))]) \
        .reindex(columns=["group", "kind", *DIR_COLS, "i", "j", "n", "s"]).fillna(0).astype({"group": int})


def neighbour_counts(voxels: DataFrame) -> DataFrame:
    """Everything that co-occurrence, dependence and tone difference need to know about neighbours, as counts.

    Image rows are packed into arrays and grouped into blocks of slices.  Only the slices at a block's border
    are copied, to the block next to them.
    ``kind`` tells the counts apart: ``pair`` (levels ``i`` and ``j`` at an offset), ``dependence`` (level ``i`` with
    ``j - 1`` equal neighbours) and ``tone`` (``n`` voxels of level ``i`` with neighbours, ``s`` their summed
    difference from the neighbours' mean).  A block's counts are partial: sum them.
    """
    near = F.array_distinct(F.array(*[F.floor((F.col("k") + d) / PLANES) for d in (-1, 0, 1)]))
    blocks = packed_rows(voxels).select("*", F.explode(near).alias("block"))
    return map_groups(_unpacked(gather(blocks, "subject", "block")), ["subject", "block"], _block_neighbours, _COUNTS)


def neighbour_pairs(voxels: DataFrame) -> DataFrame:
    """One row per voxel and neighbour one forward step away, with their levels ``i`` and ``j``.

    For callers who need the pairs themselves.  Where counts are enough, ``neighbour_counts`` finds them without a join.
    """
    steps = F.explode(F.array(*[F.struct(*[F.lit(x).alias(name) for name, x in zip(DIR_COLS, d)]) for d in DIRECTIONS]))
    here = voxels.select("subject", "k", "r", "c", F.col("level").alias("i"), steps.alias("d")).select("subject", "k", "r", "c", "i", "d.*")
    aimed = here.select("*", *[(F.col(x) + F.col(f"d{x}")).alias(f"to_{x}") for x in "krc"])
    there = voxels.select("subject", *[F.col(x).alias(f"to_{x}") for x in "krc"], F.col("level").alias("j"))
    return aimed.join(there, ["subject", "to_k", "to_r", "to_c"]).select(F.lit("pair").alias("kind"), *aimed.columns, "j", F.lit(1).alias("n"))


def _counts_of_pairs(voxels: DataFrame, pairs: DataFrame) -> DataFrame:
    """``dependence`` and ``tone`` rows as in ``neighbour_counts``, one of each per voxel, from one read of the pairs."""
    ends = F.array(F.struct("k", "r", "c", F.col("i").alias("level"), F.col("j").alias("other")),
                   F.struct(*[F.col(f"to_{x}").alias(x) for x in "krc"], F.col("j").alias("level"), F.col("i").alias("other")))
    seen = pairs.select("subject", F.explode(ends).alias("v")).select("subject", "v.*")
    itself = voxels.select("subject", "k", "r", "c", "level", F.lit(None).cast("int").alias("other"))
    each = seen.unionByName(itself).groupBy("subject", "k", "r", "c", "level").agg(
        (1 + F.count_if(F.col("other") == F.col("level"))).cast("int").alias("j"), F.abs(F.col("level") - F.avg("other")).alias("s"))
    kinds = F.explode(F.when(F.col("s").isNull(), F.array(F.lit("dependence"))).otherwise(F.array(F.lit("dependence"), F.lit("tone"))))
    return each.select("subject", kinds.alias("kind"), F.col("level").alias("i"), "j", F.lit(1).alias("n"), "s")


def glcm_counts(counts: DataFrame) -> DataFrame:
    """Symmetric co-occurrence counts per subject, direction and level pair, from neighbour counts or pairs."""
    ways = F.explode(F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    both = counts.where("kind = 'pair'").select("subject", *DIR_COLS, "n", ways.alias("w"))
    return both.groupBy("subject", *DIR_COLS, F.col("w.i").alias("i"), F.col("w.j").alias("j")).agg(F.sum("n").alias("n"))


def dependence(counts: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Voxels per subject, level and dependence size (1 + same-level neighbours), from neighbour counts or from voxels and their pairs."""
    if pairs is not None:
        counts = _counts_of_pairs(counts, pairs)
    return counts.where("kind = 'dependence'").groupBy("subject", "i", "j").agg(F.sum("n").alias("n"))


def ngtdm_table(counts: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per subject and level: counted voxels, their share and summed |level - neighbour mean|, from the same inputs as ``dependence``."""
    if pairs is not None:
        counts = _counts_of_pairs(counts, pairs)
    per_level = counts.where("kind = 'tone'").groupBy("subject", "i").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    total = F.sum("n").over(Window.partitionBy("subject"))
    return per_level.select("subject", "i", "n", (F.col("n") / total).alias("p"), "s")


def _run_lengths(line: tuple[np.ndarray, ...], place: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of the first voxel and length of every run of equal levels at consecutive places of a line."""
    order = np.lexsort((place, *line))
    follows = np.diff(place[order]) == 1
    for x in (*line, level):
        follows &= np.diff(x[order]) == 0
    first = np.flatnonzero(np.concatenate([[True], ~follows]))
    return order[first], np.diff(first, append=len(order))


def _sheet_runs(group: np.ndarray, v: pd.DataFrame) -> pd.DataFrame:
    """Runs inside blocks of sheets; a sheet has the rows that follow each other at one row offset."""
    up, aside, sheet, t, c, level = (v[x].to_numpy(dtype=np.int64) for x in ("up", "aside", "sheet", "t", "c", "level"))
    flat = np.flatnonzero(up == 0)
    runs = []
    for dc in (-1, 0, 1):
        first, length = _run_lengths((c - dc * t, sheet, group), t, level)
        runs.append((group[first], 9 * up[first] + 3 * aside[first] + dc - 1, level[first], length))
    if len(flat):
        first, length = _run_lengths((t[flat], sheet[flat], group[flat]), c[flat], level[flat])
        runs.append((group[flat[first]], np.zeros(len(first), dtype=np.int64), level[flat[first]], length))
    return pd.DataFrame(_by_direction(_tally(*map(np.concatenate, zip(*runs)))))


def glrlm_runs(voxels: DataFrame) -> DataFrame:
    """Runs of equal level along each direction, counted per subject, level and length.

    The 13 directions lie in four families of sheets: rows of one slice, and rows that go up one slice and
    move by -1, 0 or 1 image rows.  So packed rows are copied four times and grouped into blocks of sheets,
    each no larger than a plane through the image.
    """
    sheets = [(0, 1, F.col("k"), F.col("r"))] + [(1, dr, F.col("r") - dr * F.col("k"), F.col("k")) for dr in (-1, 0, 1)]
    sheet = F.explode(F.array(*[F.struct(F.lit(dk).alias("up"), F.lit(dr).alias("aside"), at.alias("sheet"), t.alias("t"))
                                for dk, dr, at, t in sheets])).alias("f")
    rows = packed_rows(voxels).select("subject", "r", "c", "level", sheet).select("subject", "r", "c", "level", "f.*")
    family = ["subject", "up", "aside", "block"]
    blocks = gather(rows.withColumn("block", F.floor(F.col("sheet") / PLANES)), *family)
    runs = map_groups(_unpacked(blocks), family, _sheet_runs, "subject string, dk int, dr int, dc int, i int, j int, n long")
    return runs.groupBy("subject", *DIR_COLS, "i", "j").agg(F.sum("n").alias("n"))


def _label_blocks(group: np.ndarray, v: pd.DataFrame) -> pd.DataFrame:
    """26-connected equal-level components of blocks of slices.

    A label is the number of a voxel in its component.  Wherever two linked voxels differ, the greater label's
    voxel takes the lesser label, then every label becomes its label's label, until all links agree.
    """
    places = _Places(group, v)
    group, v = group[places.order], v.iloc[places.order]
    level = v["level"].to_numpy()
    a, b = map(np.concatenate, zip(*map(places.pairs, DIRECTIONS)))
    equal = level[a] == level[b]
    a, b = a[equal], b[equal]
    label = np.arange(len(v))
    while len(a):
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while not np.array_equal(label, further := label[label]):
            label = further
        differ = label[a] != label[b]
        a, b = a[differ], b[differ]
    k, r, c = (v[x].to_numpy(dtype=np.int64)[label] for x in "krc")
    return v[["k", "r", "c", "level"]].assign(group=group, comp=(k << (2 * _BITS)) + (r << _BITS) + c)


def block_components(voxels: DataFrame) -> DataFrame:
    """Each ROI voxel with the id of its equal-level component inside its own block of slices."""
    blocks = packed_rows(voxels).withColumn("block", F.floor(F.col("k") / PLANES))
    return map_groups(_unpacked(gather(blocks, "subject", "block")), ["subject", "block"], _label_blocks,
                      "subject string, k int, r int, c int, level int, comp long")


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(subject, id, label)``: the least id of each node's connected component.

    Min-label propagation with pointer jumping over undirected ``(subject,
    src, dst)`` edges.  Labels only decrease, so a round that lowers none is
    the fixpoint.  Every round is cut from its lineage with a reliable
    checkpoint in the shared folder.
    """
    labels = nodes.select("subject", "id").distinct().withColumn("label", F.col("id")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        cand = edges.join(labels.select("subject", F.col("id").alias("src"), "label"),
                          ["subject", "src"]) \
            .select("subject", F.col("dst").alias("id"), "label", F.lit(None).cast("long").alias("old"))
        step = labels.select("subject", "id", "label", F.col("label").alias("old")) \
            .unionByName(cand).groupBy("subject", "id") \
            .agg(F.min("label").alias("label"), F.min("old").alias("old"))
        parent = step.select("subject", F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, ["subject", "label"]).select(
            "subject", "id", F.least("label", "grand").alias("label"),
            (F.col("label") < F.col("old")).alias("changed")).checkpoint()
        changed = jumped.where("changed").limit(1).count()
        _log.info("zone labelling round %d, labels still changing: %s", rounds, bool(changed))
        labels = jumped.drop("changed")
        if changed == 0:
            return labels


def size_zones(spark: SparkSession, voxels: DataFrame) -> DataFrame:
    """Zones of 26-connected equal-level voxels, counted per subject, level and size.

    Two stages: components inside each block of slices (numpy), then each
    labelled voxel in a block's last slice meets its equals among the nine
    neighbours in the next slice, and the linked components are merged by
    distributed label propagation over that much smaller graph.  No size cap.
    """
    shared_dir(spark)
    sc = block_components(voxels).checkpoint()
    sizes = sc.groupBy("subject", "level", "comp").agg(F.count(F.lit(1)).alias("size"))
    above = F.explode(F.array(*[F.struct((F.col("r") + a).alias("r"), (F.col("c") + b).alias("c"))
                                for a in (-1, 0, 1) for b in (-1, 0, 1)]))
    reach = sc.where((F.col("k") + 1) % PLANES == 0).select("subject", "level", (F.col("k") + 1).alias("k"), F.col("comp").alias("ca"), above.alias("to")) \
        .select("subject", "level", "k", "to.r", "to.c", "ca")
    links = reach.join(sc.where(F.col("k") % PLANES == 0).withColumnRenamed("comp", "cb"), ["subject", "level", "k", "r", "c"]) \
        .select("subject", "ca", "cb").distinct()
    edges = links.select("subject", F.col("ca").alias("src"), F.col("cb").alias("dst")).unionByName(
        links.select("subject", F.col("cb").alias("src"), F.col("ca").alias("dst"))).checkpoint()
    nodes = edges.select("subject", F.col("src").alias("id"))
    labels = connected_labels(nodes, edges)
    merged = sizes.join(labels.select("subject", F.col("id").alias("comp"), "label"),
                        ["subject", "comp"], "left") \
        .select("subject", "level", F.coalesce("label", "comp").alias("zone"), "size")
    zones = merged.groupBy("subject", "level", "zone").agg(F.sum("size").alias("size"))
    return zones.groupBy("subject", F.col("level").cast("int").alias("i"),
                         F.col("size").cast("long").alias("j")).agg(F.count(F.lit(1)).alias("n"))
