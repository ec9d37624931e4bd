"""Imaging studies from file headers: inventory, study choice, alignment and volumes.

The choice of study runs on headers alone (small: one row per file, no
pixels).  Pixels and mask frames are only touched for the chosen slices: the
header-derived slice list prunes ``ct_pixels`` and ``seg_frames`` through a
size-checked broadcast join before anything with arrays is shuffled.

Rules, all in code-point order of text ids:

* readable files have ``error`` NULL;
* CT copies sharing a ``sop_uid`` keep the greatest path;
* a study's mask is its readable SEG with the smallest path;
* matched slices are the mask's references (repeats kept, 0-based
  ``ref_pos``) naming a kept CT slice of the same study with a position;
* slices sort by ``z``, ties by ``ref_pos``; slice ``k`` pairs with stored
  mask frame ``k``; depth is ``min(matched slices, mask frames)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.joins import broadcast_if_small, materialize

STUDY = ["subject", "study_uid"]
MIN_SLICES = 10   # fewest slices and mask frames a usable study has
MIN_MATCHED = 2   # fewest matched slices before shapes can be compared
# Slices, and mask runs over all of them, that may be broadcast to the pixel scan when
# volumes are assembled; beyond either bound pixels and masks meet in a shuffle.
MAX_BROADCAST_SLICES = 200_000
MAX_BROADCAST_MASK_RUNS = 20_000_000
REJECT_REASONS = ["no_ct_or_seg", "no_references", "too_few_matched", "mixed_shapes",
                  "inplane_mismatch", "too_few_slices"]


def readable(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("error").isNull())


def study_inventory(headers: DataFrame) -> DataFrame:
    """Readable files per study, counted as CT, SEG or other modality."""
    return readable(headers).groupBy(*STUDY).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("modality") == "CT").alias("n_ct"),
        F.count_if(F.col("modality") == "SEG").alias("n_seg"),
        F.count_if(~F.col("modality").isin("CT", "SEG") | F.col("modality").isNull())
        .alias("n_other"))


def kept_slices(headers: DataFrame) -> DataFrame:
    """One CT slice per (subject, study_uid, sop_uid): the file with the greatest path."""
    ct = readable(headers).where(F.col("modality") == "CT")
    best = F.max(F.struct("path", "z", "dr", "dc", "rows", "cols")).alias("s")
    return (ct.groupBy(*STUDY, "sop_uid").agg(best, F.count(F.lit(1)).alias("n_copies"))
            .select(*STUDY, "sop_uid", "s.path", "s.z", "s.dr", "s.dc", "s.rows", "s.cols",
                    "n_copies"))


def study_masks(headers: DataFrame) -> DataFrame:
    """Each study's mask: its readable SEG with the smallest path."""
    seg = readable(headers).where(F.col("modality") == "SEG")
    first = F.min(F.struct("path", "ref_uids", "n_frames", "rows", "cols")).alias("m")
    return (seg.groupBy(*STUDY).agg(first)
            .select(*STUDY, F.col("m.path").alias("seg_path"), F.col("m.ref_uids").alias("ref_uids"),
                    F.col("m.n_frames").alias("n_frames"), F.col("m.rows").alias("mask_rows"),
                    F.col("m.cols").alias("mask_cols")))


def reference_list(masks: DataFrame) -> DataFrame:
    """One row per entry of each mask's reference list, with its 0-based position."""
    return masks.select(*STUDY, "seg_path", F.posexplode("ref_uids").alias("ref_pos", "ref_uid")) \
        .select(*STUDY, "seg_path", F.col("ref_pos").cast("int"), "ref_uid")


def matched_slices(headers: DataFrame, masks: DataFrame | None = None) -> DataFrame:
    """Mask references that name a kept CT slice with a position, repeats kept."""
    masks = masks if masks is not None else study_masks(headers)
    refs = reference_list(masks)
    kept = kept_slices(headers).where(F.col("z").isNotNull())
    return refs.join(kept, (refs.subject == kept.subject) & (refs.study_uid == kept.study_uid)
                     & (refs.ref_uid == kept.sop_uid)) \
        .select(refs.subject, refs.study_uid, "seg_path", "ref_pos", "sop_uid", "path", "z",
                "dr", "dc", "rows", "cols")


def ordered_slices(matched: DataFrame) -> DataFrame:
    """Matched slices with ``k``, their order by position, ties by reference position.

    The window is per study; a subject scanned many times spreads its
    studies over tasks, and one study's slice list is bounded by its scan.
    """
    w = Window.partitionBy(*STUDY).orderBy("z", "ref_pos")
    return matched.withColumn("k", (F.row_number().over(w) - 1).cast("int"))


def study_spacing(ordered: DataFrame) -> DataFrame:
    """Slice count, in-plane spacing of the lowest slice, ``dz`` from the lowest two, z range."""
    return ordered.groupBy(*STUDY).agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.max(F.when(F.col("k") == 0, F.col("dr"))).alias("dr"),
        F.max(F.when(F.col("k") == 0, F.col("dc"))).alias("dc"),
        F.abs(F.max(F.when(F.col("k") == 1, F.col("z")))
              - F.max(F.when(F.col("k") == 0, F.col("z")))).alias("dz"),
        F.min("z").alias("z_min"), F.max("z").alias("z_max"))


def validity_gates(headers: DataFrame) -> DataFrame:
    """Every study with a readable file and the first gate it fails (NULL when valid)."""
    inv = study_inventory(headers)
    masks = study_masks(headers)
    matched = matched_slices(headers, masks).groupBy(*STUDY).agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.min("rows").alias("r_lo"), F.max("rows").alias("r_hi"),
        F.min("cols").alias("c_lo"), F.max("cols").alias("c_hi"))
    g = inv.join(masks, STUDY, "left").join(matched, STUDY, "left")
    n_matched = F.coalesce(F.col("n_matched"), F.lit(0))
    mixed = ~(F.col("r_lo").eqNullSafe(F.col("r_hi")) & F.col("c_lo").eqNullSafe(F.col("c_hi")))
    inplane = ~(F.col("r_lo").eqNullSafe(F.col("mask_rows"))
                & F.col("c_lo").eqNullSafe(F.col("mask_cols")))
    reason = (F.when((F.col("n_ct") == 0) | (F.col("n_seg") == 0), "no_ct_or_seg")
              .when(F.col("ref_uids").isNull() | (F.size("ref_uids") == 0), "no_references")
              .when(n_matched < MIN_MATCHED, "too_few_matched")
              .when(mixed, "mixed_shapes")
              .when(inplane, "inplane_mismatch")
              .when((n_matched < MIN_SLICES) | (F.coalesce(F.col("n_frames"), F.lit(0)) < MIN_SLICES),
                    "too_few_slices"))
    return g.select(*STUDY, n_matched.cast("long").alias("n_matched"), "n_frames",
                    reason.alias("reject_reason"), "seg_path") \
        .withColumn("valid", F.col("reject_reason").isNull())


def first_valid_study(gates: DataFrame) -> DataFrame:
    """Per subject with a readable file: the valid study first in text order, or none."""
    return gates.groupBy("subject").agg(
        F.min(F.when(F.col("valid"), F.col("study_uid"))).alias("study_uid"),
        F.count(F.lit(1)).alias("n_studies"),
        F.count_if(F.col("valid")).alias("n_valid"),
    ).select("subject", "study_uid",
             F.when(F.col("study_uid").isNotNull(), "selected").otherwise("no_valid_study")
             .alias("status"), "n_studies", "n_valid")


def chosen_studies(gates: DataFrame) -> DataFrame:
    """Chosen study per subject with its mask path and depth."""
    first = first_valid_study(gates).where(F.col("study_uid").isNotNull()).select(*STUDY)
    return gates.join(first, STUDY).select(
        *STUDY, "seg_path", F.least(F.col("n_matched"), F.col("n_frames").cast("long"))
        .cast("int").alias("depth"))


def frame_stats(seg_frames: DataFrame) -> DataFrame:
    """Per stored frame: greatest value and counts of 1s, 2s and other nonzero values.

    Computed on the scan side so only scalars travel through later joins.
    """
    return seg_frames.select(
        "path", "k",
        F.coalesce(F.array_max("mask"), F.lit(0)).alias("max_value"),
        F.size(F.filter("mask", lambda x: x == 1)).cast("long").alias("n1"),
        F.size(F.filter("mask", lambda x: x == 2)).cast("long").alias("n2"),
        F.size(F.filter("mask", lambda x: ~x.isin(0, 1, 2))).cast("long").alias("n_other"))


def empty_mask_check(chosen: DataFrame, seg_frames: DataFrame,
                     chosen_is_materialized: bool = False) -> DataFrame:
    """Per chosen subject: the greatest paired mask value and ROI voxels; reject all-zero masks."""
    stats = frame_stats(seg_frames)
    ch = broadcast_if_small(chosen, cut_lineage=not chosen_is_materialized)
    # a stored copy of a frame is counted once; deduplicated after pruning, on scalars only
    paired = stats.join(ch, (stats.path == ch.seg_path) & (stats.k < ch.depth)) \
        .dropDuplicates(["subject", "path", "k"]).groupBy("subject") \
        .agg(F.max("max_value").alias("max_value"), F.sum("n1").alias("n1"))
    return chosen.join(paired, "subject", "left").select(
        *STUDY, "depth", F.coalesce("max_value", F.lit(0)).alias("max_value"),
        F.coalesce("n1", F.lit(0)).cast("long").alias("roi_voxels"),
        (F.coalesce("max_value", F.lit(0)) == 0).alias("rejected"))


def accepted_slices(headers: DataFrame, seg_frames: DataFrame) -> DataFrame:
    """Header rows of every paired slice of accepted subjects (no pixels yet), with spacing."""
    gates = validity_gates(headers)
    chosen = materialize(chosen_studies(gates))
    accepted = empty_mask_check(chosen, seg_frames, True).where(~F.col("rejected")) \
        .select(*STUDY, "depth")
    ordered = ordered_slices(matched_slices(headers).join(accepted, STUDY)) \
        .where(F.col("k") < F.col("depth"))
    spacing = study_spacing(ordered).select(*STUDY, F.col("dr").alias("sdr"),
                                            F.col("dc").alias("sdc"), "dz")
    return materialize(ordered.join(spacing, STUDY).select(
        *STUDY, "k", "sop_uid", "path", "z", "seg_path", "rows", "cols",
        F.col("sdr").alias("dr"), F.col("sdc").alias("dc"), "dz", "depth"))


def run_lengths(frame: Column) -> tuple[Column, Column]:
    """Values and lengths of the runs of equal cells (NULL-safe) of an array; NULL for NULL."""
    n = F.size(frame)
    starts = F.filter(F.sequence(F.lit(0), n - 1),
                      lambda i: (i == 0) | ~F.get(frame, i).eqNullSafe(F.get(frame, i - 1)))
    starts = F.when(n > 0, starts).otherwise(F.array().cast("array<int>"))
    # the one-element array holds the starts, so that they are found once and not again wherever they are used
    runs = F.transform(F.array(starts), lambda s: F.struct(
        F.transform(s, lambda i: F.get(frame, i)).alias("values"),
        F.zip_with(s, F.slice(F.concat(s, F.array(n)), 2, n + 1), lambda a, b: b - a).alias("lengths")))[0]
    return F.when(frame.isNotNull(), runs["values"]), F.when(frame.isNotNull(), runs["lengths"])


def from_run_lengths(values: Column, lengths: Column) -> Column:
    """The array whose runs are ``values`` repeated ``lengths`` times."""
    return F.flatten(F.zip_with(values, lengths, lambda v, n: F.array_repeat(v, n)))


def _mask_runs(slices: DataFrame, paired: DataFrame) -> DataFrame | None:
    """Slices with the runs of their mask frames, or None if there are too many runs for a broadcast."""
    values, lengths = run_lengths(F.col("mask"))
    runs = paired.select("subject", "k", values.alias("_rv"), lengths.alias("_rl")).dropDuplicates(["subject", "k"])
    meta = materialize(slices.join(runs, ["subject", "k"], "left"))
    held = meta.agg(F.sum(F.size("_rv"))).first()[0] or 0
    return meta if held <= MAX_BROADCAST_MASK_RUNS else None


def assemble_volumes(slices: DataFrame, ct_pixels: DataFrame, seg_frames: DataFrame) -> DataFrame:
    """Aligned slice rows: pixels of the k-th slice by position, stored mask frame k.

    The slice list prunes both array tables through size-checked broadcasts.
    Paired mask frames shrink on the scan side to their runs of equal cells
    (a region is a few runs per image row); when those are within bounds they
    ride a broadcast to the pixel scan and each frame is rebuilt next to its
    pixels, so pixel arrays are never shuffled. Otherwise pixel rows and mask
    rows meet in a join keyed by (subject, k); with too many slices, no runs are
    looked for.  A slice without stored pixels
    stays, with NULL for them.
    """
    cols = [*STUDY, "k", "sop_uid", "path", "z", "pixels", "mask", "dr", "dc", "dz"]
    frames = seg_frames.select(F.col("path").alias("seg_path"), "k", "mask")
    keys = broadcast_if_small(slices.select("subject", "seg_path", "k"), cut_lineage=False)
    paired = frames.join(keys, ["seg_path", "k"])
    meta = _mask_runs(slices, paired) if slices.count() <= MAX_BROADCAST_SLICES else None
    if meta is not None:
        pix = ct_pixels.select("path", "pixels").join(F.broadcast(meta), "path")
        stored = ct_pixels.select("path").join(F.broadcast(meta.select("path").distinct()), "path", "left_semi")
        lost = meta.join(stored, "path", "left_anti").withColumn("pixels", F.lit(None).cast("array<int>"))
        return pix.unionByName(lost, allowMissingColumns=True).select(*[c for c in cols if c != "mask"],
                          from_run_lengths("_rv", "_rl").alias("mask")).select(*cols)
    s = broadcast_if_small(slices, cut_lineage=False)
    pix = s.join(ct_pixels.select("path", "pixels"), "path", "left")
    msk = paired.select("subject", "k", "mask").dropDuplicates(["subject", "k"])
    return pix.join(msk, ["subject", "k"], "left").select(*cols)


def write_volumes(vol: DataFrame, out_path: str) -> None:
    """Write slice rows sorted by (subject, k), in one folder ``subject=<id>`` per subject.

    Only the folders of the subjects at hand are replaced, so volumes of earlier runs stay.
    Rows are hashed by subject: ranges would need a look at all volumes first, which assembles them twice.
    """
    (vol.repartition("subject").sortWithinPartitions("subject", "k")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("subject").parquet(out_path))


def align_by_position(headers: DataFrame, seg_frames: DataFrame) -> DataFrame:
    """Every ordered slice of the chosen study paired with the mask frame at its position."""
    gates = validity_gates(headers)
    chosen = chosen_studies(gates).select(*STUDY)
    ordered = ordered_slices(matched_slices(headers).join(chosen, STUDY))
    frames = seg_frames.where(F.col("z").isNotNull()).select(
        F.col("path").alias("seg_path"), F.col("k").alias("frame_k"),
        F.round(F.col("z") * 100).cast("long").alias("zkey"),
        F.size(F.filter("mask", lambda x: x == 1)).cast("long").alias("n1")) \
        .dropDuplicates(["seg_path", "frame_k"])
    slices = ordered.select(*STUDY, "k", "z", "seg_path",
                            F.round(F.col("z") * 100).cast("long").alias("zkey"))
    best = slices.join(frames, ["seg_path", "zkey"], "left").groupBy(*STUDY, "k", "z").agg(
        F.min(F.struct("frame_k", "n1")).alias("f"))
    return best.select(*STUDY, "k", "z", F.col("f.frame_k").alias("frame_k"),
                       F.coalesce(F.col("f.n1"), F.lit(0)).cast("long").alias("mask_voxels"))


def header_errors(headers: DataFrame) -> DataFrame:
    """Unreadable files per subject and error text."""
    return headers.where(F.col("error").isNotNull()).groupBy("subject", "error") \
        .agg(F.count(F.lit(1)).alias("n_files"))


def series_geometry(headers: DataFrame) -> DataFrame:
    """Per CT series: files, instances, missing positions, shapes, z range and slice gaps."""
    ct = readable(headers).where(F.col("modality") == "CT")
    series = [*STUDY, "series_uid"]
    base = ct.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("sop_uid").alias("n_instances"),
        F.count_if(F.col("z").isNull()).alias("n_no_z"),
        F.count_distinct(F.struct("rows", "cols")).alias("n_shapes"),
        F.min("z").alias("z_min"), F.max("z").alias("z_max"))
    zs = ct.where(F.col("z").isNotNull()).select(*series, "z").distinct()
    w = Window.partitionBy(*series).orderBy("z")
    gaps = zs.select(*series, (F.col("z") - F.lag("z").over(w)).alias("gap")) \
        .groupBy(*series).agg(F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"))
    return base.join(gaps, series, "left").select(
        *series, "n_files", "n_instances", "n_no_z", "n_shapes", "z_min", "z_max",
        "min_gap", "max_gap", (F.col("max_gap") - F.col("min_gap") <= 0.001).alias("uniform"))


def mask_occupancy(headers: DataFrame, seg_frames: DataFrame) -> DataFrame:
    """Per readable SEG file: frames listed and stored, non-empty frames, voxels per label."""
    segs = readable(headers).where(F.col("modality") == "SEG") \
        .select("path", "subject", "study_uid", "n_frames")
    stats = frame_stats(seg_frames).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_stored"),
        F.count_if(F.col("n1") > 0).alias("n_nonempty"),
        F.sum("n1").alias("label1"), F.sum("n2").alias("label2"),
        F.sum("n_other").alias("other"))
    return segs.join(stats, "path", "left").select(
        "path", "subject", "study_uid", "n_frames",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["n_stored", "n_nonempty", "label1", "label2", "other"]])


def subject_outcomes(roster: DataFrame, headers: DataFrame, checked: DataFrame) -> DataFrame:
    """Per roster subject: ok, no_input, no_valid_study or empty_mask, with study and depth."""
    has_files = headers.select("subject").distinct().withColumn("has_files", F.lit(True))
    out = roster.select("subject").distinct().join(has_files, "subject", "left") \
        .join(checked, "subject", "left")
    status = (F.when(F.col("has_files").isNull(), "no_input")
              .when(F.col("study_uid").isNull(), "no_valid_study")
              .when(F.col("rejected"), "empty_mask").otherwise("ok"))
    return out.select("subject", status.alias("status"), "study_uid", "depth",
                      F.when(~F.col("rejected"), F.col("roi_voxels")).alias("roi_voxels"))


# --- reference SQL ------------------------------------------------------------------------

_STUDY_CTES = """
r AS (SELECT * FROM dicom_headers WHERE error IS NULL),
kept AS (
  SELECT subject, study_uid, sop_uid, path, z, dr, dc, rows, cols, n_copies FROM (
    SELECT *, row_number() OVER (PARTITION BY subject, study_uid, sop_uid ORDER BY path DESC) AS rn,
           count(*) OVER (PARTITION BY subject, study_uid, sop_uid) AS n_copies
    FROM r WHERE modality = 'CT') WHERE rn = 1),
masks AS (
  SELECT subject, study_uid, path AS seg_path, ref_uids, n_frames, rows AS mask_rows,
         cols AS mask_cols FROM (
    SELECT *, row_number() OVER (PARTITION BY subject, study_uid ORDER BY path) AS rn
    FROM r WHERE modality = 'SEG') WHERE rn = 1),
refs AS (
  SELECT subject, study_uid, seg_path, CAST(generate_subscripts(ref_uids, 1) - 1 AS INTEGER) AS ref_pos,
         unnest(ref_uids) AS ref_uid
  FROM masks),
matched AS (
  SELECT refs.subject, refs.study_uid, refs.seg_path, refs.ref_pos, kept.sop_uid, kept.path,
         kept.z, kept.dr, kept.dc, kept.rows, kept.cols
  FROM refs JOIN kept ON refs.subject = kept.subject AND refs.study_uid = kept.study_uid
   AND refs.ref_uid = kept.sop_uid
  WHERE kept.z IS NOT NULL),
ordered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY subject, study_uid ORDER BY z, ref_pos) - 1 AS INTEGER) AS k
  FROM matched),
inv AS (
  SELECT subject, study_uid, count(*) AS n_files,
         count(*) FILTER (WHERE modality = 'CT') AS n_ct,
         count(*) FILTER (WHERE modality = 'SEG') AS n_seg,
         count(*) FILTER (WHERE modality IS NULL OR modality NOT IN ('CT', 'SEG')) AS n_other
  FROM r GROUP BY subject, study_uid),
magg AS (
  SELECT subject, study_uid, count(*) AS n_matched, min(rows) AS r_lo, max(rows) AS r_hi,
         min(cols) AS c_lo, max(cols) AS c_hi FROM matched GROUP BY subject, study_uid),
gates AS (
  SELECT inv.subject, inv.study_uid, coalesce(magg.n_matched, 0) AS n_matched, masks.n_frames,
    CASE WHEN inv.n_ct = 0 OR inv.n_seg = 0 THEN 'no_ct_or_seg'
         WHEN masks.ref_uids IS NULL OR len(masks.ref_uids) = 0 THEN 'no_references'
         WHEN coalesce(magg.n_matched, 0) < 2 THEN 'too_few_matched'
         WHEN r_lo IS DISTINCT FROM r_hi OR c_lo IS DISTINCT FROM c_hi THEN 'mixed_shapes'
         WHEN r_lo IS DISTINCT FROM mask_rows OR c_lo IS DISTINCT FROM mask_cols THEN 'inplane_mismatch'
         WHEN coalesce(magg.n_matched, 0) < 10 OR coalesce(masks.n_frames, 0) < 10 THEN 'too_few_slices'
    END AS reject_reason, masks.seg_path
  FROM inv LEFT JOIN masks USING (subject, study_uid) LEFT JOIN magg USING (subject, study_uid)),
firsts AS (
  SELECT subject, min(study_uid) FILTER (WHERE reject_reason IS NULL) AS study_uid,
         count(*) AS n_studies, count(*) FILTER (WHERE reject_reason IS NULL) AS n_valid
  FROM gates GROUP BY subject),
chosen AS (
  SELECT g.subject, g.study_uid, g.seg_path, CAST(least(g.n_matched, g.n_frames) AS INTEGER) AS depth
  FROM gates g JOIN firsts f ON g.subject = f.subject AND g.study_uid = f.study_uid),
fstats AS (
  SELECT path, k, coalesce(list_max(mask), 0) AS max_value,
         len(list_filter(mask, lambda x: x = 1)) AS n1, len(list_filter(mask, lambda x: x = 2)) AS n2,
         len(list_filter(mask, lambda x: x NOT IN (0, 1, 2))) AS n_other
  FROM (SELECT DISTINCT ON (path, k) * FROM seg_frames)),
checked AS (
  SELECT c.subject, c.study_uid, c.depth, coalesce(max(f.max_value), 0) AS max_value,
         CAST(coalesce(sum(f.n1), 0) AS BIGINT) AS roi_voxels,
         coalesce(max(f.max_value), 0) = 0 AS rejected
  FROM chosen c LEFT JOIN fstats f ON f.path = c.seg_path AND f.k < c.depth
  GROUP BY c.subject, c.study_uid, c.depth)
"""

STUDY_INVENTORY_SQL = "WITH " + _STUDY_CTES + "SELECT * FROM inv"

SLICE_DEDUP_SQL = "WITH " + _STUDY_CTES + \
    "SELECT subject, study_uid, sop_uid, path, z, n_copies FROM kept"

MASK_REFERENCE_LIST_SQL = "WITH " + _STUDY_CTES + \
    "SELECT subject, study_uid, seg_path, ref_pos, ref_uid FROM refs"

MASK_SLICE_MATCH_SQL = "WITH " + _STUDY_CTES + \
    "SELECT subject, study_uid, ref_pos, sop_uid, path, z FROM matched"

STUDY_SPACING_SQL = "WITH " + _STUDY_CTES + """
SELECT subject, study_uid, count(*) AS n_slices,
       max(dr) FILTER (WHERE k = 0) AS dr, max(dc) FILTER (WHERE k = 0) AS dc,
       abs(max(z) FILTER (WHERE k = 1) - max(z) FILTER (WHERE k = 0)) AS dz,
       min(z) AS z_min, max(z) AS z_max
FROM ordered GROUP BY subject, study_uid
"""

STUDY_VALIDITY_GATES_SQL = "WITH " + _STUDY_CTES + """
SELECT subject, study_uid, n_matched, n_frames, reject_reason, reject_reason IS NULL AS valid
FROM gates
"""

FIRST_VALID_STUDY_SQL = "WITH " + _STUDY_CTES + """
SELECT subject, study_uid, CASE WHEN study_uid IS NULL THEN 'no_valid_study' ELSE 'selected' END
       AS status, n_studies, n_valid FROM firsts
"""

EMPTY_MASK_REJECT_SQL = "WITH " + _STUDY_CTES + "SELECT * FROM checked"

HEADER_ERROR_REPORT_SQL = """
SELECT subject, error, count(*) AS n_files FROM dicom_headers WHERE error IS NOT NULL
GROUP BY subject, error
"""

SERIES_GEOMETRY_QA_SQL = """
WITH ct AS (SELECT * FROM dicom_headers WHERE error IS NULL AND modality = 'CT'),
base AS (
  SELECT subject, study_uid, series_uid, count(*) AS n_files, count(DISTINCT sop_uid) AS n_instances,
         count(*) FILTER (WHERE z IS NULL) AS n_no_z,
         count(DISTINCT (rows, cols)) AS n_shapes, min(z) AS z_min, max(z) AS z_max
  FROM ct GROUP BY subject, study_uid, series_uid),
zs AS (SELECT DISTINCT subject, study_uid, series_uid, z FROM ct WHERE z IS NOT NULL),
gaps AS (
  SELECT subject, study_uid, series_uid, min(gap) AS min_gap, max(gap) AS max_gap FROM (
    SELECT *, z - lag(z) OVER (PARTITION BY subject, study_uid, series_uid ORDER BY z) AS gap FROM zs)
  GROUP BY subject, study_uid, series_uid)
SELECT base.*, gaps.min_gap, gaps.max_gap, gaps.max_gap - gaps.min_gap <= 0.001 AS uniform
FROM base LEFT JOIN gaps USING (subject, study_uid, series_uid)
"""

MASK_OCCUPANCY_SQL = """
WITH f AS (
  SELECT path, count(*) AS n_stored,
         count(*) FILTER (WHERE len(list_filter(mask, lambda x: x = 1)) > 0) AS n_nonempty,
         sum(len(list_filter(mask, lambda x: x = 1))) AS label1,
         sum(len(list_filter(mask, lambda x: x = 2))) AS label2,
         sum(len(list_filter(mask, lambda x: x NOT IN (0, 1, 2)))) AS other
  FROM seg_frames GROUP BY path)
SELECT h.path, h.subject, h.study_uid, h.n_frames,
       CAST(coalesce(f.n_stored, 0) AS BIGINT) AS n_stored,
       CAST(coalesce(f.n_nonempty, 0) AS BIGINT) AS n_nonempty,
       CAST(coalesce(f.label1, 0) AS BIGINT) AS label1,
       CAST(coalesce(f.label2, 0) AS BIGINT) AS label2,
       CAST(coalesce(f.other, 0) AS BIGINT) AS other
FROM dicom_headers h LEFT JOIN f ON f.path = h.path
WHERE h.error IS NULL AND h.modality = 'SEG'
"""

ALIGN_BY_POSITION_SQL = "WITH " + _STUDY_CTES + """,
frames AS (
  SELECT DISTINCT ON (path, k) path AS seg_path, k AS frame_k,
         CAST(round(z * 100) AS BIGINT) AS zkey, len(list_filter(mask, lambda x: x = 1)) AS n1
  FROM seg_frames WHERE z IS NOT NULL),
sl AS (
  SELECT o.subject, o.study_uid, o.k, o.z, o.seg_path, CAST(round(o.z * 100) AS BIGINT) AS zkey
  FROM ordered o JOIN firsts f ON o.subject = f.subject AND o.study_uid = f.study_uid),
best AS (
  SELECT sl.subject, sl.study_uid, sl.k, sl.z, min(frames.frame_k) AS frame_k FROM sl
  LEFT JOIN frames ON frames.seg_path = sl.seg_path AND frames.zkey = sl.zkey
  GROUP BY sl.subject, sl.study_uid, sl.k, sl.z)
SELECT best.subject, best.study_uid, best.k, best.z, best.frame_k,
       CAST(coalesce(frames.n1, 0) AS BIGINT) AS mask_voxels
FROM best JOIN sl ON best.subject = sl.subject AND best.k = sl.k
LEFT JOIN frames ON frames.seg_path = sl.seg_path AND frames.frame_k = best.frame_k
"""

IMAGING_OUTCOME_SQL = "WITH " + _STUDY_CTES + """
SELECT ro.subject,
  CASE WHEN NOT EXISTS (SELECT 1 FROM dicom_headers h WHERE h.subject = ro.subject) THEN 'no_input'
       WHEN c.study_uid IS NULL THEN 'no_valid_study'
       WHEN c.rejected THEN 'empty_mask' ELSE 'ok' END AS status,
  c.study_uid, c.depth, CASE WHEN NOT c.rejected THEN c.roi_voxels END AS roi_voxels
FROM (SELECT DISTINCT subject FROM roster) ro LEFT JOIN checked c ON c.subject = ro.subject
"""
