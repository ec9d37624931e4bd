"""Region-of-interest voxels, grey levels and image diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.joins import broadcast_if_small, materialize

BIN_WIDTH = 25       # grey-level bin width in stored intensity units
ROI_LABEL = 1        # mask value that marks the region
# Slices, and ROI indices over all of them, that may be broadcast to the pixel scan;
# beyond either bound the index lists are shuffled to the pixel rows instead.
MAX_BROADCAST_SLICES = 200_000
MAX_BROADCAST_ROI_CELLS = 20_000_000


def roi_slices(slices: DataFrame, ct_pixels: DataFrame, seg_frames: DataFrame,
               label: int = ROI_LABEL) -> DataFrame:
    """Per accepted slice: image statistics and the ROI's flat indices and intensities.

    Masks shrink to the list of indices equal to ``label`` on the scan side,
    and pixels to per-slice sums plus the values at those indices, so the
    join that pairs them moves index lists instead of whole frames.

    The index lists go to the pixel scan as a broadcast only when both the
    slice count and the total number of indices are within bounds. Otherwise
    the slice list without arrays prunes the pixel scan, each pixel row is
    reduced to its statistics, and only slices that hold ROI keep their pixels
    for a join keyed by (subject, k).

    A slice without stored pixels gives no row, and an index beyond a slice's pixels NULL; see
    ``short_subjects``.
    """
    frames = seg_frames.select(F.col("path").alias("seg_path"), "k", "mask")
    keys = broadcast_if_small(slices.select("subject", "seg_path", "k"), cut_lineage=False)
    sparse = frames.join(keys, ["seg_path", "k"]).select(
        "subject", "k",
        F.filter(F.transform("mask", lambda x, i: F.when(x == label, i)),
                 lambda i: i.isNotNull()).alias("roi_idx"),
        (F.size("mask") - F.size(F.filter("mask", lambda x: x.isNull()))).alias("n_mask")) \
        .dropDuplicates(["subject", "k"])
    meta = materialize(slices.join(sparse, ["subject", "k"], "left"))
    size = meta.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.size("roi_idx")), F.lit(0)).alias("cells")).first()
    roi_idx = F.coalesce(F.col("roi_idx"), F.array().cast("array<int>"))
    keep = ["subject", "study_uid", "k", "rows", "cols", "dr", "dc", "dz", "path", "seg_path", "n_mask"]
    stats = [F.size("pixels").cast("long").alias("n_pix"),
             F.aggregate("pixels", F.lit(0).cast("long"), lambda acc, x: acc + x).alias("pix_sum"),
             F.array_min("pixels").alias("pix_min"), F.array_max("pixels").alias("pix_max")]
    roi_val = F.transform(roi_idx, lambda i: F.get("pixels", i)).alias("roi_val")
    if size.n <= MAX_BROADCAST_SLICES and size.cells <= MAX_BROADCAST_ROI_CELLS:
        pix = ct_pixels.select("path", "pixels").join(F.broadcast(meta), "path")
        return pix.select(*keep, *stats, roi_idx.alias("roi_idx"), roi_val)
    slim = meta.select(*keep, (F.coalesce(F.size("roi_idx"), F.lit(0)) > 0).alias("_has_roi"))
    reduced = ct_pixels.select("path", "pixels").join(broadcast_if_small(slim), "path").select(
        *keep, *stats, F.when(F.col("_has_roi"), F.col("pixels")).alias("pixels"))
    idx = meta.where(F.size("roi_idx") > 0).select("subject", "k", "roi_idx")
    return reduced.join(idx, ["subject", "k"], "left").select(
        *keep, "n_pix", "pix_sum", "pix_min", "pix_max", roi_idx.alias("roi_idx"), roi_val)


def short_subjects(slices: DataFrame, rs: DataFrame) -> DataFrame:
    """Subjects with slices whose pixels or mask frame are missing or incomplete, and how many such slices.

    ``slices`` lists every slice that the volumes should have; ``rs`` are the rows found for them.
    """
    cells = F.col("rows") * F.col("cols")
    whole = rs.where((F.col("n_pix") >= cells) & F.col("pix_sum").isNotNull() & (F.col("n_mask") >= cells)).select("subject", "k")
    return slices.select("subject", "k").join(whole, ["subject", "k"], "left_anti") \
        .groupBy("subject").agg(F.count(F.lit(1)).alias("n_slices"))


def roi_voxels(rs: DataFrame) -> DataFrame:
    """One row per ROI voxel with its grey level ``floor(x/25) - floor(min/25) + 1``.

    The subject's least ROI intensity is aggregated from per-slice minima
    (one row per slice) and joined back before the explode.
    """
    lo = rs.where(F.size("roi_val") > 0).groupBy("subject") \
        .agg(F.min(F.array_min("roi_val")).alias("roi_min"))
    with_min = rs.where(F.size("roi_val") > 0).join(broadcast_if_small(lo), "subject")
    cell = F.explode(F.arrays_zip(F.col("roi_idx").alias("i"), F.col("roi_val").alias("x")))
    v = with_min.select("subject", "k", "cols", "roi_min", cell.alias("v"))
    return v.select(
        "subject",
        (F.col("v.i") / F.col("cols")).cast("int").alias("r"),
        (F.col("v.i") % F.col("cols")).cast("int").alias("c"),
        "k",
        F.col("v.x").cast("double").alias("intensity"),
        (F.floor(F.col("v.x") / BIN_WIDTH) - F.floor(F.col("roi_min") / BIN_WIDTH) + 1)
        .cast("int").alias("level"))


def level_histogram(voxels: DataFrame) -> DataFrame:
    """ROI voxels per grey level and their share of the subject's ROI."""
    per = voxels.groupBy("subject", "level").agg(F.count(F.lit(1)).alias("n"))
    tot = per.groupBy("subject").agg(F.sum("n").alias("_t"))
    return per.join(tot, "subject").select("subject", "level", "n",
                                           (F.col("n") / F.col("_t")).alias("p"))


def spacing(rs: DataFrame) -> DataFrame:
    """Per subject voxel spacing (shared by every slice row)."""
    return rs.groupBy("subject").agg(F.first("dr").alias("dr"), F.first("dc").alias("dc"),
                                     F.first("dz").alias("dz"))


def diagnostics(rs: DataFrame, voxels: DataFrame) -> DataFrame:
    """Image size and intensity range, spacing, ROI count, bounding box and centre of mass."""
    img = rs.groupBy("subject").agg(
        F.sum("n_pix").alias("voxel_count"),
        (F.sum("pix_sum") / F.sum("n_pix")).alias("image_mean"),
        F.min("pix_min").cast("double").alias("image_min"),
        F.max("pix_max").cast("double").alias("image_max"),
        F.first("dr").alias("dr"), F.first("dc").alias("dc"), F.first("dz").alias("dz"))
    roi = voxels.groupBy("subject").agg(
        F.count(F.lit(1)).alias("roi_voxels"),
        F.min("r").alias("r_min"), F.max("r").alias("r_max"),
        F.min("c").alias("c_min"), F.max("c").alias("c_max"),
        F.min("k").alias("k_min"), F.max("k").alias("k_max"),
        F.avg("r").alias("com_r"), F.avg("c").alias("com_c"), F.avg("k").alias("com_k"))
    return img.join(roi, "subject", "left").select(
        "subject", "voxel_count", "image_mean", "image_min", "image_max", "dr", "dc", "dz",
        F.coalesce("roi_voxels", F.lit(0)).cast("long").alias("roi_voxels"),
        "r_min", "r_max", "c_min", "c_max", "k_min", "k_max", "com_r", "com_c", "com_k")
