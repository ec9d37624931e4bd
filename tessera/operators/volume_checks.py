"""Checks of imaging studies before features are computed: array contents and slice gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.joins import broadcast_if_small
from tessera.operators.studies import STUDY, matched_slices, study_masks, validity_gates

#: A gap this many times the typical one means that a slice is missing.
WIDE_GAP = 1.5


def is_whole(cells: Column, expected: Column) -> Column:
    """True when an array has the expected number of cells and none of them is NULL."""
    return F.coalesce((F.size(cells) == expected) & ~F.exists(cells, lambda x: x.isNull()), F.lit(False))


def payload_check(headers: DataFrame, ct_pixels: DataFrame, seg_frames: DataFrame) -> DataFrame:
    """Per valid study: slices and mask frames, how many of them lack complete arrays, and the study to use.

    Only files of valid studies are looked at; each array shrinks to one flag on the scan side.
    ``chosen`` marks the subject's first intact study in text order of its id, so a study with missing or
    broken arrays gives way to the next one.
    """
    masks = study_masks(headers)
    valid = validity_gates(headers).where("valid").select(*STUDY, "n_frames", "seg_path")
    slices = matched_slices(headers, masks).join(valid.select(*STUDY), STUDY) \
        .select(*STUDY, "path", (F.col("rows") * F.col("cols")).alias("cells")).distinct()
    listed = broadcast_if_small(slices)
    whole = ct_pixels.select("path", "pixels").join(listed, "path").where(is_whole(F.col("pixels"), F.col("cells"))) \
        .groupBy(*STUDY).agg(F.count_distinct("path").alias("whole_slices"))
    counts = listed.groupBy(*STUDY).agg(F.count(F.lit(1)).alias("n_slices"))

    wanted = broadcast_if_small(valid.join(masks.select(*STUDY, (F.col("mask_rows") * F.col("mask_cols")).alias("cells")), STUDY))
    frames = seg_frames.select(F.col("path").alias("seg_path"), "k", "mask").join(wanted, "seg_path") \
        .where((F.col("k") >= 0) & (F.col("k") < F.col("n_frames")) & is_whole(F.col("mask"), F.col("cells"))) \
        .groupBy(*STUDY).agg(F.count_distinct("k").alias("whole_frames"))
    bad_slices = F.col("n_slices") - F.coalesce("whole_slices", F.lit(0))
    bad_frames = F.col("n_frames") - F.coalesce("whole_frames", F.lit(0))
    checked = wanted.join(counts, STUDY).join(whole, STUDY, "left").join(frames, STUDY, "left").select(
        *STUDY, "n_slices", bad_slices.alias("n_bad_slices"), "n_frames", bad_frames.cast("long").alias("n_bad_frames"),
        ((bad_slices == 0) & (bad_frames == 0)).alias("intact"))
    first = checked.where("intact").groupBy("subject").agg(F.min("study_uid").alias("_first"))
    return checked.join(first, "subject", "left") \
        .withColumn("chosen", F.coalesce(F.col("study_uid") == F.col("_first"), F.lit(False))).drop("_first")


def damage(checked: DataFrame) -> DataFrame:
    """The studies of ``payload_check`` that are not intact, with the reason."""
    part = lambda count, what: F.when(F.col(count) > 0, F.concat(F.col(count).cast("string"), F.lit(f" {what} missing or incomplete")))
    return checked.where(~F.col("intact")).withColumn(
        "reason", F.concat_ws("; ", part("n_bad_slices", "slices"), part("n_bad_frames", "mask frames")))


def slice_gaps(slices: DataFrame) -> DataFrame:
    """Gaps between neighbouring slices of each volume, judged by the volume's own median gap.

    ``slices`` are the rows of ``studies.accepted_slices``.  A slice given twice counts as a gap of 0; a gap
    of more than 1.5 typical ones marks missing slices.  A volume's slice list is bounded by its scan.
    """
    volume = slices.groupBy(*STUDY, "depth", "dz").agg(F.array_sort(F.collect_list(F.struct("k", "z"))).alias("s"))
    steps = F.zip_with(F.slice("s.z", 2, F.greatest(F.size("s") - 1, F.lit(0))), F.slice("s.z", 1, F.greatest(F.size("s") - 1, F.lit(0))),
                       lambda upper, lower: F.round(upper - lower, 3))
    gaps = volume.withColumn("gaps", steps).withColumn("wider", F.array_sort(F.filter("gaps", lambda g: g > 0)))
    n = F.size("wider")
    middle = lambda at: F.get("wider", F.floor(at / 2).cast("int"))
    typical = gaps.withColumn("typical_gap", (middle(n - 1) + middle(n)) / 2)
    wide = F.when(F.col("typical_gap").isNull(), 0).otherwise(
        F.size(F.filter("gaps", lambda g: g > WIDE_GAP * F.col("typical_gap")))).cast("long")
    return typical.select(
        *STUDY, "depth", "dz", F.array_min("gaps").alias("min_gap"), F.array_max("gaps").alias("max_gap"),
        (F.array_max("gaps") - F.array_min("gaps")).alias("spread"), "typical_gap",
        F.size(F.filter("gaps", lambda g: g == 0)).cast("long").alias("n_repeated"), wide.alias("n_wide"),
        (wide > 0).alias("missing_slices"))
