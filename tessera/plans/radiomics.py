"""Jobs that compute image features of every accepted subject's region of interest."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import studies as S
from tessera.operators.radiomics import firstorder as FO
from tessera.operators.radiomics import roi as R
from tessera.operators.radiomics import shape as SH
from tessera.operators.radiomics import texture as TX
from tessera.operators.radiomics import texture_features as TF
from tessera.session import new_work_path
from tessera.sources.tables import TableFolder

FAMILY_ORDER = ["firstorder", "shape", "glcm", "glrlm", "glszm", "gldm", "ngtdm"]
SHAPE_SURFACE_FEATURES = ["MeshVolume", "SurfaceArea", "SurfaceVolumeRatio", "Sphericity",
                          "Maximum3DDiameter", "Maximum2DDiameterSlice",
                          "Maximum2DDiameterColumn", "Maximum2DDiameterRow"]


_log = logging.getLogger(__name__)


class RoiInputs:
    """The accepted slices, per-slice ROI index lists and the ROI voxel table of one run.

    A subject whose volume lacks pixels or mask cells is set aside as a whole and logged; the others go on.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, persist: bool = False,
                 subjects: list[str] | None = None, skip: DataFrame | None = None):
        t = TableFolder(spark, tables_dir)
        self.spark = spark
        headers, frames, pixels = t.table("dicom_headers"), t.table("seg_frames"), t.table("ct_pixels")
        if subjects is not None:
            # a plain IN filter, pushed into the three scans
            headers, frames, pixels = (d.where(F.col("subject").isin(subjects))
                                       for d in (headers, frames, pixels))
        if skip is not None:
            headers = headers.join(skip, "subject", "left_anti")
        self.slices = S.accepted_slices(headers, frames)
        # per-slice ROI lists feed the voxels, the diagnostics and the spacing
        self.rs = R.roi_slices(self.slices, pixels, frames).persist()
        short = R.short_subjects(self.slices, self.rs)
        self.set_aside = None
        examples = short.limit(20).collect()
        if examples:
            _log.warning("subjects set aside for incomplete slices, among them: %s",
                         ", ".join(f"{r.subject} ({r.n_slices} slices)" for r in examples))
            self.set_aside = short.select("subject")
            self.rs = self.rs.join(short, "subject", "left_anti")
            self.slices = self.slices.join(short, "subject", "left_anti")
        self.voxels = R.roi_voxels(self.rs)
        if persist:
            self.voxels = self.voxels.persist()

    def neighbours(self) -> DataFrame:
        return TX.neighbour_counts(self.voxels)

    def spacing(self) -> DataFrame:
        return R.spacing(self.rs)


def roi_voxels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROI voxels of every accepted subject with intensity and grey level."""
    return RoiInputs(spark, tables_dir).voxels


def roi_level_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROI voxels per grey level and share, per subject."""
    return R.level_histogram(RoiInputs(spark, tables_dir).voxels)


def firstorder_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 first-order features per subject."""
    x = RoiInputs(spark, tables_dir)
    return FO.firstorder_features(x.voxels, R.level_histogram(x.voxels), x.spacing())


def roi_intensity_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ROI intensity quantiles per subject within 1% rank error."""
    return FO.approx_quantiles(RoiInputs(spark, tables_dir).voxels)


def shape_moment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voxel volume, axis lengths, elongation and flatness per subject."""
    x = RoiInputs(spark, tables_dir)
    return SH.moment_features(x.voxels, x.spacing())


def glcm_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric co-occurrence counts per subject and direction."""
    return TX.glcm_counts(RoiInputs(spark, tables_dir).neighbours())


def glcm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 co-occurrence features per subject, averaged over directions."""
    return TF.glcm_features(TX.glcm_counts(RoiInputs(spark, tables_dir).neighbours()))


def glrlm_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey-level runs per subject, direction, level and length."""
    return TX.glrlm_runs(RoiInputs(spark, tables_dir).voxels)


def glrlm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 run-length features per subject, averaged over directions."""
    x = RoiInputs(spark, tables_dir)
    return TF.glrlm_features(TX.glrlm_runs(x.voxels), x.voxels)


def glszm_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected equal-level zones per subject, level and size."""
    x = RoiInputs(spark, tables_dir, persist=True)
    return TX.size_zones(spark, x.voxels)


def glszm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 size-zone features per subject."""
    x = RoiInputs(spark, tables_dir, persist=True)
    return TF.glszm_features(TX.size_zones(spark, x.voxels), x.voxels)


def gldm_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voxels per subject, level and dependence size."""
    return TX.dependence(RoiInputs(spark, tables_dir).neighbours())


def gldm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 dependence features per subject."""
    x = RoiInputs(spark, tables_dir)
    return TF.gldm_features(TX.dependence(x.neighbours()), x.voxels)


def ngtdm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood grey-tone difference table per subject and level."""
    return TX.ngtdm_table(RoiInputs(spark, tables_dir).neighbours())


def ngtdm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tone-difference features per subject."""
    return TF.ngtdm_features(TX.ngtdm_table(RoiInputs(spark, tables_dir).neighbours()))


def image_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image size, intensity range, spacing, ROI count, bounding box and centre of mass."""
    x = RoiInputs(spark, tables_dir)
    return R.diagnostics(x.rs, x.voxels)


def surface_features(x: RoiInputs) -> DataFrame:
    """Surface-mesh shape features per subject (see ``shape_surface``)."""
    from tessera.operators.radiomics import shape_surface as SS
    return SS.surface_features(x.voxels, x.spacing())


def shape_surface_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mesh volume, surface area, sphericity, surface-to-volume ratio and diameters."""
    return surface_features(RoiInputs(spark, tables_dir))


def wide_features(x: RoiInputs, volume_prefix: str = "volumes",
                  column_order: list[str] | None = None) -> DataFrame:
    """All families and diagnostics joined into one row per subject.

    ``column_order`` (the imaging table's columns) fixes the feature order;
    by default families follow the usual class order.
    """
    spark = x.spark
    voxels = x.voxels
    neighbours = x.neighbours().persist()
    levels = R.level_histogram(voxels)
    spacing = x.spacing()
    parts = [
        FO.firstorder_features(voxels, levels, spacing),
        SH.moment_features(voxels, spacing),
        surface_features(x),
        TF.glcm_features(TX.glcm_counts(neighbours)),
        TF.glrlm_features(TX.glrlm_runs(voxels), voxels),
        TF.glszm_features(TX.size_zones(spark, voxels), voxels),
        TF.gldm_features(TX.dependence(neighbours), voxels),
        TF.ngtdm_features(TX.ngtdm_table(neighbours)),
    ]
    diag = R.diagnostics(x.rs, voxels)
    depth = x.slices.groupBy("subject").agg(F.max("depth").alias("_depth"),
                                            F.first("rows").alias("_rows"),
                                            F.first("cols").alias("_cols"))
    row = diag.join(depth, "subject")
    for p in parts:
        row = row.join(p, "subject", "left")
    features = [c for p in parts for c in p.columns if c != "subject"]
    if column_order:
        features = [c for c in column_order if c in features] + \
            [c for c in features if c not in column_order]
    else:
        features = sorted(features, key=lambda c: FAMILY_ORDER.index(c.split("_")[1]))
    return row.select(
        "subject",
        F.concat(F.lit(f"{volume_prefix}/subject="), "subject", F.lit("#image")).alias("imagename"),
        F.concat(F.lit(f"{volume_prefix}/subject="), "subject", F.lit("#mask")).alias("maskname"),
        F.format_string("(%.6f, %.6f, %.2f)", "dr", "dc", "dz")
        .alias("diagnostics_image_original_spacing"),
        F.format_string("(%d, %d, %d)", "_rows", "_cols", "_depth")
        .alias("diagnostics_image_original_size"),
        F.col("image_mean").alias("diagnostics_image_original_mean"),
        F.col("roi_voxels").alias("diagnostics_mask_original_voxelnum"),
        F.format_string("(%.4f, %.4f, %.4f)", "com_r", "com_c", "com_k")
        .alias("diagnostics_mask_original_centerofmassindex"),
        *[F.col(c).cast("double").alias(c) for c in features])


def imaging_wide_row(spark: SparkSession, tables_dir: str, volumes_path: str | None = None) -> DataFrame:
    """One wide feature row per accepted subject, naming the image and mask volumes that it writes.

    ``volumes_path`` is the volume table; by default a new one under the shared folder.
    """
    t = TableFolder(spark, tables_dir)
    x = RoiInputs(spark, tables_dir, persist=True)
    volumes_path = volumes_path or new_work_path(spark, "volumes")
    S.write_volumes(S.assemble_volumes(x.slices, t.table("ct_pixels"), t.table("seg_frames")), volumes_path)
    return wide_features(x, volumes_path, t.table("imaging_store").columns)
