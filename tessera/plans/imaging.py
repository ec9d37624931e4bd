"""Jobs that choose, check and assemble imaging studies from the decoded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import studies as S
from tessera.operators import volume_checks as V
from tessera.session import new_work_path
from tessera.sources.tables import TableFolder


def _headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).table("dicom_headers")


def study_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable files per study by modality."""
    return S.study_inventory(_headers(spark, tables_dir))


def slice_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CT slice per instance id, the copy with the greatest path."""
    return S.kept_slices(_headers(spark, tables_dir)).select(
        *S.STUDY, "sop_uid", "path", "z", "n_copies")


def mask_reference_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each study's chosen segmentation and the CT ids it refers to, in stored order."""
    return S.reference_list(S.study_masks(_headers(spark, tables_dir)))


def mask_slice_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mask references matched to deduplicated CT slices that have a position."""
    return S.matched_slices(_headers(spark, tables_dir)).select(
        *S.STUDY, "ref_pos", "sop_uid", "path", "z")


def study_spacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voxel spacing of each study from its lowest matched slices."""
    return S.study_spacing(S.ordered_slices(S.matched_slices(_headers(spark, tables_dir))))


def study_validity_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failed validity gate of every study, from headers alone."""
    return S.validity_gates(_headers(spark, tables_dir)).select(
        *S.STUDY, "n_matched", "n_frames", "reject_reason", "valid")


def first_valid_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen study per subject, or no_valid_study."""
    return S.first_valid_study(S.validity_gates(_headers(spark, tables_dir)))


def empty_mask_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen studies whose paired mask frames are all zero."""
    t = TableFolder(spark, tables_dir)
    chosen = S.chosen_studies(S.validity_gates(t.table("dicom_headers")))
    return S.empty_mask_check(chosen, t.table("seg_frames"))


def volume_assembly(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the aligned CT and mask slice rows of every accepted subject, sorted, and read them back.

    ``out_path`` is the volume table; by default a new one under the shared folder.
    """
    t = TableFolder(spark, tables_dir)
    slices = S.accepted_slices(t.table("dicom_headers"), t.table("seg_frames"))
    vol = S.assemble_volumes(slices, t.table("ct_pixels"), t.table("seg_frames"))
    out_path = out_path or new_work_path(spark, "volumes")
    S.write_volumes(vol, out_path)
    return spark.read.schema(vol.schema).parquet(out_path).select(vol.columns)


def study_payload_check(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Check the arrays of every valid study; studies that are not intact go to a quarantine table.

    ``out_path`` is a new folder for both tables, ``checked`` and ``quarantine``; by default one under the shared folder.
    """
    t = TableFolder(spark, tables_dir)
    out_path = out_path or new_work_path(spark, "study-payload")
    checked = V.payload_check(t.table("dicom_headers"), t.table("ct_pixels"), t.table("seg_frames"))
    checked.write.parquet(f"{out_path}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{out_path}/checked")
    V.damage(stored).write.parquet(f"{out_path}/quarantine")
    return stored


def volume_geometry_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice gaps of each accepted subject's volume, and whether slices are missing, from headers alone."""
    t = TableFolder(spark, tables_dir)
    return V.slice_gaps(S.accepted_slices(t.table("dicom_headers"), t.table("seg_frames")))


def align_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternative alignment: mask frame at each slice's position, or none."""
    t = TableFolder(spark, tables_dir)
    return S.align_by_position(t.table("dicom_headers"), t.table("seg_frames"))


def header_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable imaging files per subject and error."""
    return S.header_errors(_headers(spark, tables_dir))


def series_geometry_qa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instance count, copies, missing positions, shapes and slice gaps per CT series."""
    return S.series_geometry(_headers(spark, tables_dir))


def mask_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames listed and stored and voxels per label of every segmentation file."""
    t = TableFolder(spark, tables_dir)
    return S.mask_occupancy(t.table("dicom_headers"), t.table("seg_frames"))


def imaging_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster subject: ok, no_input, no_valid_study or empty_mask."""
    t = TableFolder(spark, tables_dir)
    headers = t.table("dicom_headers")
    checked = S.empty_mask_check(S.chosen_studies(S.validity_gates(headers)), t.table("seg_frames"))
    return S.subject_outcomes(t.table("roster"), headers, checked)


IMAGING_TABLE = "imaging-features"


def imaging_feature_ingest(spark: SparkSession, tables_dir: str, subject: str | None = None,
                           store_root: str | None = None, volumes_path: str | None = None,
                           event_time: float | None = None) -> DataFrame:
    """Choose studies, assemble volumes, compute features and append them; report outcomes.

    Runs for one named subject or the whole roster.  Subjects that already
    have a live record in the imaging feature table are skipped, so a rerun
    after a stop only does what is left.  Subject-level problems become
    statuses (no_input, no_valid_study, empty_mask, incomplete_volume) and never stop the
    others.  Returns one row per roster subject.
    """
    import time

    from tessera.functions.records import live_records
    from tessera.plans.radiomics import RoiInputs, wide_features
    from tessera.sources.feature_store import FeatureTable

    t = TableFolder(spark, tables_dir)
    root = store_root or new_work_path(spark, "feature-store")
    table = FeatureTable(spark, root, IMAGING_TABLE)
    names = [subject] if subject is not None else None
    skip = None
    if table.has_records():
        skip = live_records(table.history(), "subject").select("subject")
    headers, roster, pixels, frames = map(t.table, ("dicom_headers", "roster", "ct_pixels", "seg_frames"))
    if names is not None:
        headers, roster, pixels, frames = (d.where(F.col("subject").isin(names)) for d in (headers, roster, pixels, frames))
    checked = S.empty_mask_check(S.chosen_studies(S.validity_gates(headers)), frames)
    outcomes = S.subject_outcomes(roster, headers, checked)
    outcomes = outcomes.persist()

    x = RoiInputs(spark, tables_dir, persist=True, subjects=names, skip=skip)
    vol_path = volumes_path or new_work_path(spark, "volumes")
    S.write_volumes(S.assemble_volumes(x.slices, pixels, frames), vol_path)
    ok = outcomes.where(F.col("status") == "ok").select("subject")
    if skip is not None:
        ok = ok.join(skip, "subject", "left_anti")
    wide = wide_features(x, volume_prefix=vol_path).join(ok, "subject", "left_semi")
    stamp = float(time.time()) if event_time is None else float(event_time)
    batch = wide.select("subject", F.lit(stamp).alias("eventtime"),
                        *[c for c in wide.columns if c != "subject"])
    table.create_if_absent(batch, "subject", "eventtime")
    table.append(batch)
    if x.set_aside is not None:
        outcomes = outcomes.join(x.set_aside.withColumn("_short", F.lit(True)), "subject", "left").withColumn(
            "status", F.when(F.col("_short") & (F.col("status") == "ok"), "incomplete_volume").otherwise(F.col("status"))) \
            .withColumn("roi_voxels", F.when(F.col("status") != "incomplete_volume", F.col("roi_voxels")))
    return outcomes.select("subject", "status", "study_uid", "depth", "roi_voxels")
