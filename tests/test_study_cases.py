"""Study choice, array checks and slice gaps on made-up studies whose answers are known by hand."""

import tempfile

import pytest

from tessera.operators import studies as S
from tessera.operators import volume_checks as V
from tessera.plans import imaging, radiomics
from tests.made_up_studies import CELLS, Studies


@pytest.fixture(scope="module")
def cases(spark):
    """One subject for each way that a study can pass or fail."""
    made = Studies().add("two", "1.9").add("two", "1.10")
    made.add("no-mask", "1", seg=False).add("no-mask", "2")
    made.add("no-refs", "1", refs=[]).add("one-match", "1", refs=["1.ct3", "elsewhere"])
    made.add("other-plane", "1", mask_rows=5).add("nine", "1", slices=9).add("ten-frames", "1", frames=10)
    made.add("empty", "1", mask=0).add("empty", "2").add("label-two", "1", mask=2)
    made.add("extras", "1")
    made.file("cohort/extras/1-reexport/ct00.dcm", "extras", study_uid="1", series_uid="1", modality="CT", sop_uid="1.ct0", z=0.0,
              dr=0.5, dc=0.75, rows=4, cols=4)
    made.pixels.append(("cohort/extras/1-reexport/ct00.dcm", "extras", [7] * CELLS))
    made.file("cohort/extras/1/bad.dcm", "extras", error="unreadable")
    made.file("cohort/extras/1/pet.dcm", "extras", study_uid="1", series_uid="9", modality="PT", sop_uid="1.pt")
    return made.tables(spark)


def test_first_failed_gate(cases):
    got = {(r.subject, r.study_uid): r.reject_reason for r in S.validity_gates(cases[0]).collect()}
    rejected = {("no-mask", "1"): "no_ct_or_seg", ("no-refs", "1"): "no_references", ("one-match", "1"): "too_few_matched",
                ("other-plane", "1"): "inplane_mismatch", ("nine", "1"): "too_few_slices"}
    assert {k: v for k, v in got.items() if v} == rejected


def test_chosen_study_and_outcome(spark, cases):
    headers, _, frames = cases
    gates = S.validity_gates(headers)
    chosen = {r.subject: (r.study_uid, r.n_studies, r.n_valid) for r in S.first_valid_study(gates).collect()}
    assert chosen["two"] == ("1.10", 2, 2) and chosen["no-mask"] == ("2", 2, 1) and chosen["nine"] == (None, 1, 0)
    checked = S.empty_mask_check(S.chosen_studies(gates), frames)
    roster = spark.createDataFrame([(s,) for s in ("two", "ten-frames", "empty", "label-two", "nine", "nobody")], "subject string")
    got = {r.subject: (r.status, r.study_uid, r.depth, r.roi_voxels) for r in S.subject_outcomes(roster, headers, checked).collect()}
    assert got == {"two": ("ok", "1.10", 12, 48), "ten-frames": ("ok", "1", 10, 40), "empty": ("empty_mask", "1", 12, None),
                   "label-two": ("ok", "1", 12, 0), "nine": ("no_valid_study", None, None, None), "nobody": ("no_input", None, None, None)}


def test_copies_keep_the_greatest_path(cases):
    kept = {r.sop_uid: (r.path, r.n_copies) for r in S.kept_slices(cases[0]).where("subject = 'extras'").collect()}
    assert len(kept) == 12 and kept["1.ct0"] == ("cohort/extras/1/ct00.dcm", 2)


def test_slices_stand_by_position_and_frames_by_index(spark):
    """Slices listed top down with one reference repeated: it repeats the slice, and frames stay as stored."""
    refs = [f"1.ct{k}" for k in range(11, -1, -1)] + ["1.ct5"]
    made = Studies().add("s", "1", refs=refs, frames=13)
    made.frames[2] = made.frames[2][:4] + ([3] * CELLS,)
    headers, pixels, frames = made.tables(spark)
    rows = sorted(S.assemble_volumes(S.accepted_slices(headers, frames), pixels, frames).collect(), key=lambda r: r.k)
    assert [r.sop_uid for r in rows] == [f"1.ct{k}" for k in [*range(6), *range(5, 12)]]
    assert rows[2].mask == [3] * CELLS and rows[6].pixels[0] == 125
    assert {(r.dr, r.dc, r.dz) for r in rows} == {(0.5, 0.75, 2.5)}


def test_broken_arrays_give_way_to_the_next_study(spark):
    """Made-up damage: a pixel row missing, one too short, one with NULL, a frame missing, one with NULL."""
    made = Studies()
    for study in "123456":
        made.add("a", study)
    made.add("b", "1").add("c", "1", mask=0)
    damage = {"cohort/a/1/ct03.dcm": None, "cohort/a/2/ct03.dcm": [1] * 15, "cohort/a/3/ct03.dcm": [None] + [1] * 15, "cohort/b/1/ct00.dcm": None}
    made.pixels = [(p, s, damage.get(p, cells)) for p, s, cells in made.pixels if damage.get(p, cells) is not None]
    made.frames = [(p, k, s, z, [None] + m[1:] if (p, k) == ("cohort/a/5/seg.dcm", 2) else m) for p, k, s, z, m in made.frames
                   if (p, k) != ("cohort/a/4/seg.dcm", 11)] + made.frames[:1]
    tables = made.tables(spark)
    checked = V.payload_check(*tables).cache()
    got = {(r.subject, r.study_uid): (r.n_bad_slices, r.n_bad_frames, r.intact, r.chosen) for r in checked.collect()}
    assert got == {("a", "1"): (1, 0, False, False), ("a", "2"): (1, 0, False, False), ("a", "3"): (1, 0, False, False),
                   ("a", "4"): (0, 1, False, False), ("a", "5"): (0, 1, False, False), ("a", "6"): (0, 0, True, True),
                   ("b", "1"): (1, 0, False, False), ("c", "1"): (0, 0, True, True)}
    reasons = {r.study_uid: r.reason for r in V.damage(checked).where("subject = 'a'").collect()}
    assert len(reasons) == 5 and reasons["4"] == "1 mask frames missing or incomplete"


def test_whole_studies_are_chosen_as_from_headers(spark, sf001):
    checked = imaging.study_payload_check(spark, sf001)
    first = imaging.first_valid_study(spark, sf001).where("study_uid IS NOT NULL")
    assert checked.where("intact").count() == checked.count() > 0
    assert sorted(map(tuple, checked.where("chosen").select("subject", "study_uid").collect())) == \
        sorted(map(tuple, first.select("subject", "study_uid").collect()))


@pytest.fixture(scope="module")
def incomplete(spark):
    """Made-up subjects: one whole, one without a slice's pixels, one without a mask frame."""
    made = Studies().add("frame", "1").add("pixels", "1").add("whole", "1")
    made.pixels = [p for p in made.pixels if p[0] != "cohort/pixels/1/ct04.dcm"]
    made.frames = [f for f in made.frames if (f[2], f[1]) != ("frame", 3)]
    folder = tempfile.mkdtemp(prefix="incomplete-")
    made.write(spark, folder)
    return folder


def test_features_of_incomplete_volumes_are_never_stored(spark, incomplete):
    report = imaging.imaging_feature_ingest(spark, incomplete, store_root=f"{incomplete}/store").collect()
    assert {r.subject: r.status for r in report} == {"frame": "incomplete_volume", "pixels": "incomplete_volume", "whole": "ok"}
    stored = spark.read.parquet(f"{incomplete}/store/imaging-features/records").collect()
    assert [(r.subject, r.diagnostics_mask_original_voxelnum) for r in stored] == [("whole", 48)]
    volume = spark.read.parquet(stored[0].imagename.split("#")[0])
    assert volume.count() == 12 and {"pixels", "mask"} < set(volume.columns)
    assert {r.subject for r in radiomics.roi_voxels(spark, incomplete).select("subject").collect()} == {"whole"}


def test_slices_without_pixels_stay_in_the_volume(spark, incomplete):
    rows = imaging.volume_assembly(spark, incomplete).where("subject = 'pixels'").collect()
    assert sorted(r.k for r in rows) == list(range(12))
    assert [(r.k, r.pixels, sum(r.mask)) for r in rows if r.pixels is None] == [(4, None, 4)]


def test_slice_gaps(spark):
    """Made-up positions: even, one slice missing, one given twice, and an offset that must not matter."""
    even = [2.5 * k for k in range(12)]
    made = Studies().add("even", "1", z=even).add("shifted", "1", z=[v - 317.3 for v in even])
    made.add("missing", "1", z=even[:6] + [v + 2.5 for v in even[6:]])
    made.add("repeated", "1", refs=[f"1.ct{k}" for k in range(12)] + ["1.ct4"], frames=13)
    made.add("cut", "1", frames=10, z=even[:10] + [100.0, 200.0])
    headers, _, frames = made.tables(spark)
    got = {r.subject: (r.depth, r.min_gap, r.max_gap, r.typical_gap, r.n_repeated, r.n_wide, r.missing_slices)
           for r in V.slice_gaps(S.accepted_slices(headers, frames)).collect()}
    assert got == {"even": (12, 2.5, 2.5, 2.5, 0, 0, False), "shifted": (12, 2.5, 2.5, 2.5, 0, 0, False),
                   "missing": (12, 2.5, 5.0, 2.5, 0, 1, True), "repeated": (13, 0.0, 2.5, 2.5, 1, 0, False),
                   "cut": (10, 2.5, 2.5, 2.5, 0, 0, False)}
