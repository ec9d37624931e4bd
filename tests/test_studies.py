import pytest
from pyspark.sql import functions as F

from tessera.operators import studies as S
from tessera.plans import imaging as P
from tests.compare import assert_same

CASES = [
    (P.study_inventory, S.STUDY_INVENTORY_SQL),
    (P.slice_dedup, S.SLICE_DEDUP_SQL),
    (P.mask_reference_list, S.MASK_REFERENCE_LIST_SQL),
    (P.mask_slice_match, S.MASK_SLICE_MATCH_SQL),
    (P.study_spacing, S.STUDY_SPACING_SQL),
    (P.study_validity_gates, S.STUDY_VALIDITY_GATES_SQL),
    (P.first_valid_study, S.FIRST_VALID_STUDY_SQL),
    (P.empty_mask_reject, S.EMPTY_MASK_REJECT_SQL),
    (P.header_error_report, S.HEADER_ERROR_REPORT_SQL),
    (P.series_geometry_qa, S.SERIES_GEOMETRY_QA_SQL),
    (P.mask_occupancy, S.MASK_OCCUPANCY_SQL),
    (P.align_by_position, S.ALIGN_BY_POSITION_SQL),
    (P.imaging_outcomes, S.IMAGING_OUTCOME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _volume_rows(spark, folder):
    from tessera.sources.tables import TableFolder
    t = TableFolder(spark, folder)
    slices = S.accepted_slices(t.table("dicom_headers"), t.table("seg_frames"))
    vol = S.assemble_volumes(slices, t.table("ct_pixels"), t.table("seg_frames"))
    assert vol.columns == [*S.STUDY, "k", "sop_uid", "path", "z", "pixels", "mask", "dr", "dc", "dz"]
    rows = vol.join(slices.select("subject", "k", "seg_path"), ["subject", "k"]).collect()
    return {(r.subject, r.k): r for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_volume_rows_equal_the_tables_on_both_paths(spark, request, monkeypatch, folder):
    path = request.getfixturevalue(folder)
    broadcast = _volume_rows(spark, path)
    monkeypatch.setattr(S, "MAX_BROADCAST_MASK_RUNS", -1)
    shuffled = _volume_rows(spark, path)
    assert broadcast.keys() == shuffled.keys() and broadcast
    pixels = {r.path: r.pixels for r in spark.read.parquet(f"{path}/ct_pixels.parquet").collect()}
    masks = {(r.path, r.k): r.mask for r in spark.read.parquet(f"{path}/seg_frames.parquet").collect()}
    for key, a in broadcast.items():
        b = shuffled[key]
        assert a.asDict() == b.asDict()
        assert list(a.pixels) == list(pixels[a.path])
        want = masks.get((a.seg_path, a.k))
        assert (a.mask is None) == (want is None)
        if want is not None:
            assert list(a.mask) == list(want)


def test_run_lengths_round_trip(spark):
    frames = [([0, 0, 1, 1, 0, 2, 2, 2],), ([],), (None,), ([None, None, 1, None],), ([7],),
              ([0] * 50,)]
    df = spark.createDataFrame(frames, "mask array<int>")
    values, lengths = S.run_lengths(F.col("mask"))
    out = df.select("mask", values.alias("v"), lengths.alias("n")) \
        .select("mask", "v", "n", S.from_run_lengths("v", "n").alias("back")).collect()
    for r in out:
        assert (r.back is None) == (r.mask is None)
        if r.mask is not None:
            assert list(r.back) == list(r.mask)
            assert sum(r.n) == len(r.mask)
            assert all(a != b for a, b in zip(r.v, r.v[1:]))
    assert [list(r.v) for r in out if r.mask == [0, 0, 1, 1, 0, 2, 2, 2]] == [[0, 1, 0, 2]]


def test_run_starts_are_found_once(spark):
    """Looking for the runs of a frame again for each run makes large masks slow to store."""
    values, lengths = S.run_lengths(F.col("mask"))
    masks = spark.createDataFrame([([0, 0, 1, 1, 1, None, 0],), ([],), (None,)], "mask array<int>")
    plan = masks.select(lengths.alias("n"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sequence(") == 1
    assert [tuple(r) for r in masks.select(values, lengths).collect()] == [([0, 1, None, 0], [2, 3, 1, 1]), ([], []), (None, None)]
