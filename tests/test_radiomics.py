"""Image-feature operators: a hand-checked slice and brute-force numpy checks on real rows."""

import itertools
from collections import Counter

import numpy as np
import pytest
from tessera.operators.radiomics import roi as R
from tessera.operators.radiomics import texture as TX
from tessera.plans import radiomics as RP

LEVELS = [[1, 1, 2, 2], [1, 1, 2, 2], [1, 3, 3, 3], [3, 3, 4, 4]]


@pytest.fixture(scope="module")
def slice4(spark):
    rows = [("S", r, c, 0, 25.0 * (LEVELS[r][c] - 1), LEVELS[r][c])
            for r in range(4) for c in range(4)]
    return spark.createDataFrame(rows, "subject string, r int, c int, k int, intensity double, level int")


@pytest.fixture(scope="module")
def spacing1(spark):
    return spark.createDataFrame([("S", 1.0, 1.0, 1.0)], "subject string, dr double, dc double, dz double")


def test_runs_hand_case(slice4):
    runs = TX.glrlm_runs(slice4).where("dk = 0 AND dr = 0 AND dc = 1").collect()
    by_len = Counter()
    for r in runs:
        by_len[r.j] += r.n
    assert dict(by_len) == {1: 1, 2: 6, 3: 1}


def test_zones_hand_case(spark, slice4):
    zones = TX.size_zones(spark, slice4).collect()
    assert sorted((r.i, r.j, r.n) for r in zones) == [(1, 5, 1), (2, 4, 1), (3, 5, 1), (4, 2, 1)]


# --- brute force over the real tables -----------------------------------------------------

@pytest.fixture(scope="module")
def roi(spark, sf001):
    x = RP.RoiInputs(spark, sf001, persist=True)
    vox = x.voxels.toPandas()
    return x, vox


def _grid(vox, subject):
    v = vox[vox.subject == subject]
    return {(int(a.k), int(a.r), int(a.c)): int(a.level) for a in v.itertuples()}


NB26 = [d for d in itertools.product((-1, 0, 1), repeat=3) if d != (0, 0, 0)]


def test_roi_counts_match_mask_check(spark, sf001, roi):
    x, vox = roi
    from tessera.plans import imaging as IP
    checked = IP.empty_mask_reject(spark, sf001).where("NOT rejected").toPandas()
    counts = vox.groupby("subject").size().to_dict()
    for r in checked.itertuples():
        assert counts.get(r.subject, 0) == r.roi_voxels


def test_dependence_and_ngtdm_brute_force(roi):
    x, vox = roi
    dep = TX.dependence(x.neighbours()).toPandas()
    ng = TX.ngtdm_table(x.neighbours()).toPandas()
    for subject in sorted(vox.subject.unique())[:3]:
        g = _grid(vox, subject)
        want_dep = Counter()
        sums = {}
        for (k, r, c), lv in g.items():
            nbs = [g.get((k + a, r + b, c + d)) for a, b, d in NB26]
            nbs = [n for n in nbs if n is not None]
            want_dep[(lv, 1 + sum(1 for n in nbs if n == lv))] += 1
            if nbs:
                n0, s0 = sums.get(lv, (0, 0.0))
                sums[lv] = (n0 + 1, s0 + abs(lv - np.mean(nbs)))
        got = {(r.i, r.j): r.n for r in dep[dep.subject == subject].itertuples()}
        assert got == dict(want_dep)
        got_ng = {r.i: (r.n, r.s) for r in ng[ng.subject == subject].itertuples()}
        assert set(got_ng) == set(sums)
        for lv, (n, s) in sums.items():
            assert got_ng[lv][0] == n and got_ng[lv][1] == pytest.approx(s)


def test_zones_brute_force(spark, roi):
    x, vox = roi
    zones = TX.size_zones(spark, x.voxels).toPandas()
    for subject in sorted(vox.subject.unique())[:3]:
        g = _grid(vox, subject)
        seen, want = set(), Counter()
        for start, lv in g.items():
            if start in seen:
                continue
            stack, size = [start], 0
            seen.add(start)
            while stack:
                k, r, c = stack.pop()
                size += 1
                for a, b, d in NB26:
                    n = (k + a, r + b, c + d)
                    if n not in seen and g.get(n) == lv:
                        seen.add(n)
                        stack.append(n)
            want[(lv, size)] += 1
        got = {(r.i, r.j): r.n for r in zones[zones.subject == subject].itertuples()}
        assert got == dict(want)


def test_pairs_and_runs_brute_force(spark):
    """Made-up regions with gaps, single voxels and a long run through many slices, walked voxel by voxel."""
    draw = np.random.default_rng(8)
    grids = {s: {(k, r, c): int(draw.integers(1, 4)) for k in range(6) for r in range(3, 9) for c in range(5, 12) if draw.random() < share}
             for s, share in (("full", 1.0), ("sparse", 0.3), ("half", 0.6))}
    grids["tube"] = {(k, k + 2, 40 - k): 2 for k in range(30)} | {(90, 1, 1): 7}
    voxels = spark.createDataFrame([(s, k, r, c, lv) for s, g in grids.items() for (k, r, c), lv in g.items()],
                                   "subject string, k int, r int, c int, level int")
    pairs, runs = Counter(), Counter()
    for s, g in grids.items():
        for v, lv in g.items():
            for d in TX.DIRECTIONS:
                step = lambda n: tuple(x + n * y for x, y in zip(v, d))
                if step(1) in g:
                    pairs[(s, *d, lv, g[step(1)])] += 1
                    pairs[(s, *d, g[step(1)], lv)] += 1
                if g.get(step(-1)) != lv:
                    runs[(s, *d, lv, next(n for n in itertools.count(1) if g.get(step(n)) != lv))] += 1
    assert {tuple(r)[:-1]: r.n for r in TX.glcm_counts(TX.neighbour_counts(voxels)).collect()} == pairs
    assert {tuple(r)[:-1]: r.n for r in TX.glrlm_runs(voxels).collect()} == runs


def test_no_neighbours_without_voxels(spark, slice4):
    none = slice4.where("false")
    assert TX.neighbour_counts(none).count() == TX.glrlm_runs(none).count() == 0


def test_runs_law(roi):
    x, vox = roi
    runs = TX.glrlm_runs(x.voxels).toPandas()
    runs["jn"] = runs.j * runs.n
    per = runs.groupby(["subject", "dk", "dr", "dc"]).jn.sum().reset_index()
    counts = vox.groupby("subject").size()
    assert (per.apply(lambda r: r.jn == counts[r.subject], axis=1)).all()
    assert len(per) == 13 * len(counts)


def test_roi_slices_shuffle_path_matches_broadcast(spark, sf001, monkeypatch):
    from tessera.sources.tables import TableFolder
    from tessera.operators import studies as S
    t = TableFolder(spark, sf001)
    frames, pixels = t.table("seg_frames"), t.table("ct_pixels")
    slices = S.accepted_slices(t.table("dicom_headers"), frames)
    cols = ["subject", "k", "n_pix", "pix_sum", "pix_min", "pix_max", "roi_idx", "roi_val"]
    wide = R.roi_slices(slices, pixels, frames).select(*cols).toPandas()
    monkeypatch.setattr(R, "MAX_BROADCAST_ROI_CELLS", 0)
    narrow = R.roi_slices(slices, pixels, frames).select(*cols).toPandas()
    key = ["subject", "k"]
    a = wide.sort_values(key).reset_index(drop=True)
    b = narrow.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) and len(a) > 0
    scalars = key + ["n_pix", "pix_sum", "pix_min", "pix_max"]
    assert a[scalars].equals(b[scalars])
    assert [list(x) for x in a.roi_idx] == [list(x) for x in b.roi_idx]
    assert [list(x) for x in a.roi_val] == [list(x) for x in b.roi_val]
    assert sum(len(x) for x in a.roi_idx) > 0


def test_volumes_are_assembled_once_when_written(spark, tmp_path):
    """Made-up slices; a range partitioning would compute every row once more to find its bounds."""
    from tessera.operators import studies as S
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf
    rows = spark.range(60).selectExpr("concat('S', id % 3) subject", "cast(id as int) k").mapInPandas(count, "subject string, k int")
    S.write_volumes(rows, str(tmp_path / "volumes"))
    assert seen.value == 60 and spark.read.parquet(str(tmp_path / "volumes")).count() == 60


def test_many_slices_need_no_mask_runs(spark, monkeypatch):
    """Two made-up slices, more than may be broadcast here: their masks are joined as they are."""
    from tessera.operators import studies as S

    def refuse(frame):
        raise AssertionError("runs are only of use for a broadcast")
    monkeypatch.setattr(S, "MAX_BROADCAST_SLICES", 1)
    monkeypatch.setattr(S, "run_lengths", refuse)
    slices = spark.createDataFrame([("S", "T", k, f"i{k}", f"ct{k}", 1.0 * k, "seg", 1.0, 1.0, 1.0) for k in range(2)],
                                   "subject string, study_uid string, k int, sop_uid string, path string, z double, seg_path string, dr double, dc double, dz double")
    frames = spark.createDataFrame([("seg", k, [k, 1]) for k in range(2)], "path string, k int, mask array<int>")
    pixels = spark.createDataFrame([(f"ct{k}", [7, k]) for k in range(2)], "path string, pixels array<int>")
    found = S.assemble_volumes(slices, pixels, frames).orderBy("k").collect()
    assert [(r.pixels, r.mask) for r in found] == [([7, 0], [0, 1]), ([7, 1], [1, 1])]


def _scattered(regions, seed=5):
    """Made-up regions of random voxels, some of them through several blocks of slices."""
    draw = np.random.default_rng(seed)
    return {f"s{n}": [(k, r, c) for k in range(3 + 9 * (n % 4)) for r in range(5) for c in range(4) if draw.random() < 0.5] + [(1, 9, 9)]
            for n in range(regions)}


def test_whole_groups_are_cut_between_groups_only():
    import pandas as pd
    from tessera.functions.groups import whole_groups
    rows = pd.DataFrame({"a": list("xxxxxyyyzzzzzzzzzzw"), "b": range(19)})
    parts = list(whole_groups((rows.iloc[i:i + 2] for i in range(0, 19, 2)), ["a"], at_least=4))
    assert pd.concat(parts).b.tolist() == list(range(19)) and len(parts) > 2
    assert sum(p.a.nunique() for p in parts) == 4
