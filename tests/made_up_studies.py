"""Small made-up imaging studies: headers, pixels and mask frames of 4 x 4 slices."""

import datetime as dt

from tessera.sources.tables import CT_PIXELS_SCHEMA, DICOM_HEADER_SCHEMA, SEG_FRAMES_SCHEMA

FIELDS = DICOM_HEADER_SCHEMA.names
CELLS = 16


class Studies:
    """Collects files of made-up studies and turns them into the three imaging tables."""

    def __init__(self):
        self.headers, self.pixels, self.frames = [], [], []

    def file(self, path, subject, **fields):
        row = dict.fromkeys(FIELDS) | dict(path=path, subject=subject, acquired_at=dt.datetime(2024, 1, 1)) | fields
        self.headers.append(tuple(row[c] for c in FIELDS))

    def add(self, subject, study, slices=12, frames=None, refs=None, mask=1, mask_rows=4, z=None, seg=True):
        """A study of ``slices`` CT files, 2.5 mm apart, and a mask whose frames hold ``mask`` in four cells."""
        z = [2.5 * k for k in range(slices)] if z is None else z
        ids = [f"{study}.ct{k}" for k in range(slices)]
        for k, uid in enumerate(ids):
            path = f"cohort/{subject}/{study}/ct{k:02}.dcm"
            self.file(path, subject, study_uid=study, series_uid=study, modality="CT", sop_uid=uid, z=z[k], dr=0.5, dc=0.75, rows=4, cols=4)
            self.pixels.append((path, subject, [25 * k + i for i in range(CELLS)]))
        if seg:
            path, count = f"cohort/{subject}/{study}/seg.dcm", slices if frames is None else frames
            self.file(path, subject, study_uid=study, series_uid=study, modality="SEG", sop_uid=f"{study}.seg", rows=mask_rows, cols=4,
                      n_frames=count, ref_uids=ids if refs is None else refs)
            self.frames += [(path, k, subject, None, [mask if i in (5, 6, 9, 10) else 0 for i in range(CELLS)]) for k in range(count)]
        return self

    def tables(self, spark):
        return (spark.createDataFrame(self.headers, DICOM_HEADER_SCHEMA), spark.createDataFrame(self.pixels, CT_PIXELS_SCHEMA),
                spark.createDataFrame(self.frames, SEG_FRAMES_SCHEMA))

    def write(self, spark, folder):
        for table, name in zip(self.tables(spark), ("dicom_headers", "ct_pixels", "seg_frames")):
            table.write.parquet(f"{folder}/{name}.parquet")
        subjects = sorted({h[FIELDS.index("subject")] for h in self.headers})
        spark.createDataFrame([(s, dt.datetime(2024, 1, 1)) for s in subjects], "subject string, enrolled_at timestamp") \
            .write.parquet(f"{folder}/roster.parquet")
