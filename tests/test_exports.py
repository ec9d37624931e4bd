import math

from pyspark.sql import functions as F

from tessera.plans import tabular
from tessera.sources import exports as X
from tessera.sources.tables import CLINICAL_COLUMNS, TableFolder

# Header names as an export spells them; the rest are spelled from the column name.
EXPORT_SPELLING = {
    "case_id": "Case ID",
    "weight_lbs": "Weight (lbs)",
    "gg": "%GG",
    "tumor_location_choice_rul": "Tumor Location (choice=RUL)",
    "tumor_location_choice_l_lingula": "Tumor Location (choice=L Lingula)",
    "pleural_invasion_elastic_visceral_or_parietal": "Pleural invasion (elastic, visceral, or parietal)",
    "pathological_t_stage": "Pathological T stage",
}


def _export_header(column):
    return EXPORT_SPELLING.get(column, column.replace("_", " ").title())


def test_export_column_names():
    for column in CLINICAL_COLUMNS:
        assert X.export_column_name(_export_header(column)) == column


def test_clinical_csv_round_trip(spark, odd, tmp_path):
    table = TableFolder(spark, odd).table("clinical")
    out = str(tmp_path / "clinical_csv")
    # write the table back out as an export would look: spelled headers, every value quoted text
    table.select(*[F.col(c).alias(_export_header(c)) for c in CLINICAL_COLUMNS]) \
        .coalesce(1).write.option("header", True).option("quoteAll", True).csv(out)
    back = X.read_clinical_csv(spark, out)
    assert back.columns == CLINICAL_COLUMNS
    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in CLINICAL_COLUMNS]
    a, b = table.select(*blank), back.select(*blank)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jobs_run_on_landed_exports(spark, odd, tmp_path):
    out = str(tmp_path / "clinical_csv")
    TableFolder(spark, odd).table("clinical").select(
        *[F.col(c).alias(_export_header(c)) for c in CLINICAL_COLUMNS]) \
        .write.option("header", True).csv(out)
    folder = str(tmp_path / "tables")
    assert X.land_exports(spark, folder, clinical_csv=out) == ["clinical"]
    landed = tabular.clinical_rejects(spark, folder).toPandas()
    given = tabular.clinical_rejects(spark, odd).toPandas()
    assert sorted(map(tuple, landed.astype(str).values)) == sorted(map(tuple, given.astype(str).values))


# Small matrices made up for the test: an unnamed index column, CRLF endings,
# NaN / NA / empty cells, a repeated gene line, a re-delivery with other subjects.
MATRICES = {
    "batch1.tsv": "\tR01-001\tR01-002\tR01-003\n"
                  "LRIG1\t1.5\tNaN\t-0.25\n"
                  "COL5A2\t\t2.0\tNA\n"
                  "LRIG1\t1.5\tNaN\t-0.25\n",
    "batch1_rerun.tsv": "\tR01-003\tR01-001\r\n"
                        "LRIG1\t3.25\t7\r\n"
                        "\r\n",
}


def _parse(files):
    cells = []
    for name, text in files.items():
        rows = [line.rstrip("\r").split("\t") for line in text.split("\n") if line.rstrip("\r")]
        names = rows[0]
        for r in rows[1:]:
            for case_id, v in zip(names[1:], r[1:]):
                try:
                    value = float(v)
                except ValueError:
                    value = None
                cells.append((name, r[0], case_id, value))
    return cells


def _key(row):
    v = row[3]
    return (row[0], row[1], row[2], "null" if v is None else ("nan" if math.isnan(v) else v))


def test_expression_matrices_brute_force(spark, tmp_path):
    folder = tmp_path / "matrices"
    folder.mkdir()
    for name, text in MATRICES.items():
        (folder / name).write_bytes(text.encode())
    got = X.read_expression_matrices(spark, str(folder))
    assert got.schema.simpleString() == "struct<source:string,gene:string,case_id:string,value:double>"
    want = sorted(map(_key, _parse(MATRICES)), key=str)
    have = sorted(map(_key, [tuple(r) for r in got.collect()]), key=str)
    assert have == want
    assert len(have) == 11
