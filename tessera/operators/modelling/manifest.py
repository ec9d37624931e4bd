"""The ordered feature manifest of a modelling dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.dataset import KEY, LABEL, gene_columns

MANIFEST_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("modality", T.StringType()),
])


def modality_of(name: str, genes: set[str]) -> str:
    if name in genes:
        return "genomic"
    if name.startswith("original_"):
        return "imaging"
    return "clinical"


def feature_names(dataset: DataFrame) -> list[str]:
    return [c for c in dataset.columns if c not in (KEY, LABEL)]


def build_manifest(spark: SparkSession, dataset: DataFrame) -> DataFrame:
    """Position, name, dtype (int or double) and modality of each feature column."""
    genes = set(gene_columns())
    types = {f.name: f.dataType for f in dataset.schema.fields}
    rows = [(i, n, "int" if isinstance(types[n], (T.IntegerType, T.LongType)) else "double",
             modality_of(n, genes)) for i, n in enumerate(feature_names(dataset))]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def check_against(manifest_rows: list, dataset: DataFrame) -> list[str]:
    """Feature names in manifest order; raises if the input lacks any of them."""
    names = [r.feature_name for r in sorted(manifest_rows, key=lambda r: r.position)]
    missing = [n for n in names if n not in dataset.columns]
    if missing:
        raise ValueError(f"input lacks manifest features: {missing[:10]}"
                         f"{' ...' if len(missing) > 10 else ''}")
    return names
