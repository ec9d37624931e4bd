"""Multimodal cohort features and outcome modelling on Spark.

The package turns raw clinical exports, gene-expression matrices and decoded
CT/segmentation tables into keyed feature tables, and fits and serves a
survival model over the joined dataset.  Every job is a DataFrame plan: the
heavy work runs as Spark scans, joins, aggregations and windows; only small
fitted state (vocabularies, moments, loadings, trees) reaches the driver.
"""

__version__ = "0.1.0"
