"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; timestamps are read and written in UTC; the web UI is off.  The number
    of shuffle partitions is left to the cluster's configuration unless given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.maxPlanStringLength", "200000")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep written tables, artefacts and lineage checkpoints under it, so
    it must be storage every executor can reach.  Raises when it is unset.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        try:
            folder = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Steps that run Python on executors (``applyInPandas``) pickle functions
    by reference, so workers must import the package.  A zip of it is built in
    a temporary folder of the driver's machine and handed to ``addPyFile``,
    which serves it to every executor, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-pyfiles-"), "tessera.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("tessera", os.path.relpath(full, root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
