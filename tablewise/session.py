"""Session settings the jobs are tuned for.

Adaptive query execution re-plans joins from runtime sizes (so a side is
broadcast only once its measured size is under the threshold), coalesces small
shuffle partitions and splits skewed ones.  Sessions are UTC so that dates of
zone-less timestamps are the dates stored.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    The few per-key rules that run in Python (ordered folds, keyed streaming
    state) are pickled by reference, so executors must import ``tablewise``.
    When the package is not installed on the cluster, a zip of it is added
    with ``addPyFile`` once per application, as ``--py-files`` would.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="tablewise-code-")
    archive = os.path.join(archive_dir, "tablewise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def build_session(master: str | None = None, app: str = "tablewise", **conf: str) -> SparkSession:
    """A session with the defaults above; keyword settings override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ship_code(spark)
    return spark
