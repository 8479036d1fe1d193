"""Where jobs write their outputs, and how.

Tables are immutable snapshots: a job never overwrites its own input.  Each run
writes under ``<workspace>/<dataset>/<run label>/`` and later runs find the
newest complete snapshot by listing that folder.  The workspace is the shared
folder the cluster names in ``spark.tablewise.workspace`` or, failing that, in
``spark.checkpoint.dir`` or the SQL warehouse (``spark.sql.warehouse.dir``);
executors and the driver must all see it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.tablewise.workspace"


def workspace(spark: SparkSession) -> str:
    """The shared output folder of this session (never a machine-local default)."""
    for key in (WORKSPACE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("" if key == WORKSPACE_CONF else "/tablewise")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/tablewise"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse.rstrip("/") + "/tablewise"
    raise RuntimeError(
        f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the workspace if none is configured."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(workspace(spark) + "/_checkpoints")


def run_label() -> str:
    """A sortable, unique folder name for one run's outputs."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{now}-{uuid.uuid4().hex[:8]}"


def dataset_path(spark: SparkSession, dataset: str) -> str:
    return f"{workspace(spark)}/{dataset}"


def new_snapshot_path(spark: SparkSession, dataset: str, label: str | None = None) -> str:
    return f"{dataset_path(spark, dataset)}/{label or run_label()}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a fresh ``path``; refuses to replace an existing folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, dataset: str) -> DataFrame:
    """Write ``df`` as a new snapshot of ``dataset`` and read it back.

    The rows are computed once, have no lineage behind them and survive the loss of executors.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_parquet(df, new_snapshot_path(spark, dataset)))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header to a fresh ``path``, keeping every value exactly.

    Spark's CSV writer trims leading and trailing white space by default;
    exports keep it, since names such as `` Desserts`` are data.  Quotes are
    doubled, as spreadsheets and other CSV readers expect.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, schema, path: str) -> DataFrame:
    """Read a CSV export written by :func:`write_csv` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def latest_snapshot(spark: SparkSession, dataset: str) -> str | None:
    """Path of the newest complete snapshot of ``dataset``, or ``None``."""
    fs, base, jvm = _hadoop_fs(spark, dataset_path(spark, dataset))
    if not fs.exists(base):
        return None
    runs = sorted(
        status.getPath().toString()
        for status in fs.listStatus(base)
        if status.isDirectory() and status.getPath().getName().startswith("run-")
    )
    for path in reversed(runs):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
            return path
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_text_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file (used to commit streaming batches)."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()
