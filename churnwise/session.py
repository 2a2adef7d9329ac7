"""Session-level helpers: the shared scratch folder and table loading."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins.  Only a
    local-mode session without one gets a private temporary folder, so tests
    and single-machine runs work without configuration.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for checkpoints"
        )
    local_dir = tempfile.mkdtemp(prefix="churnwise-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the scratch root for one intermediate result."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where a long plan would otherwise be recomputed by several later jobs
    (the customer table, scored customers); a lost executor then re-reads the
    checkpoint instead of rerunning the whole plan.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``churnwise`` importable in Python workers (as ``--py-files`` would), once per context.

    Needed by the few steps that run Python on executors (``mapInPandas``).
    Clusters that install the package on every node can skip it by setting
    ``spark.churnwise.shipPackage=false``.
    """
    with _SHIPPING:  # models are fitted side by side, and a file can be added only once
        sc = spark.sparkContext
        key = sc.applicationId
        if key in _SHIPPED or spark.conf.get("spark.churnwise.shipPackage", "true") == "false":
            return
        import shutil

        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="churnwise-pkg-")
        archive = shutil.make_archive(
            os.path.join(out_dir, "churnwise"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="churnwise"
        )
        sc.addPyFile(archive)
        _SHIPPED.add(key)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, such as one from ``scratch_path``."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` unless a copy is already there; return what is at ``path``.

    The frame is written to a fresh sibling folder and published with one
    rename, so concurrent runs never overwrite each other's output and readers
    never see a half-written copy.  Nothing existing is deleted.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
        df.write.parquet(staging)
        fs, target = _fs(spark, path)
        _, source = _fs(spark, staging)
        if not fs.rename(source, target):
            fs.delete(source, True)
    return spark.read.parquet(path)
