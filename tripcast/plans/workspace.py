"""Where jobs keep fitted models, lineage cuts and outputs.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own, which is then also made its checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripcast.sources.tables import table_path


def _root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tripcast-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


# Version of the fitted artefacts' definitions. Raised whenever a fit changes
# (for example how the zone sample is partitioned), so that artefacts saved
# by an older definition are never loaded by newer jobs.
ARTEFACT_VERSION = 7


def workspace(spark: SparkSession) -> str:
    """The session's working folder for this library."""
    return _root(spark).rstrip("/") + f"/tripcast/v{ARTEFACT_VERSION}"


def _fingerprint(tables_dir: str) -> str:
    local = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(local.encode()).hexdigest()[:16]


def run_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder for the artefacts one job derives from one tables directory.

    Fitted models saved here are found again by later jobs over the same
    tables, which is how scoring jobs load what a training job saved.
    """
    return f"{workspace(spark)}/{_fingerprint(tables_dir)}/{name}"


TRIP_TABLES = ("train_trips", "test_trips", "trip_routes")


def tables_version(spark: SparkSession, tables_dir: str) -> str:
    """A short name for the present contents of the trip tables.

    It follows from each table's size, number of files and time of change, so
    a table that was loaded anew gives another version.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in TRIP_TABLES:
        path = hadoop.Path(table_path(tables_dir, name))
        files = path.getFileSystem(conf)
        if files.exists(path):
            size = files.getContentSummary(path)
            state.append((name, size.getLength(), size.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return hashlib.sha1(repr(state).encode()).hexdigest()[:16]


def saved_folder(spark: SparkSession, tables_dir: str, name: str, refit: bool = False) -> tuple[str, bool]:
    """Where an artefact of a tables directory is, and whether it is complete.

    Each version of the tables has a folder of its own, which is written once
    and never overwritten when complete. Jobs that use an artefact get the
    latest one, whatever tables it was fitted on; with ``refit`` only one of
    the present tables counts.
    """
    base = run_folder(spark, tables_dir, name)
    version = tables_version(spark, tables_dir)
    try:
        latest = spark.read.text(f"{base}/latest").first()
    except AnalysisException:
        latest = None
    if latest and (latest[0] == version or not refit):
        return f"{base}/{latest[0]}", True
    return f"{base}/{version}", False


def mark_saved(spark: SparkSession, folder: str) -> None:
    """Make a completely written folder of ``saved_folder`` the latest one."""
    base, version = folder.rsplit("/", 1)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").text(f"{base}/latest")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
