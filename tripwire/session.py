"""Session settings and the shared work folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "tripwire"


def build_session(master: str = "local[8]", partitions: int = 8, app: str = "tripwire",
                  driver_memory: str = "12g") -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Stored timestamps carry no zone and mean UTC; every job reads them that way."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach). Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tripwire jobs")
    root = tempfile.mkdtemp(prefix="tripwire-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new work folder, so that later steps read it instead of computing it again."""
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class WorkTable:
    """A table written to a new work folder, which it can remove once no step reads it any more."""

    def __init__(self, spark: SparkSession, df: DataFrame, name: str) -> None:
        self._path = work_path(spark, name)
        df.write.parquet(self._path)
        self.rows = spark.read.parquet(self._path)

    def remove(self) -> None:
        spark = self.rows.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for grouped pandas jobs).

    Executors that already have it installed are unaffected; otherwise a zip of
    the package is distributed once per application with ``addPyFile``.
    """
    import os
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tripwire-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "tripwire"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tripwire")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
