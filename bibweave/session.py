"""Session settings the jobs rely on, and the shared folder for cut lineage."""

from __future__ import annotations

import importlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session for these jobs should carry.  Adaptive execution
# re-plans joins at run time (broadcast when a side proves small, splitting
# skewed partitions); UTC keeps month boundaries stable; constraint
# propagation is switched off because it fails on unions of checkpointed
# tables in Spark 4.1.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.constraintPropagation.enabled": "false",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster an unset folder is an error, since only the cluster knows
    which folder every executor can reach.  A local-mode session has no
    other machines, so it gets a fresh local folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bibweave-ckpt-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage.

    The table survives the loss of the executors that computed it.  As Parquet it takes
    far less disk than Spark's own checkpoints, and later steps read only the columns they use.
    Zstandard packs the long IRIs of a graph tighter than Parquet's default in Spark.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "bibweave") -> None:
    """Make ``package`` importable in Python workers, once per Spark application.

    Steps that run Python in tasks (``mapInPandas``) refer to the package's
    functions by module name.  Where the package is installed on every
    executor this is a no-op in effect; otherwise the package is zipped on
    the driver and handed to ``SparkContext.addPyFile``, which distributes
    it like ``--py-files``.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _SHIPPED:
        return
    module = importlib.import_module(package)
    folder = os.path.dirname(os.path.abspath(module.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="pkg-"), f"{package}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for dirpath, _, files in os.walk(folder):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(folder)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
