"""Session helpers: the shared work folder and tables stored there.

Jobs that must write (clean tables, ledgers, models, extraction output) and
operators that cut lineage write under the folder named by the session setting
``spark.checkpoint.dir``.  On a cluster that setting names a shared file system
folder, so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.sql.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    When the session names none, the context's checkpoint folder is used.  A local session without
    either writes to ``_checkpoints`` inside its SQL warehouse; on a cluster the setting is required,
    because executors could not read each other's local folders.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = spark.conf.get(WAREHOUSE_KEY).rstrip("/") + "/_checkpoints"
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark)}/paddock/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet to the shared folder and read back: later steps
    read columns of it instead of computing it again, also after an executor is lost."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
