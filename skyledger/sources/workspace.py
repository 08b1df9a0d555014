"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_copy(rows: DataFrame, divided_by: str | None = None) -> Iterator[DataFrame]:
    """Yield a Parquet copy in shared storage that supports filter pushdown, and delete it on exit."""
    spark = rows.sparkSession
    scratch_root = Folder(spark, get_checkpoint_dir(spark))
    name = scratch_root.new_subfolder("copy-")
    try:
        rows.write.parquet(f"{scratch_root.uri}/{name}", partitionBy=divided_by)
        yield spark.read.schema(rows.schema).parquet(f"{scratch_root.uri}/{name}")
    finally:
        scratch_root.remove_own(name)
