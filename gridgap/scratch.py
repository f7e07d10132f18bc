"""Materialize intermediate results in the shared checkpoint directory, so that they survive executor loss."""

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridgap.session import is_local_mode


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(shared_dir or _get_temp_dir())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gridgap-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize like :func:`checkpoint`, but as Parquet, so that joins are planned with accurate size statistics."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="gridgap-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
