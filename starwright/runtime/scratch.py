"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starwright.runtime import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names; only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwright-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create an empty folder on shared storage, deleted at application exit at the latest."""
    return files.TemporaryFolder(spark, get_checkpoint_dir(spark))


def materialize(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet under `scratch_dir`, which defaults to a new temp folder.

    Downstream reads benefit from column pruning, and joins are planned from the actual data size.
    """
    spark = rows.sparkSession
    path = files.join(scratch_dir or create_temp_folder(spark).path, uuid.uuid4().hex)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` eagerly. Cheaper than `materialize` when all consumers read all columns."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
