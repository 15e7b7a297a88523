"""Working space that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from seatwise.sources.files import Files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatwise-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/seatwise/{prefix}-{uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint, for plans that read it several times."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def spooled(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame as Parquet (far smaller than a checkpoint), deleted on exit."""
    spark = frame.sparkSession
    with Files(spark).temporary_folder(get_checkpoint_folder(spark)) as folder:
        frame.write.parquet(f"{folder}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{folder}/rows")
