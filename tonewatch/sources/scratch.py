"""Materialize intermediate results in shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tonewatch.sources.folders import resolve_hadoop_path

_to_release: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "to_release", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without the setting uses the JVM's own."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{spark._jvm.System.getProperty('java.io.tmpdir')}"


class ScratchFolder:
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/tonewatch-{uuid.uuid4().hex}"
        )
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def hold(self, frame: DataFrame) -> DataFrame:
        """Write the DataFrame to this directory as Parquet and read it back."""
        path = f"{self.path}/rows"
        # Spark chooses broadcast joins by file size, and dictionary encoding can make repetitive data look far smaller.
        frame.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="snappy"
        )
        return self.spark.read.schema(frame.schema).parquet(path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the data materialized inside a block or decorated function when it exits.

    Any result needed afterwards must be saved elsewhere first.
    """
    scratch_dirs = []
    token = _to_release.set(scratch_dirs)
    try:
        yield
    finally:
        _to_release.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so it is computed once, truncating its lineage and giving the planner its size."""
    return IterationCheckpointer().take(frame)


@contextmanager
def staged(frame: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of the block.

    If ``spark`` is given, the data is read back through it, which detaches a micro-batch from its streaming session.
    """
    scratch_dir = ScratchFolder(spark or frame.sparkSession)
    try:
        yield scratch_dir.hold(frame)
    finally:
        scratch_dir.remove()


class IterationCheckpointer:
    """Checkpoints each state of an iterative computation, keeping only the latest on disk.

    The final checkpoint is deleted by the ``releasing_scratch`` block in which this object was created, if any.
    """

    def __init__(self) -> None:
        self._latest: ScratchFolder | None = None
        self._to_release = _to_release.get()

    def take(self, state_df: DataFrame) -> DataFrame:
        previous_dir, self._latest = self._latest, ScratchFolder(state_df.sparkSession)
        if self._to_release is not None:
            self._to_release.append(self._latest)
        state_df = self._latest.hold(state_df)
        if previous_dir:
            previous_dir.remove()
        return state_df
