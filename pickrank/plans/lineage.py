"""Materialization of intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pickrank.sources.files import ScratchFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_scratch_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch folder inside the shared folder. It is removed when the application ends."""
    return ScratchFolder(spark, shared_folder(spark))


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized within the block on exit, as a streaming job must after each micro-batch."""
    folder = create_scratch_folder(spark)
    token = _active_scratch_folder.set(folder)
    try:
        yield
    finally:
        _active_scratch_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to Parquet and read it back, using the `spark` session if one is given.

    Unlike a checkpoint, Parquet files give the planner accurate size statistics, so a small result is
    broadcast before the other side of a join is shuffled. Downstream reads also benefit from column pruning.
    """
    spark = spark or df.sparkSession
    return _checkpoint_to_parquet(df, _get_results_folder(spark), spark)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate results it materialized."""
    folder = _get_results_folder(spark)
    with short_lived_results(spark):
        return _checkpoint_to_parquet(compute(), folder, spark)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _get_results_folder(spark).path
        self._newest: ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which can no longer be read."""
        previous_folder, self._newest = self._newest, ScratchFolder(
            self._spark, self._parent
        )
        state = _checkpoint_to_parquet(df, self._newest, self._spark)
        if previous_folder:
            previous_folder.remove()
        return state


def _get_results_folder(spark: SparkSession) -> ScratchFolder:
    return _active_scratch_folder.get() or create_scratch_folder(spark)


def _checkpoint_to_parquet(
    df: DataFrame, folder: ScratchFolder, spark: SparkSession
) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()
