"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.session import is_local
from tillbook.storage.files import StoragePath, TemporaryFolder

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_checkpoint_dir_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise TillbookError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share."
                )
            checkpoint_dir = (
                configured_dir
                or TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path
            )
            sc.setCheckpointDir(checkpoint_dir)
        return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage, kept until the application or ``scratch_scope`` exits."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(temp_dir.discard)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete the block's scratch directories on exit, so streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)


class IterationScope(ExitStack):
    """A scope for iterative jobs that retains only the latest step's scratch directories."""

    def step(self, compute: Callable[..., Result], *args) -> Result:
        """Run a step, which must materialize its result, then clean up the previous step's data."""
        with scratch_scope() as scope:
            result = compute(*args)
            self.close()
            self.enter_context(scope.pop_all())
        return result


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint. Best for aggregates reread in full.

    Inside a ``scratch_scope`` the DataFrame is staged instead, so the scope can clean it up.
    """
    if _scope.get():
        return stage(df)
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, giving downstream plans size statistics and pruning.

    ``reader`` is the session used to read it back and defaults to the DataFrame's own.
    """
    return _write_and_read_back(df, reader or df.sparkSession, {})[0]


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``compute`` and delete its intermediate scratch data."""
    path = f"{scratch_folder(spark)}/rows"
    with scratch_scope():
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage a DataFrame and return it with its uncompressed size in bytes.

    Compression and dictionary encoding are disabled because they can understate the size of
    repetitive data by a factor of 1,000.
    """
    staged_df, path = _write_and_read_back(
        df, df.sparkSession, _UNCOMPRESSED_WRITE_OPTIONS
    )
    return staged_df, StoragePath(df.sparkSession, path).size_in_bytes()


def _write_and_read_back(
    df: DataFrame, spark: SparkSession, options: Mapping[str, str]
) -> tuple[DataFrame, str]:
    path = f"{scratch_folder(spark)}/rows"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path
