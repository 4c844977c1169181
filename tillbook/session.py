"""Helpers for creating and inspecting a SparkSession and running concurrent jobs on it."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")
# A callable and the names of the jobs it depends on.
Job = tuple[Callable[[], None], Iterable[str]]

# These settings don't affect results, so the library also runs in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and partition counts come from spark-submit."""
    builder = SparkSession.builder.appName("tillbook")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``, in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Estimate a DataFrame's input size from plan statistics, without a scan; None if unknown."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return size if size < default_size else None


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [_submit(pool, spark, job, item) for item in items]
        return [future.result() for future in futures]


def run_with_dependencies(spark: SparkSession, jobs: Mapping[str, Job]) -> None:
    """Run each job after its dependencies finish, ignoring any not listed earlier in ``jobs``."""

    def run(action: Callable[[], None], upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        action()

    futures = {}
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        for name, (action, dependencies) in jobs.items():
            upstream_futures = [futures[dep] for dep in dependencies if dep in futures]
            futures[name] = _submit(pool, spark, run, action, upstream_futures)
    for future in futures.values():
        future.result()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable, *args
) -> Future:
    """Submit ``job`` to a thread that inherits the caller's job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job), *args)
