"""Intermediate results, kept as Parquet in the cluster's shared `spark.checkpoint.dir`.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and lets
later steps read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.filesystem import FileSystem, escape_glob

_scope_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when its `scratch_scope` or the application exits."""
    root = _shared_root(spark)
    fs = FileSystem(spark, root)
    folder = fs.qualified(f"{root}/tillhouse-{uuid.uuid4().hex}")
    fs.make_temporary(folder)
    tracked_folders = _scope_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            FileSystem(spark, folder).remove(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch folder and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(escape_glob(location))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
