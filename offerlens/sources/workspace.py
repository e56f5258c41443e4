"""Working storage that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, Observation, SparkSession

from offerlens.session import observe_row_count, is_local_mode
from offerlens.sources import files

log = logging.getLogger(__name__)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scope_tables: ContextVar[list[str] | None] = ContextVar("scope_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The session's shared folder. Only a single-machine session may fall back on a temporary one."""
    configured = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
        )
    return _get_temp_folder()


@cache
def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="offerlens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return files.join(
        get_shared_folder(spark), "offerlens", f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """A context that owns the tables materialized inside it, and removes them when it ends or fails."""
    tables: list[str] = []
    outer = _scope_tables.set(tables)
    try:
        yield
    finally:
        _scope_tables.reset(outer)
        for folder in tables:
            system, location = files.resolve_hadoop_path(spark, folder)
            system.delete(location, True)


def _allocate_table_path(spark: SparkSession, purpose: str) -> str:
    folder = generate_scratch_path(spark, purpose)
    if (tables := _scope_tables.get()) is not None:
        tables.append(folder)
    return folder


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once, into a Parquet table in the shared folder, and return that table.

    This cuts the lineage like a checkpoint, and later steps also get column pruning and true sizes. The table
    lasts until the enclosing ``scope`` ends.
    """
    return _store(rows, _allocate_table_path(rows.sparkSession, purpose))


def materialize_with_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, with the number of rows, counted during the write."""
    written = Observation()
    table = materialize(observe_row_count(rows, written), purpose)
    return table, written.get["rows"]


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Run an operator on DataFrames in a ``scope`` of its own, so that only its materialized result remains."""

    @wraps(operator)
    def scoped(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = next(
            given for given in (*args, *kwargs.values()) if isinstance(given, DataFrame)
        ).sparkSession
        folder = _allocate_table_path(spark, operator.__name__.strip("_"))
        with scope(spark):
            return _store(operator(*args, **kwargs), folder)

    return scoped


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark drop the shuffle files of finished steps now, rather than at its half-hourly collection."""
    spark._jvm.System.gc()


def write_side_output(rows: DataFrame, name: str) -> str:
    """Write a query's secondary result as Parquet, and log and return where."""
    folder = generate_scratch_path(rows.sparkSession, name)
    rows.write.parquet(folder)
    log.info("Wrote %s to %s", name, folder)
    return folder
