"""SparkSession helpers. The library accepts any session; the CLI builds its own."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "offerlens", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which also determines how skewed groups are split."""
    conf_value = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(conf_value)
        if conf_value.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach a row count metric, available as ``observation.get["rows"]`` once an action has run."""
    return df.observe(observation, count("*").alias("rows"))


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run independent Spark jobs for a few items in a thread pool. Errors are raised only after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
