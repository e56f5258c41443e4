"""Make this package importable on Spark's Python workers."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from offerlens.sources import files
from offerlens.sources.workspace import generate_scratch_path

_contexts_with_package = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, unless it runs from an archive already shipped by ``--py-files``."""
    package_root = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_root.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_root.rglob("*.py"):
            archive.write(module, module.relative_to(package_root.parent))
    zip_path = files.qualify_path(
        spark, generate_scratch_path(spark, "package") + ".zip"
    )
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)
