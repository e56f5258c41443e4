"""Lightweight file helpers built on the Hadoop FileSystem API, so paths can point to any shared storage."""

import codecs
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

_LEADING_BYTES = codecs.BOM_UTF8 + b" \t\r\n"


def join(folder: str, *parts: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(
    spark: SparkSession, folder: str, partition_col: str
) -> list[str]:
    """Return the partition values of the ``<partition_col>=<value>`` subfolders."""
    prefix = f"{partition_col}="
    return [
        name.removeprefix(prefix)
        for name in children(spark, folder)
        if name.startswith(prefix)
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_first_content_byte(spark: SparkSession, uri: str) -> bytes:
    """Return a file's first byte after any BOM and whitespace, or empty bytes if there is none. Decompress if needed."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec:
            stream = codec.createInputStream(stream)
        while (chunk := bytes(stream.readNBytes(256))) and not chunk.lstrip(
            _LEADING_BYTES
        ):
            pass
        return chunk.lstrip(_LEADING_BYTES)[:1]
    finally:
        stream.close()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a path or Hadoop URI, for Python processes without a SparkSession."""
    if ":/" not in path:
        return LocalFileSystem(), path
    return FileSystem.from_uri(to_arrow_uri(path))


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow-compatible URI."""
    return quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
