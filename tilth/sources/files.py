"""Helpers for small marker files, using the Hadoop file system that Spark resolves for each path."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.isFile(jvm_path)


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, jvm_path = hadoop_path(spark, folder)
    return file_system.getContentSummary(jvm_path).getLength()


def iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in ``folder``, skipping the hidden ones that Spark ignores."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if file_system.exists(jvm_path):
        entries = file_system.listStatusIterator(jvm_path)
        while entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                yield name


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return ""
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
