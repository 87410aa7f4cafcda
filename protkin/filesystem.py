"""File system helpers for any Hadoop-compatible storage accessible to the Spark session."""

from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_FEW_FILES = 32


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching each file name from the JVM."""
    return len(rows._jdf.inputFiles())


def is_small_input(rows: DataFrame, limit: int) -> bool:
    """Return whether ``rows`` is known to read a few files totalling at most ``limit`` bytes."""
    if not 0 < count_input_files(rows) <= _FEW_FILES:
        return False
    resolved_paths = (
        resolve(rows.sparkSession, unquote(uri)) for uri in rows.inputFiles()
    )
    return (
        sum(
            fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
        )
        <= limit
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create_file_atomically`."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file without overwriting an existing one."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
