"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

import json

from pyspark.sql import SparkSession

from forgelake.errors import FolderInUse


def stream_options(max_batch_bytes: int) -> dict[str, str]:
    """Return the options for streaming new files in size-limited micro-batches.

    ``maxFileAge`` is raised because by default Spark skips files last modified over a week before the newest one, and
    downloaders often preserve the publication timestamp.
    """
    return {"maxBytesPerTrigger": str(max_batch_bytes), "maxFileAge": "36500d"}


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([directory.rstrip("/"), *parts])


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, including its scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_empty_folder(spark: SparkSession, directory: str) -> None:
    """Raise ``FolderInUse`` unless ``directory`` is missing or empty, so a mistyped path cannot cause data loss."""
    file_system, hadoop_path = locate(spark, directory)
    if (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FolderInUse(f"{directory} is not empty")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(
            bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(contents))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, contents: dict) -> None:
    """Write a small JSON file to a temporary path and rename it, so readers never see a partial write."""
    file_system, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    write_bytes(spark, temp_path.toString(), json.dumps(contents).encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, hadoop_path, rename_options)
