"""Small text files on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """The path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a file, or None if there is none."""
    path, files = _open(spark, path)
    if not files.exists(path):
        return None
    stream = files.open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a file in one step: readers see the old content or the new."""
    new, files = _open(spark, f"{path}.new")
    stream = files.create(new, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(new.toUri(), spark._jsc.hadoopConfiguration()).rename(
        new, hadoop.Path(path), options)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, none if it does not exist."""
    folder, files = _open(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(folder)) if files.exists(folder) else []
