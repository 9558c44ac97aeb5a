"""A landing folder of JSON documents, one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_documents(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Load a folder that holds one JSON document per file as ``(file_path, body)``.

    Each file is read whole, so pretty-printed documents keep their line breaks. Files that
    do not match ``glob`` (temporary or checksum files) are skipped.
    """
    docs = spark.read.text(path, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
    return docs.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))


def json_files(files: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Keep the rows of a file listing whose path ends in ``.json``."""
    return files.where(F.col(path_col).endswith(".json"))
