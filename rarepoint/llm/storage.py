"""Files of a job in the session's shared folder: intermediate tables and plain binary files."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str, **options) -> DataFrame:
    """Write the rows as Parquet and read them back, so later steps never repeat earlier work."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it; tasks open files through it.

    Spark's names for S3 (``s3a://``, ``s3n://``) are understood; keys and region come from the environment.
    """
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    if "://" in uri or uri.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def remove_own(spark: SparkSession, folder: str, name: str) -> None:
    """Remove table ``name`` that this run wrote into ``folder``, a folder it made for itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def id_text() -> Column:
    """The ids as text: pandas would make a batch with null ids floats, and those round large ids."""
    return F.col("doc_id").cast("string").alias("doc_id")
