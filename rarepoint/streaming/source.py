"""Streaming reads of Parquet tables and per-batch snapshot tables.

A source is a folder of Parquet files (new files are new input) or a single Parquet file. Each
micro-batch's results are written as a numbered version of a snapshot table; a version counts
only once its commit marker exists, so a batch that is re-run after a failure rewrites the same
version and a reader never sees half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def table_schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


def stream_table(
    spark: SparkSession, path: str, schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a Parquet folder, or over one Parquet file."""
    schema = schema or table_schema(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class Snapshots:
    """Numbered versions of small result tables under one folder.

    ``write`` puts a table into version ``batch_id``; ``commit`` marks the version complete after
    all its tables are written, so several tables change together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version(self, batch_id: int) -> str:
        return f"{self.root}/v={int(batch_id):012d}"

    def committed(self) -> list[int]:
        out = []
        for name in list_names(self.spark, self.root):
            if name.startswith("v=") and exists(self.spark, f"{self.root}/{name}/_committed"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_before(self, batch_id: int | None = None) -> int | None:
        done = [v for v in self.committed() if batch_id is None or v < batch_id]
        return done[-1] if done else None

    def read(self, name: str, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        return self.spark.read.parquet(f"{self._version(version)}/{name}")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self._version(batch_id)}/{name}")

    def commit(self, batch_id: int) -> None:
        marker = self.spark.createDataFrame([(int(batch_id),)], "batch_id long")
        marker.write.mode("overwrite").parquet(f"{self._version(batch_id)}/_committed")

    def latest(self, name: str) -> DataFrame | None:
        return self.read(name, self.latest_before(None))
