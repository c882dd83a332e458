"""Path utilities for the session's configured Hadoop file system."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

# Codec for large Parquet tables. Unlike Spark's default, it also compresses non-repeating strings such as IDs.
COMPACT_CODEC = "zstd"


class Location:
    """A file or directory on local disk, HDFS or an object store. Intended for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def children(self) -> list[Location]:
        """Return this directory's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )
        return [self / name for name in names]

    def size_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_onto(self, target: Location) -> None:
        """Rename this file to `target`, overwriting it. Atomic where the file system supports it."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self.file_system.getUri(), hadoop_conf
        )
        context.rename(self.hadoop_path, target.hadoop_path, options)

    def create(self, text: str = "", overwrite: bool = False) -> None:
        """Write a small text file. Fails if the file exists, unless `overwrite` is set."""
        stream = self.file_system.create(self.hadoop_path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
