"""File-system calls on the Hadoop FileSystem of a path (local, HDFS, object
stores), used for directory-level commits: listing partitions, renaming a
written folder into place and removing folders this library wrote."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from logframe.session import work_path


class Files:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` (empty when it is absent)."""
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))
                      if s.isDirectory())

    def size(self, path: str) -> int:
        """Total bytes of the files below ``path``."""
        if not self.exists(path):
            return 0
        return int(self._fs(path).getContentSummary(self._path(path)).getLength())

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        parent = self._path(dst).getParent()
        self._fs(dst).mkdirs(parent)
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str) -> None:
        """Remove a folder this library created in the same run."""
        self._fs(path).delete(self._path(path), True)

    def is_file(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isFile())

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_files(self, path: str) -> list[str]:
        """Names of the files in ``path`` (empty when it is absent)."""
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isFile())

    def publish(self, path: str, text: str) -> bool:
        """Create a small file whole, in one step; False when it exists already."""
        draft = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs(path).create(self._path(draft), False)
        stream.write(text.encode())
        stream.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs(path).getUri(), self._conf)
        no_options = self._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(self._path(draft), self._path(path), no_options)
            return True
        except Py4JJavaError:
            self.delete(draft)
            if self.exists(path):
                return False
            raise


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as written to a new folder on shared storage, for a run that
    derives several outputs from it. Nothing is computed twice, each output
    reads only its own columns, and a lost executor takes no rows with it. The
    folder is removed when the run is done."""
    spark = df.sparkSession
    path = work_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        Files(spark).delete(path)
