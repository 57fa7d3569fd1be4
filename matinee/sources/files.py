"""Read and write small metadata files on any Hadoop-compatible file system (local, HDFS, object stores)."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._jvm = jvm
        root = self._path_class(str(path))
        self._system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or folder called ``name``."""
        return self._system.exists(self._path_class(self / name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._system.isFile(self._path_class(self.path))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path_class(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if it already exists."""
        temp_path = self._path_class(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        # Unlike FileSystem.rename, FileContext.rename fails if the target exists.
        file_context = getattr(
            self._jvm, "org.apache.hadoop.fs.FileContext"
        ).getFileContext(self._system.getUri(), self._system.getConf())
        rename_option = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        no_options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_option._java_lang_class, 0
        )
        try:
            file_context.rename(temp_path, self._path_class(self / name), no_options)
        except Py4JJavaError:
            if self.holds(name):
                return False
            raise
        return True
