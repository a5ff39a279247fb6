"""Paths on any file system that Spark can access: local, HDFS or cloud storage."""

from __future__ import annotations

from copy import copy
from functools import cache

from py4j.java_gateway import JavaMember, JavaObject, JVMView
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A path accessed through the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._as_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> HadoopDirectory:
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._as_path(self.uri))

    def require(self) -> HadoopDirectory:
        """Return ``self``, or raise ``FileNotFoundError`` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"No input at {self.uri}")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        stat_to_paths = _get_static_method(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths"
        )
        paths = to_scala_seq(
            self.spark, stat_to_paths(self._files.listStatus(self._as_path(self.uri)))
        )
        # Fetch all paths from the JVM as one string to avoid three Py4J calls per entry.
        names = (path.rpartition("/")[2] for path in paths.mkString("\0").split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def create(self) -> HadoopDirectory:
        self._files.mkdirs(self._as_path(self.uri))
        return self

    def rename_to(self, target: HadoopDirectory) -> None:
        """Rename this directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(
            self._as_path(self.uri), self._as_path(target.uri)
        ):
            raise FileExistsError(
                f"Could not publish {target.uri}; is another job writing there?"
            )


def to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a Java array as a Scala sequence without transferring its elements to Python."""
    return _get_static_method(
        spark._jvm, "scala.collection.immutable.ArraySeq", "unsafeWrapArray"
    )(array)


@cache
def _get_static_method(jvm: JVMView, owner: str, method: str) -> JavaMember:
    return getattr(getattr(jvm, owner), method)
