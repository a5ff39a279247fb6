"""Handle input files that Spark's readers would silently skip, or fail on, because of their name or size."""

import logging
import re
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime.folders import HadoopDirectory, to_scala_seq
from tillroll.runtime.frames import create_arrow_dataframe
from tillroll.runtime.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Hadoop's default local file system looks for a checksum beside each file, and fails if the name has a colon.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Marker, checksum and temporary files that Hadoop tools write alongside data files.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc|.*\._COPYING_", re.DOTALL)


def read_all_files(
    spark: SparkSession, location: str, reader: Callable[[str], DataFrame]
) -> DataFrame:
    """Read all files at or below ``location`` using ``reader``, which must return a ``path`` column.

    Spark skips files whose names start with ``_`` or ``.``, so those are copied to scratch storage
    and read from there. Hidden directories hold incomplete writes; they are logged and skipped.
    """
    location = HadoopDirectory(spark, location).require().uri
    visible_df = reader(location)
    if not count_unlisted_files(visible_df, location):
        return visible_df

    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, root = _open(spark, location)
    hadoop_conf = fs.getConf()
    staging_dir = new_scratch_path(spark, "hidden")
    path_mappings = []
    for index, path in enumerate(_iter_hidden_files(fs, root)):
        # Preserve the file extension, which determines the compression codec.
        staged_path = hadoop.Path(
            f"{staging_dir}/{index}{re.search(r'(?:[.][A-Za-z0-9]+)?$', path.getName())[0]}"
        )
        hadoop.FileUtil.copy(
            fs,
            path,
            staged_path.getFileSystem(hadoop_conf),
            staged_path,
            False,
            hadoop_conf,
        )
        path_mappings.append((staged_path.getName(), path.toString()))
    if not path_mappings:
        return visible_df
    staged_df = reader(staging_dir).withColumn("copy", file_name()).drop("path")
    paths_df = create_arrow_dataframe(spark, path_mappings, "copy STRING, path STRING")
    return visible_df.unionByName(staged_df.join(paths_df, "copy").drop("copy"))


def count_unlisted_files(df: DataFrame, location: str) -> int:
    """Count the files at or below ``location`` that are missing from the input files of ``df``."""
    fs, root = _open(df.sparkSession, location)
    return fs.getContentSummary(root).getFileCount() - len(df._jdf.inputFiles())


def _open(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in RAW_LOCAL_FS_OPTIONS.items():
        hadoop_conf.set(name, value)
    root = spark._jvm.org.apache.hadoop.fs.Path(location)
    return root.getFileSystem(hadoop_conf), root


def _iter_hidden_files(fs: JavaObject, directory: JavaObject) -> Iterator[JavaObject]:
    for entry in fs.listStatus(directory):
        path = entry.getPath()
        is_hidden = path.getName().startswith(("_", "."))
        if not entry.isDirectory():
            # Spark already reads names such as _a=b, which it treats as partition names.
            if (
                is_hidden
                and not _MARKER_FILE_PATTERN.fullmatch(path.getName())
                and not re.match("_.*=", path.getName())
            ):
                yield path
        elif is_hidden:
            log.warning("Left out the hidden folder %s", path.toString())
        else:
            yield from _iter_hidden_files(fs, path)


def read_binary_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``path`` and ``content`` of every non-hidden, non-empty file at or below ``location``."""
    return spark.read.load(
        location, "binaryFile", recursiveFileLookup=True, **RAW_LOCAL_FS_OPTIONS
    ).select("path", "content")


def find_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files that ``read_binary_files`` lists but skips. The listing stays in the JVM."""
    spark = files_df.sparkSession
    input_files = files_df._jdf.inputFiles()
    if files_df.count() == len(input_files):
        return files_df.limit(0)
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jsparkSession.createDataset(
        to_scala_seq(spark, input_files), string_encoder
    )
    listed_df = DataFrame(uris.toDF(), spark).select(
        normalize_file_uri(F.col("value")).alias("path")
    )
    return listed_df.join(files_df, "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )


def normalize_file_uri(uri: Column) -> Column:
    """Decode a file URI and drop an empty authority, to match the ``path`` from ``read_binary_files``."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^/]*):///", "$1:/"
    )


def file_name() -> Column:
    """Extract the file name from the ``path`` column."""
    return F.substring_index("path", "/", -1)
