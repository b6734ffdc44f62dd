"""Files as rows: binary listings and whole-text reads."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_binary_files(
    spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True, include_empty: bool = True
) -> DataFrame:
    """Every file under ``path`` as ``(path, modification_time, length, content)``, bytes unchanged.

    The binary-file scan skips zero-byte files; with ``include_empty`` they are added
    back from the file listing with empty content.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    files = df.select(
        "path", df["modificationTime"].cast("timestamp_ntz").alias("modification_time"), "length", "content"
    )
    if not include_empty:
        return files
    # The listing is the file index Spark already keeps on the driver. Local paths
    # are listed as file:///x but scanned as file:/x; compare them in the scan's form.
    listed = spark.createDataFrame([(_scan_form(p),) for p in df.inputFiles()], "path string")
    empty_paths = [r.path for r in listed.join(files.select("path"), "path", "left_anti").collect()]
    if not empty_paths:
        return files
    rows = [(p, _modification_time(spark, p), 0, bytearray()) for p in empty_paths]
    return files.unionByName(spark.createDataFrame(rows, BINARY_FILE_SCHEMA))


def _scan_form(path: str) -> str:
    return "file:/" + path[len("file:///"):] if path.startswith("file:///") else path


def _modification_time(spark: SparkSession, path: str):
    import datetime as dt

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=status.getModificationTime())


def read_whole_text(
    spark: SparkSession, path: str, schema: str | None = None, missing_ok: bool = True
) -> DataFrame:
    """Each file under ``path`` as one row of text.

    A path that does not exist gives an empty frame and a warning when
    ``missing_ok`` is set, instead of failing the job.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        # text() sets its own wholetext option, so it must be passed here.
        return reader.text(path, wholetext=True)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")() or err):
            log.warning("no files at %s; returning no rows", path)
            return spark.createDataFrame([], schema or "value string")
        raise
