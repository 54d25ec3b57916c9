"""Read CSV and Parquet tables with explicit schemas from any Hadoop file system."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import TypeVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow.errors import STORAGE_ERRORS, DataQualityError, summarize_error
from kerbflow.operators.frames import estimate_size_bytes
from kerbflow.session import parallelism, use_utc

log = logging.getLogger(__name__)

T = TypeVar("T")

_CSV_OPTIONS = {"header": "true", "escape": '"'}

# Spark's minimum split size, and the input size below which a shuffle is not worth its cost.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 128 << 10


def _locate(spark: SparkSession, path_str: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path string to its Hadoop ``FileSystem`` and ``Path``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path_str)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_files(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    """Return the Hadoop ``FileStatus`` of each file or directory matching a path or glob."""
    file_system, path = _locate(spark, pattern)
    return file_system.globStatus(path) or []


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _locate(spark, file_path)
    file_system.createNewFile(path)


def write_note(spark: SparkSession, file_path: str, line: str) -> None:
    """Write a single-line marker file, overwriting any existing file."""
    file_system, path = _locate(spark, file_path)
    stream = file_system.create(path, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def read_marker_file(spark: SparkSession, file_path: str) -> str | None:
    """Return the line written by :func:`write_note`, or ``None`` if missing or truncated."""
    file_system, path = _locate(spark, file_path)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        content = bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob."""
    return len(list_files(spark, pattern)) > 0


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of all files under the given paths."""
    digest = hashlib.blake2b(digest_size=8)

    def visit(pattern: str) -> None:
        for entry in list_files(spark, pattern):
            name = entry.getPath().toString()
            digest.update(
                f"{name} {entry.getLen()} {entry.getModificationTime()}".encode()
            )
            if entry.isDirectory():
                visit(f"{name}/*")

    for path in paths:
        visit(path)
    return digest.hexdigest()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared Parquet columns in schema order, treating naive timestamps as UTC."""
    use_utc(spark)
    struct = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*struct.names)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header, mapping columns to the schema by position.

    Values are read as strings and then cast, so padded numbers still parse and empty or
    malformed values become null without affecting the rest of the row.
    """
    use_utc(spark)
    fields = StructType.fromDDL(schema).fields
    string_schema = ", ".join(f"{field.name} STRING" for field in fields)
    casts = (
        f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
    )
    return (
        spark.read.options(**_CSV_OPTIONS)
        .schema(string_schema)
        .csv(path)
        .selectExpr(*casts)
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file, directory or glob as CSV if the file extension matches, otherwise as Parquet.

    Unreadable input is never treated as an empty table. Raises ``FileNotFoundError`` for missing
    files or an incomplete write, and :class:`DataQualityError` for missing columns.
    """
    is_csv = ".csv" in path.rstrip("/").rsplit("/", 1)[-1].lower() or (
        not path.endswith(".parquet") and exists(spark, f"{path}/*.csv*")
    )
    try:
        df = (read_csv if is_csv else read_parquet)(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no table at {path}") from None
        raise
    files = df.inputFiles()
    if (not files or exists(spark, f"{path}/_temporary")) and not is_write_complete(
        spark, path
    ):
        raise FileNotFoundError(f"no finished table at {path}")
    if not is_csv:
        require_columns(df, path)
    elif files and len(spark.read.csv(files[0], **_CSV_OPTIONS).columns) < len(
        df.columns
    ):
        raise DataQualityError(f"{path} has fewer than {len(df.columns)} columns")
    return df


def require_columns(df: DataFrame, path: str) -> None:
    """Validate that the first Parquet input file of ``df`` has all of the expected columns.

    Spark would read a missing column as nulls. Reading one footer directly avoids a Spark job.
    """
    spark = df.sparkSession
    for uri in df.inputFiles()[:1]:
        reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        try:
            footer = reader.readFooter(
                spark._jsc.hadoopConfiguration(), _to_hadoop_path(spark, uri)
            )
        except Py4JJavaError as error:
            raise DataQualityError(
                f"cannot read {path}: {summarize_error(error)}"
            ) from None
        fields = footer.getFileMetaData().getSchema().getFields()
        actual = {field.getName().lower() for field in fields}
        if missing := [
            c for c in df.columns if c.lower() not in actual and f"/{c}=" not in uri
        ]:
            raise DataQualityError(f"{path} lacks the columns {', '.join(missing)}")


def _to_hadoop_path(spark: SparkSession, uri: str) -> JavaObject:
    parsed = getattr(spark._jvm, "java.net.URI")(uri)
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(parsed)


def read_with_fallback(paths: Sequence[str], read: Callable[[str], T]) -> T:
    """Try ``read`` on each replica path in order and return the first successful result."""
    for path in paths:
        try:
            return read(path)
        except (*STORAGE_ERRORS, FileNotFoundError, DataQualityError) as error:
            log.warning("cannot read %s: %s", path, summarize_error(error))
    raise FileNotFoundError(f"no readable table at any of: {', '.join(paths)}")


def needs_spreading(df: DataFrame) -> bool:
    """Return whether a scan should be repartitioned to use all cores. Always true for streams."""
    threshold_bytes = parallelism(df.sparkSession) * _MIN_SPLIT_BYTES * 3 // 4
    return (
        df.isStreaming
        or _MIN_REPARTITION_BYTES <= estimate_size_bytes(df) < threshold_bytes
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores if :func:`needs_spreading` is true.

    Compressed text costs far more to parse than its size suggests. Large inputs are left unchanged.
    """
    return (
        df.repartition(parallelism(df.sparkSession), key) if needs_spreading(df) else df
    )
