"""Tables updated by key, stored as numbered immutable versions.

Plain Parquet cannot be rewritten in place while it is being read, so a
table that is merged into (by a batch job or a stream) is kept as a folder
of versions ``v=00000001``, ``v=00000002``, ...; a version counts once its
write job has committed (its ``_SUCCESS`` marker exists). Readers take the
highest committed version, so a failed write is never seen, and writing the
same version number again (a replayed micro-batch) just rewrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose writes committed, ascending."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The latest committed version, or an empty frame of ``schema``."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` (rewriting it if it exists)."""
    df.write.mode("overwrite").parquet(version_path(root, version))
