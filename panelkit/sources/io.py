"""Readers and writers for landed and published datasets.

Datasets live under a root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). Every reader takes a declared schema, so no inference
pass runs and a drifted file fails instead of changing results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.sources.schemas import SCHEMAS


#: Quoted fields as most programs write them: a quote inside is doubled, and commas and line breaks may stand there.
#: Spark reads a file whose fields may hold line breaks in one task, so large exports should come in several files.
CSV_QUOTING = {"escape": '"', "multiLine": "true"}
#: Rows of an exported file; 46 filled columns take about 150 MB.
CSV_FILE_ROWS = 200_000


def dataset_path(root: str, name: str) -> str:
    """Location of dataset ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one of the landed inputs with its declared schema."""
    declared = schema if schema is not None else SCHEMAS.get(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(dataset_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",") -> DataFrame:
    """Read delimited text with a header row.

    With a schema nothing is inferred. Without one, types are inferred in an
    extra pass, a column with any dirty value stays a string, and date-only
    text is not turned into a date (``preferDate`` off), so timestamps stay
    timestamps. Values keep their surrounding spaces; an empty unquoted field
    is NULL and a quoted empty field ("") an empty string.
    """
    reader = (
        spark.read.options(**CSV_QUOTING)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("preferDate", False)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write delimited text with a header row, keeping padded values and microseconds intact.

    A file holds at most ``CSV_FILE_ROWS`` rows, since one task reads it as a whole.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("header", True)
        .option("escape", CSV_QUOTING["escape"])
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def arrange(df: DataFrame, sort_by: Sequence[str] = (), files: int | None = None) -> DataFrame:
    """Lay rows out for a write: at most ``files`` files, rows ascending by ``sort_by``.

    With a sort key the rows are range-partitioned, so the part files are in
    key order and each is sorted; this parallelises the sort instead of
    funnelling all rows through one task before the last stage. Without a file
    count, adaptive execution picks the number of ranges.
    """
    keys = list(sort_by)
    if keys:
        if files is None:
            return df.orderBy(*keys)
        return df.repartitionByRange(files, *keys).sortWithinPartitions(*keys)
    if files is not None:
        return df.repartition(files)
    return df


def write_dataset(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    files: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as a Snappy Parquet dataset, replacing any earlier one.

    Spark's commit protocol moves the files into place when the job commits
    and then writes ``_SUCCESS``, so readers never see a half-written
    dataset's parts, and a rerun after a failure simply rewrites it.
    """
    writer = arrange(df, sort_by, files).write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _marker(spark: SparkSession, path: str, name: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}")
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_committed(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> bool:
    """True when ``path`` holds a dataset whose write job committed, or one with another marker file."""
    fs, hpath = _marker(spark, path, marker)
    return bool(fs.exists(hpath))


def mark(spark: SparkSession, path: str, marker: str) -> None:
    """Put an empty marker file beside a dataset's part files; readers ignore it and a rewrite removes it."""
    fs, hpath = _marker(spark, path, marker)
    fs.create(hpath, True).close()
