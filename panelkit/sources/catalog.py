"""Expose written datasets as SQL tables in per-stage databases."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def sql_name(name: str) -> str:
    """Map any label to a SQL identifier of letters, digits and '_'."""
    cleaned = _UNSAFE.sub("_", name)
    if not cleaned or cleaned[0].isdigit():
        cleaned = "t_" + cleaned
    return cleaned.lower()


def register_datasets(
    spark: SparkSession,
    database: str,
    datasets: Mapping[str, str],
    prefix: str = "",
    location: str | None = None,
) -> dict[str, str]:
    """Register each ``{dataset: path}`` as an external Parquet table.

    The database is created if missing (at ``location`` when given). An
    existing table of the same name is dropped and recreated; since the
    tables are external, dropping never deletes their files. Returns
    ``{dataset: qualified table name}``.
    """
    db = sql_name(database)
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    registered = {}
    for dataset, path in datasets.items():
        table = f"{db}.{sql_name(prefix + dataset)}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        registered[dataset] = table
    return registered
