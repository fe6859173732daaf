"""Schemas, readers, writers and catalog registration."""

from panelkit.sources.catalog import register_datasets, sql_name
from panelkit.sources.io import (
    arrange,
    dataset_path,
    is_committed,
    read_csv,
    read_parquet,
    read_table,
    write_csv,
    write_dataset,
)
from panelkit.sources.schemas import EMISSION_MEASURES, SCHEMAS

__all__ = [
    "EMISSION_MEASURES",
    "SCHEMAS",
    "arrange",
    "dataset_path",
    "is_committed",
    "read_csv",
    "read_parquet",
    "read_table",
    "register_datasets",
    "sql_name",
    "write_csv",
    "write_dataset",
]
