"""Reading and writing tables: Parquet datasets, versioned datasets and keyed tables."""

from clustermart.sources.tables import (
    adopt_dataset,
    applied_markers,
    commit_version,
    create_keyed_table,
    current_path,
    log_version,
    new_version,
    path_exists,
    read_current,
    read_table,
    replace_parquet,
    scan_keyed_table,
    scan_parquet,
    upsert_keyed_table,
    write_metrics,
    write_rows,
)

__all__ = [
    "adopt_dataset",
    "applied_markers",
    "commit_version",
    "create_keyed_table",
    "current_path",
    "log_version",
    "new_version",
    "path_exists",
    "read_current",
    "read_table",
    "replace_parquet",
    "scan_keyed_table",
    "scan_parquet",
    "upsert_keyed_table",
    "write_metrics",
    "write_rows",
]
