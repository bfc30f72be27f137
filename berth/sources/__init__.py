"""Table schemas, readers and writers, and the shared storage area."""

from berth.sources.csv_files import read_csv, write_csv
from berth.sources.storage import (
    checkpoint_root,
    current_version,
    job_dir,
    materialize,
    new_version,
    publish,
    read_output,
    run_dir,
    write_table,
)
from berth.sources.tables import (
    CHANGE_SCHEMA,
    LABELLED_SCHEMA,
    LINE_SCHEMA,
    UNLABELLED_SCHEMA,
    labelled_passengers,
    manifest_changes,
    manifest_lines,
    read_table,
    table_path,
    unlabelled_passengers,
)

__all__ = [
    "CHANGE_SCHEMA",
    "LABELLED_SCHEMA",
    "LINE_SCHEMA",
    "UNLABELLED_SCHEMA",
    "checkpoint_root",
    "job_dir",
    "labelled_passengers",
    "manifest_changes",
    "manifest_lines",
    "materialize",
    "current_version",
    "new_version",
    "publish",
    "read_csv",
    "read_output",
    "read_table",
    "run_dir",
    "table_path",
    "unlabelled_passengers",
    "write_csv",
    "write_table",
]
