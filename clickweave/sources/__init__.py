"""Sources and sinks: landed tables, keyed message records and JSON document folders."""

from clickweave.sources.documents import json_files, read_json_documents
from clickweave.sources.tables import new_work_dir, preview, read_table, table_path, work_root

__all__ = [
    "json_files",
    "new_work_dir",
    "preview",
    "read_json_documents",
    "read_table",
    "table_path",
    "work_root",
]
