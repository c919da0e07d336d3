"""Input contracts, readers and writers."""

from riskfeatures.sources.tables import SCHEMAS, Tables, read_table, validate_schema
from riskfeatures.sources.lists import load_exports, read_export
from riskfeatures.sources.sinks import run_key, stage_path, state_key, table_is_complete, write_table

__all__ = [
    "SCHEMAS",
    "Tables",
    "read_table",
    "validate_schema",
    "load_exports",
    "read_export",
    "run_key",
    "stage_path",
    "state_key",
    "table_is_complete",
    "write_table",
]
