"""Sources and sinks: typed table loading, export and restore."""

from tessera.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
