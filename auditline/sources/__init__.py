"""Readers for the warehouse tables and the plan log, always with an explicit schema."""

from auditline.sources.tables import TABLE_SCHEMAS, read_table, register_tables, sql_source, stream_table

__all__ = ["TABLE_SCHEMAS", "read_table", "register_tables", "sql_source", "stream_table"]
