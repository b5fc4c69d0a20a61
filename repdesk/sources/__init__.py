"""Readers for the raw tables, each with its declared schema."""

from repdesk.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
