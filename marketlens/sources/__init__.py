"""Reading the marketplace tables and writing exports."""

from marketlens.sources.tables import TABLE_SCHEMAS, MarketTables, read_tables

__all__ = ["TABLE_SCHEMAS", "MarketTables", "read_tables"]
