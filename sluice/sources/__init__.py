"""Source tables: Parquet folders and JDBC databases."""

from sluice.sources.jdbc import JdbcSource, range_predicates
from sluice.sources.tables import SOURCE_TABLES, MissingSourceTable, ParquetSource, TableFolder

__all__ = ["JdbcSource", "range_predicates", "SOURCE_TABLES", "MissingSourceTable", "ParquetSource", "TableFolder"]
