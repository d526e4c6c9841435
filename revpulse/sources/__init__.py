"""Raw table schemas, readers and writers."""

from revpulse.sources.readers import SchemaMismatch, Sources, load_csv, read_source, table_path
from revpulse.sources.schemas import DDL, MODEL_SOURCES, RAW_TABLES, schema_of

__all__ = ["DDL", "MODEL_SOURCES", "RAW_TABLES", "SchemaMismatch", "Sources", "load_csv", "read_source", "schema_of", "table_path"]
