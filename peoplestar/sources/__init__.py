"""Sources and sinks: typed table readers, CSV extracts, versioned publishing."""

from .files import read_csv, read_published, write_csv, write_tables
from .tables import EMPLOYEE_COLUMNS, SCHEMAS, Sources, read_table, schema_of

__all__ = ["EMPLOYEE_COLUMNS", "SCHEMAS", "Sources", "read_csv", "read_published", "read_table", "schema_of",
           "write_csv", "write_tables"]
