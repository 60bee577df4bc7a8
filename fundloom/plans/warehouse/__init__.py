"""Star schema warehouse: table definitions, batch load, constraint checks, reports and incremental merges."""
