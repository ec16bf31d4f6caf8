"""SQL (DuckDB dialect) stating independently what some jobs return, used by the tests."""
