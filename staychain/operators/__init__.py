"""General operators that take column names and work on any entity/event table."""
