"""General operators: gap-aware series metrics, data-quality checks and lookups."""
