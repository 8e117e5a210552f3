"""Column expressions built only from Spark built-ins: cell parsing, surrogate keys, float text."""
