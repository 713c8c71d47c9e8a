"""Jobs over the input tables and landed files; each takes ``(spark, root)`` or explicit paths."""
