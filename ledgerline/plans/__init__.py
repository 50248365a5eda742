"""Named jobs. Each public job takes ``(spark, root)`` where ``root`` holds the raw extracts."""
