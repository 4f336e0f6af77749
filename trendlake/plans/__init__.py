"""End-to-end jobs and the runnable ``(spark, tables_dir)`` entry points."""
