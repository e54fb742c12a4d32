"""Whole queries and jobs. Each query function takes ``(spark, source_dir)``."""
