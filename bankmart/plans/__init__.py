"""Composite jobs and named reports, each a function of ``(spark, source_dir)``."""
