"""The study's jobs, each runnable as ``fn(spark, source_dir)``."""
