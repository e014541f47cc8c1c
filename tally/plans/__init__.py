"""The jobs, one module per workload. Each job is ``DataFrame -> DataFrame``; each
``*_from(spark, root)`` companion reads the named Parquet tables under ``root``."""
