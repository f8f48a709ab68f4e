"""Jobs: ingest, enrich, refresh, and one ``(spark, data_dir)`` job per report table."""
