"""Named jobs per domain. Every public job takes ``(spark, data_dir)`` where
``data_dir`` holds the input tables as ``{name}.parquet``; jobs that write
tables put them in a fresh run folder under ``strata.session.work_root``."""
