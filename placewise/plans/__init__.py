"""Runnable jobs.  Each public function takes (spark, data_dir) and returns a
DataFrame; ``data_dir`` holds the raw tables as ``<name>.parquet``."""
