"""placewise: multi-region service placement analytics on Apache Spark.

The library turns raw tables of services, hourly traffic, inter-region latency
probes, daily placement snapshots, submitted placement plans and a region price
list into reports, model features, trained MLlib models, placement plans and
experiment scorecards.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans the whole job and the work scales with the cluster.

Layout:
  sources/    typed scans of the raw tables, CSV/JSON/Parquet sinks
  functions/  column expressions: cleaning, seeded draws, statistics, time parts
  operators/  DataFrame -> DataFrame building blocks (reports, features, ...)
  plans/      runnable jobs taking (spark, data_dir), one per named query
  streaming/  Structured Streaming jobs with checkpointed, restartable state
"""

__version__ = "0.1.0"
