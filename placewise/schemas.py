"""Declared schemas of the six raw input tables.

Reading with a fixed schema avoids a second inference pass over the data and
makes type drift in the inputs fail loudly at the scan.
"""

from pyspark.sql import types as T

SERVICES = T.StructType([
    T.StructField("service_id", T.LongType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("memory_mb", T.LongType()),
    T.StructField("cpu_cores", T.DoubleType()),
    T.StructField("latency_critical", T.BooleanType()),
    T.StructField("traffic_volume_rps", T.LongType()),
    T.StructField("dependencies", T.LongType()),
])

TRAFFIC_PATTERNS = T.StructType([
    T.StructField("service_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("hour", T.LongType()),
    T.StructField("requests", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

REGIONAL_LATENCY = T.StructType([
    T.StructField("region1", T.StringType()),
    T.StructField("region2", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

SERVICE_PLACEMENT = T.StructType([
    T.StructField("service_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("instances", T.LongType()),
    T.StructField("avg_latency_ms", T.DoubleType()),
    T.StructField("error_rate", T.DoubleType()),
])

PLAN_ASSIGNMENTS = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("service_id", T.LongType()),
    T.StructField("region", T.StringType()),
])

REGION_RATES = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("cost_per_request", T.DoubleType()),
    T.StructField("traffic_factor", T.DoubleType()),
    T.StructField("display_name", T.StringType()),
])

# Table name -> schema, in the order the tables are loaded and reported.
RAW_TABLES = {
    "services": SERVICES,
    "traffic_patterns": TRAFFIC_PATTERNS,
    "regional_latency": REGIONAL_LATENCY,
    "service_placement": SERVICE_PLACEMENT,
    "plan_assignments": PLAN_ASSIGNMENTS,
    "region_rates": REGION_RATES,
}

# Columns holding region text that cleaning normalizes, per table.
REGION_COLUMNS = {
    "traffic_patterns": ("region",),
    "regional_latency": ("region1", "region2"),
    "service_placement": ("region",),
    "plan_assignments": ("region",),
    "region_rates": ("region",),
}
