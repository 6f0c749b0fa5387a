"""End-to-end jobs that write tables and files: load, explore, export, experiment.

Every job writes into a fresh run folder under the shared output root (see
``sources.storage``), so a job never removes earlier output; readers take the
newest run.  The returned DataFrame reads back what was written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placewise.functions.clean import nan_to_null
from placewise.operators import cleaning, experiment, policies, reports
from placewise.plans.features import PARSE_PLACEMENT_SQL
from placewise.plans.inputs import Inputs
from placewise.schemas import RAW_TABLES, REGION_COLUMNS
from placewise.sources import sinks
from placewise.sources.storage import finished_runs, latest_run, new_run_folder, record_run

# --- load -------------------------------------------------------------------


def typed_table(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame | None]:
    """Cleaned, typed rows of one raw table and, for placement, its rejected rows."""
    if name == "service_placement":
        return cleaning.parse_placement(raw)
    out = raw
    for col in REGION_COLUMNS.get(name, ()):
        out = out.withColumn(col, F.lower(F.trim(col)))
    for field in RAW_TABLES[name].fields:
        if isinstance(field.dataType, T.DoubleType):
            out = out.withColumn(field.name, nan_to_null(field.name))
    return out, None


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six raw tables into typed, cleaned Parquet tables and report row counts.

    Each load writes a new run folder with one table per input (and the
    rejected placement rows, with their raw day text, under ``quarantine``)
    and points the session views ``placewise_<table>`` at it.  From then on
    ``loaded_table`` reads this load instead of any earlier one.  Only placement rows without a valid day are rejected.
    """
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "load_tables")
    parts = []
    for name in RAW_TABLES:
        raw = inp.raw(name)
        typed, rejected = typed_table(raw, name)
        sinks.write_parquet(typed, f"{folder}/tables/{name}")
        if rejected is not None:
            sinks.write_parquet(rejected, f"{folder}/quarantine/{name}")
        loaded = spark.read.parquet(f"{folder}/tables/{name}")
        loaded.createOrReplaceTempView(f"placewise_{name}")
        rows_in = raw.select(F.count(F.lit(1))).scalar()
        parts.append(loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), rows_in.alias("rows_in"), "rows_loaded"))
    record_run(spark, "load_tables", data_dir, folder)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rows_rejected", F.col("rows_in") - F.col("rows_loaded"))


def loaded_table(spark: SparkSession, data_dir: str, name: str, version: str | None = None) -> DataFrame:
    """One typed table of the last finished load of ``data_dir``, in this or an earlier session.

    A reader of several tables passes the ``version`` it began with (a folder
    of ``table_versions``), so that a load finished meanwhile does not mix in.
    """
    folder = version or latest_run(spark, "load_tables", data_dir)
    if folder is None:
        raise LookupError(f"the tables of {data_dir} have not been loaded")
    return spark.read.parquet(f"{folder}/tables/{name}")


def table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished loads of ``data_dir``, newest first, and which of them readers may still need.

    The newest is current, the two before it are kept for readers that began
    earlier, and older ones have expired: their folders can be removed.
    """
    folders = finished_runs(spark, "load_tables", data_dir)[::-1]
    state = ["current", "kept", "kept"]
    return spark.createDataFrame([(n, state[n] if n < len(state) else "expired", f) for n, f in enumerate(folders)], "age int, state string, folder string")


LOAD_TABLES_SQL = f"""
WITH parsed AS ({PARSE_PLACEMENT_SQL})
SELECT 'services' AS table_name, count(*) AS rows_in, count(*) AS rows_loaded, 0::BIGINT AS rows_rejected FROM services
UNION ALL SELECT 'traffic_patterns', count(*), count(*), 0 FROM traffic_patterns
UNION ALL SELECT 'regional_latency', count(*), count(*), 0 FROM regional_latency
UNION ALL SELECT 'service_placement', (SELECT count(*) FROM service_placement), (SELECT count(*) FROM parsed),
                 (SELECT count(*) FROM service_placement) - (SELECT count(*) FROM parsed)
UNION ALL SELECT 'plan_assignments', count(*), count(*), 0 FROM plan_assignments
UNION ALL SELECT 'region_rates', count(*), count(*), 0 FROM region_rates"""


# --- exploration run --------------------------------------------------------


def explore_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven exploration reports and the fleet totals, writing each as a table.

    Returns one row per report: its name, rows written and where.
    """
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "explore_reports")
    runs = {
        "service_overview": reports.service_overview(inp.services),
        "latency_matrix": reports.latency_matrix(inp.latency),
        "traffic_by_region": reports.traffic_by_region(inp.traffic),
        "placement_distribution": reports.placement_distribution(inp.services, inp.placement),
        "peak_hours": reports.peak_hours(inp.traffic),
        "high_latency_pairs": reports.high_latency_pairs(inp.latency),
        "critical_services": reports.critical_services(inp.services),
        "fleet_summary": reports.fleet_summary(inp.services, inp.traffic, inp.latency),
    }
    parts = []
    for name, df in runs.items():
        path = f"{folder}/{name}"
        sinks.write_parquet(df, path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("report"), "num_rows", F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- plans as CSV, report as JSON -------------------------------------------

PLAN_CSV_SCHEMA = T.StructType([
    T.StructField("service_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("strategy", T.StringType()),
])


def export_plans_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each submitted plan as CSV with a header, one folder per strategy.

    Returns the rows read back from the files: (strategy, service_id, region).
    """
    pairs = experiment.plan_pairs(Inputs(spark, data_dir).plans)
    folder = new_run_folder(spark, "plans_csv")
    sinks.write_plans_csv(pairs, folder)
    return sinks.read_plans_csv(spark, folder, PLAN_CSV_SCHEMA).select("strategy", "service_id", "region")


EXPORT_PLANS_CSV_SQL = """
SELECT DISTINCT strategy, service_id, lower(trim(region)) AS region FROM plan_assignments"""

SCORE_STRUCT = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("total_placement_pairs", T.LongType()),
    T.StructField("total_requests", T.DoubleType()),
    T.StructField("avg_latency_ms", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()),
    T.StructField("redundancy_score", T.DoubleType()),
    T.StructField("critical_services_latency_ms", T.DoubleType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("control_metrics", SCORE_STRUCT),
    T.StructField("treatment_metrics", SCORE_STRUCT),
    T.StructField("improvements", T.StructType([
        T.StructField("latency_reduction_pct", T.DoubleType()),
        T.StructField("cost_reduction_pct", T.DoubleType()),
        T.StructField("critical_latency_reduction_pct", T.DoubleType()),
    ])),
    T.StructField("statistical_significance", T.StructType([
        T.StructField("t_statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("is_significant", T.BooleanType()),
    ])),
])


def _report_parts(scorecard: DataFrame) -> DataFrame:
    return experiment.experiment_report(scorecard)


def experiment_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested experiment report as JSON, read it back with a declared schema,
    and return per arm: strategy, pairs, latency, cost, redundancy and the p-value."""
    inp = Inputs(spark, data_dir)
    scorecard = experiment.strategy_scorecard(
        experiment.plan_pairs(inp.plans), inp.services, inp.profile, inp.outbound, inp.rates)
    folder = new_run_folder(spark, "experiment_report")
    sinks.write_json_report(_report_parts(scorecard), folder)
    back = spark.read.schema(REPORT_SCHEMA).json(folder)
    arms = back.select(F.explode(F.array(
        F.struct(F.lit("control").alias("arm"), F.col("control_metrics").alias("m")),
        F.struct(F.lit("treatment").alias("arm"), F.col("treatment_metrics").alias("m")),
    )).alias("a"), F.col("statistical_significance.p_value").alias("p_value"))
    return arms.select(
        F.coalesce("a.m.strategy", "a.arm").alias("strategy"),
        F.col("a.m.total_placement_pairs").alias("total_placement_pairs"),
        F.col("a.m.avg_latency_ms").alias("avg_latency_ms"),
        F.col("a.m.total_cost").alias("total_cost"),
        F.col("a.m.redundancy_score").alias("redundancy_score"),
        "p_value",
    )


def ab_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a seeded random control plan and the rule-based treatment plan, score both,
    compute the reductions and the t test, save both plans (CSV) and the report (JSON).

    Returns one flat row of both scorecards, reductions and test.
    """
    inp = Inputs(spark, data_dir)
    folder = new_run_folder(spark, "ab_experiment")
    # The plan and its score use the same profile, so traffic is read once.
    sinks.write_parquet(inp.profile, f"{folder}/traffic_profile")
    profile = spark.read.parquet(f"{folder}/traffic_profile")
    control = policies.random_placement(inp.services, inp.candidates, sizes=(2, 3, 4), seed=42, strategy="control")
    treatment = policies.optimized_placement(inp.services, profile, inp.outbound, inp.candidates)
    plans = control.unionByName(treatment)
    sinks.write_plans_csv(plans, f"{folder}/plans")
    # Score the plans as written, so the report describes exactly the saved files.
    saved = sinks.read_plans_csv(spark, f"{folder}/plans", PLAN_CSV_SCHEMA).select("strategy", "service_id", "region")
    scorecard = experiment.strategy_scorecard(saved, inp.services, profile, inp.outbound, inp.rates)
    report = _report_parts(scorecard)
    sinks.write_json_report(report, f"{folder}/report")
    back = spark.read.schema(REPORT_SCHEMA).json(f"{folder}/report")
    metric_cols = [f.name for f in SCORE_STRUCT.fields if f.name != "strategy"]
    return back.select(
        *[F.col(f"control_metrics.{c}").alias(f"control_{c}") for c in metric_cols],
        *[F.col(f"treatment_metrics.{c}").alias(f"treatment_{c}") for c in metric_cols],
        "improvements.*",
        "statistical_significance.*",
    )
