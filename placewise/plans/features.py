"""Data-quality and feature jobs, with DuckDB SQL stating what each returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators import cleaning, features, grids, sampling
from placewise.plans.inputs import Inputs
from placewise.plans.reports import LATENCY_CTE, PLACEMENT_CTE, RATES_CTE, TRAFFIC_CTE
from placewise.sources import sinks
from placewise.sources.storage import new_run_folder

# --- data quality -----------------------------------------------------------


def validate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid traffic rows with normalized region and hour.

    Invalid rows are written, with their original values and the reason, to
    the run's ``quarantine`` table, and the valid and invalid counts to
    ``counts``; the valid rows are returned.
    """
    raw = Inputs(spark, data_dir).raw("traffic_patterns")
    valid, quarantined = cleaning.validate_traffic(raw)
    folder = new_run_folder(spark, "validate_traffic")
    sinks.write_parquet(quarantined, f"{folder}/quarantine")
    sinks.write_parquet(cleaning.validation_counts(cleaning.traffic_checks(raw)), f"{folder}/counts")
    return valid


VALIDATE_TRAFFIC_SQL = """
SELECT service_id, lower(trim(region)) AS region, coalesce(hour, hour("timestamp")) AS hour, requests,
       "timestamp", received_at
FROM traffic_patterns
WHERE requests IS NOT NULL AND requests >= 0 AND (hour IS NULL OR hour = hour("timestamp"))"""


def dedupe_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct traffic measurement with its earliest arrival."""
    return cleaning.dedupe_traffic(Inputs(spark, data_dir).raw("traffic_patterns"))


DEDUPE_TRAFFIC_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT service_id, region, hour, requests, "timestamp", min(received_at) AS received_at
FROM t GROUP BY ALL"""


def parse_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed placement snapshots.

    Rows whose day text is missing or not a valid date are written with the
    raw text and a reason to the run's ``quarantine`` table.
    """
    typed, quarantined = cleaning.parse_placement(Inputs(spark, data_dir).raw("service_placement"))
    sinks.write_parquet(quarantined, f"{new_run_folder(spark, 'parse_placement')}/quarantine")
    return typed


PARSE_PLACEMENT_SQL = f"""
WITH {PLACEMENT_CTE},
d AS (SELECT *, regexp_extract(trim("timestamp"), '^(\\d{{4}}-\\d{{2}}-\\d{{2}})([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?$', 1) AS dp,
             regexp_extract(trim("timestamp"), '^(\\d{{4}}-\\d{{2}}-\\d{{2}})([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?$', 2) AS tp
      FROM p)
SELECT service_id, region, CAST(try_strptime(dp, '%Y-%m-%d') AS DATE) AS day, instances, avg_latency_ms, error_rate
FROM d
WHERE dp <> '' AND try_strptime(dp, '%Y-%m-%d') IS NOT NULL
  AND (tp = '' OR try_strptime(dp || ' ' || substr(tp, 2), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""


def clean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency probes with normalized regions and a real measurement."""
    return cleaning.clean_latency(Inputs(spark, data_dir).raw("regional_latency"))


CLEAN_LATENCY_SQL = f"""
WITH {LATENCY_CTE}
SELECT region1, region2, latency_ms, "timestamp" FROM l WHERE latency_ms IS NOT NULL"""


# --- profiles and features --------------------------------------------------


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and region: mean, deviation, max, hours and variation of requests."""
    return Inputs(spark, data_dir).profile.select(
        "service_id", "region", "avg_requests", "std_requests", "max_requests", "num_hours", "cv_requests")


TRAFFIC_PROFILE_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT service_id, region, avg(requests) AS avg_requests, stddev_samp(requests) AS std_requests,
       max(requests) AS max_requests, count(hour) AS num_hours,
       stddev_samp(requests) / (avg(requests) + 1) AS cv_requests
FROM t GROUP BY service_id, region"""

PROFILE_CTE = f"""{TRAFFIC_CTE},
prof AS (SELECT service_id, region, avg(requests) AS avg_requests, stddev_samp(requests) AS std_requests,
                max(requests) AS max_requests, count(hour) AS num_hours,
                stddev_samp(requests) / (avg(requests) + 1) AS cv_requests
         FROM t GROUP BY service_id, region)"""


def pair_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered region pair: unrounded mean and sample deviation of latency."""
    return features.pair_latency_profile(Inputs(spark, data_dir).latency)


PAIR_LATENCY_PROFILE_SQL = f"""
WITH {LATENCY_CTE}
SELECT region1, region2, avg(latency_ms) AS avg_latency, stddev_samp(latency_ms) AS std_latency
FROM l GROUP BY region1, region2"""


def outbound_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probed latency from each source region, same-region probes included."""
    return Inputs(spark, data_dir).outbound


OUTBOUND_LATENCY_SQL = f"""
WITH {LATENCY_CTE}
SELECT region1 AS region, avg(latency_ms) AS avg_outbound_latency FROM l GROUP BY region1"""

OUTBOUND_CTE = f"""{LATENCY_CTE},
ob AS (SELECT region1 AS region, avg(latency_ms) AS avg_outbound_latency FROM l GROUP BY region1)"""


def complete_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency for ordered pairs, a missing direction filled from its reverse."""
    return grids.complete_pair_matrix(features.pair_latency_profile(Inputs(spark, data_dir).latency))


COMPLETE_PAIR_MATRIX_SQL = f"""
WITH {LATENCY_CTE},
m AS (SELECT region1, region2, avg(latency_ms) AS avg_latency FROM l GROUP BY 1, 2 HAVING avg(latency_ms) IS NOT NULL)
SELECT region1, region2, avg_latency, 'measured' AS source FROM m
UNION ALL
SELECT a.region2, a.region1, a.avg_latency, 'reversed' FROM m a
WHERE NOT EXISTS (SELECT 1 FROM m b WHERE b.region1 = a.region2 AND b.region2 = a.region1)"""


def hourly_traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly request series per (service, region), missing hours as zero."""
    return grids.hourly_traffic_grid(Inputs(spark, data_dir).traffic)


HOURLY_TRAFFIC_GRID_SQL = f"""
WITH {TRAFFIC_CTE},
cells AS (SELECT service_id, region, "timestamp", CAST(coalesce(sum(requests), 0) AS BIGINT) AS req
          FROM t GROUP BY 1, 2, 3),
axis AS (SELECT unnest(generate_series((SELECT min("timestamp") FROM t), (SELECT max("timestamp") FROM t),
                                       INTERVAL 1 HOUR)) AS "timestamp"),
pairs AS (SELECT DISTINCT service_id, region FROM t)
SELECT p.service_id, p.region, a."timestamp", coalesce(c.req, 0) AS requests, c.req IS NOT NULL AS observed
FROM pairs p CROSS JOIN axis a
LEFT JOIN cells c ON c.service_id = p.service_id AND c.region = p.region AND c."timestamp" = a."timestamp\""""


def project_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected hourly demand per service and priced region for the next week."""
    inp = Inputs(spark, data_dir)
    return grids.project_demand(inp.services, inp.rates)


PROJECT_DEMAND_SQL = f"""
WITH {RATES_CTE},
hrs AS (SELECT unnest(generate_series(TIMESTAMP '2025-05-05 00:00:00', TIMESTAMP '2025-05-11 23:00:00',
                                      INTERVAL 1 HOUR)) AS ts)
SELECT s.service_id, r.region, h.ts AS "timestamp",
       CAST(trunc(s.traffic_volume_rps
            * CASE WHEN hour(h.ts) BETWEEN 9 AND 17 THEN 2.0 WHEN hour(h.ts) >= 22 OR hour(h.ts) <= 6 THEN 0.35
                   ELSE 1.0 END
            * CASE WHEN isodow(h.ts) >= 6 THEN 0.7 ELSE 1.0 END * r.traffic_factor) AS BIGINT) AS requests
FROM services s, r, hrs h
WHERE s.traffic_volume_rps IS NOT NULL AND r.traffic_factor IS NOT NULL"""


def latency_training_set(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Placement rows joined to service attributes, traffic profile and outbound latency."""
    inp = inputs or Inputs(spark, data_dir)
    return features.latency_training_set(inp.placement, inp.services, inp.profile, inp.outbound)


LATENCY_TRAINING_SET_SQL = f"""
WITH {PLACEMENT_CTE}, {PROFILE_CTE}, {OUTBOUND_CTE}
SELECT p.service_id, p.region, p."timestamp", coalesce(p.instances, 0) AS instances,
       coalesce(p.avg_latency_ms, 0.0) AS avg_latency_ms, coalesce(p.error_rate, 0.0) AS error_rate,
       coalesce(s.memory_mb, 0) AS memory_mb,
       coalesce(CASE WHEN isnan(s.cpu_cores) THEN NULL ELSE s.cpu_cores END, 0.0) AS cpu_cores,
       coalesce(s.latency_critical, false) AS latency_critical, coalesce(s.dependencies, 0) AS dependencies,
       coalesce(prof.avg_requests, 0.0) AS avg_requests, coalesce(prof.std_requests, 0.0) AS std_requests,
       coalesce(prof.max_requests, 0) AS max_requests, coalesce(prof.num_hours, 0) AS num_hours,
       coalesce(prof.cv_requests, 0.0) AS cv_requests, coalesce(ob.avg_outbound_latency, 0.0) AS avg_outbound_latency
FROM p
LEFT JOIN prof ON prof.service_id = p.service_id AND prof.region = p.region
LEFT JOIN services s ON s.service_id = p.service_id
LEFT JOIN ob ON ob.region = p.region"""


def latency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regressor's nine features and label as doubles, finite rows only."""
    return features.latency_features(latency_training_set(spark, data_dir))


LATENCY_FEATURES_SQL = f"""
WITH ts AS ({LATENCY_TRAINING_SET_SQL}),
f AS (SELECT service_id, region, CAST(memory_mb AS DOUBLE) AS memory_mb, cpu_cores,
             CAST(dependencies AS DOUBLE) AS dependencies, avg_requests, std_requests,
             CAST(max_requests AS DOUBLE) AS max_requests, cv_requests, avg_outbound_latency,
             CAST(instances AS DOUBLE) AS instances, avg_latency_ms FROM ts)
SELECT * FROM f
WHERE isfinite(memory_mb) AND isfinite(cpu_cores) AND isfinite(dependencies) AND isfinite(avg_requests)
  AND isfinite(std_requests) AND isfinite(max_requests) AND isfinite(cv_requests)
  AND isfinite(avg_outbound_latency) AND isfinite(instances) AND isfinite(avg_latency_ms)"""


def multi_region_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogued service labelled 1 if ever placed in several regions, else 0."""
    inp = Inputs(spark, data_dir)
    return features.multi_region_label(inp.services, inp.placement)


MULTI_REGION_LABEL_SQL = f"""
WITH {PLACEMENT_CTE},
n AS (SELECT service_id, count(DISTINCT region) AS num_regions FROM p GROUP BY service_id)
SELECT s.service_id, n.num_regions,
       CAST(CASE WHEN n.num_regions > 1 THEN 1 WHEN n.num_regions = 1 THEN 0 END AS INTEGER) AS strategy,
       s.memory_mb, s.cpu_cores, s.latency_critical, s.traffic_volume_rps, s.dependencies
FROM services s LEFT JOIN n USING (service_id)"""


def median_split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service labelled 1 if its nominal traffic is above the fleet median."""
    return features.median_split_label(Inputs(spark, data_dir).services)


MEDIAN_SPLIT_LABEL_SQL = """
WITH m AS (SELECT median(traffic_volume_rps)::DOUBLE AS median_rps FROM services)
SELECT service_id, m.median_rps,
       CAST(CASE WHEN traffic_volume_rps IS NULL THEN NULL WHEN traffic_volume_rps > m.median_rps THEN 1 ELSE 0 END
            AS INTEGER) AS label
FROM services, m"""


def strategy_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and label for the strategy classifier, with the label's source."""
    inp = Inputs(spark, data_dir)
    return features.strategy_training_set(inp.services, inp.placement)


STRATEGY_TRAINING_SET_SQL = f"""
WITH mr AS ({MULTI_REGION_LABEL_SQL}),
cand AS (SELECT * FROM mr WHERE strategy IS NOT NULL),
two AS (SELECT count(DISTINCT strategy) >= 2 AS ok FROM cand),
med AS (SELECT median(traffic_volume_rps)::DOUBLE AS m FROM services),
feats AS (SELECT service_id, coalesce(CAST(memory_mb AS DOUBLE), 0) AS memory_mb,
                 coalesce(CASE WHEN isnan(cpu_cores) THEN NULL ELSE cpu_cores END, 0) AS cpu_cores,
                 CASE WHEN latency_critical THEN 1.0 ELSE 0.0 END AS latency_critical,
                 coalesce(CAST(traffic_volume_rps AS DOUBLE), 0) AS traffic_volume_rps,
                 coalesce(CAST(dependencies AS DOUBLE), 0) AS dependencies
          FROM services)
SELECT f.*, c.strategy AS label, 'multi_region' AS label_source
FROM cand c JOIN feats f USING (service_id) WHERE (SELECT ok FROM two)
UNION ALL
SELECT f.*, CAST(s.traffic_volume_rps > (SELECT m FROM med) AS INTEGER), 'median_traffic'
FROM services s JOIN feats f USING (service_id)
WHERE s.traffic_volume_rps IS NOT NULL AND NOT (SELECT ok FROM two)"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class of the strategy training label."""
    return features.class_distribution(strategy_training_set(spark, data_dir))


CLASS_DISTRIBUTION_SQL = f"""
WITH st AS ({STRATEGY_TRAINING_SET_SQL})
SELECT label, label_source, count(*) AS num_rows FROM st GROUP BY label, label_source"""


def train_test_split(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Latency feature rows with a seeded, partition-independent 80/20 assignment."""
    # Drawn from raw placement values: means and deviations may differ in their last bit with the partitioning.
    raw = ["service_id", "region", "timestamp", "instances", "avg_latency_ms", "error_rate"]
    rows = sampling.train_test_split(latency_training_set(spark, data_dir, inputs), test=0.2, seed=42, keys=raw)
    return features.latency_features(rows, keep=("is_test",))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategy training rows split 80/20 within each class, seeded."""
    rows = strategy_training_set(spark, data_dir)
    return sampling.stratified_split(rows, "label", "service_id", test=0.2, seed=42).select(
        "service_id", "label", "is_test")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class of the strategy label: rows and the balanced weight n / (classes x rows)."""
    from placewise.operators.models import balanced_class_weights as weights

    return weights(strategy_training_set(spark, data_dir), "label")


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH st AS ({STRATEGY_TRAINING_SET_SQL}),
c AS (SELECT label, count(*) AS num_rows FROM st GROUP BY label)
SELECT label, num_rows, (SELECT count(*) FROM st) / ((SELECT count(*) FROM c) * num_rows)::DOUBLE AS weight FROM c"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of the nine latency features."""
    from placewise.operators.models import standard_scale_stats

    return standard_scale_stats(latency_features(spark, data_dir), features.LATENCY_FEATURES)


STANDARD_SCALE_SQL = f"""
WITH f AS ({LATENCY_FEATURES_SQL}),
u AS (UNPIVOT f ON memory_mb, cpu_cores, dependencies, avg_requests, std_requests, max_requests, cv_requests,
      avg_outbound_latency, instances INTO NAME feature VALUE x)
SELECT feature, avg(x) AS mean, stddev_pop(x) AS std,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM u GROUP BY feature"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of a fixed latency formula against the label, as a metric check."""
    from placewise.operators.models import regression_metrics as metrics

    rows = latency_features(spark, data_dir).withColumn(
        "prediction", F.lit(0.5) * F.col("avg_outbound_latency") + F.lit(3.0) * F.col("instances"))
    return metrics(rows, "avg_latency_ms", "prediction")


REGRESSION_METRICS_SQL = f"""
WITH f AS ({LATENCY_FEATURES_SQL}),
r AS (SELECT avg_latency_ms AS y, 0.5 * avg_outbound_latency + 3.0 * instances AS p FROM f
      WHERE avg_latency_ms IS NOT NULL),
m AS (SELECT avg(y) AS my FROM r)
SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       1 - sum((y - p) * (y - p)) / nullif(sum((y - (SELECT my FROM m)) * (y - (SELECT my FROM m)))::DOUBLE, 0) AS r2
FROM r"""


def _critical_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = strategy_training_set(spark, data_dir)
    return rows.withColumn("prediction", F.when(F.col("latency_critical") == 1.0, 0).otherwise(1))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a fixed rule (critical services single-region) on the strategy label."""
    from placewise.operators.models import classification_accuracy as accuracy

    return accuracy(_critical_rule(spark, data_dir), "label", "prediction")


CLASSIFICATION_ACCURACY_SQL = f"""
WITH st AS ({STRATEGY_TRAINING_SET_SQL})
SELECT count(*) AS n,
       avg(CASE WHEN label = CASE WHEN latency_critical = 1.0 THEN 0 ELSE 1 END THEN 1.0 ELSE 0.0 END) AS accuracy
FROM st"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the same fixed rule, per class and averaged."""
    from placewise.operators.models import classification_report as report

    return report(_critical_rule(spark, data_dir), "label", "prediction", labels=(0, 1))


CLASSIFICATION_REPORT_SQL = f"""
WITH st AS ({STRATEGY_TRAINING_SET_SQL}),
r AS (SELECT label AS y, CASE WHEN latency_critical = 1.0 THEN 0 ELSE 1 END AS p FROM st),
k AS (SELECT unnest([0, 1]) AS c),
per AS (SELECT c, sum(CASE WHEN y = c AND p = c THEN 1 ELSE 0 END) AS tp,
               sum(CASE WHEN p = c THEN 1 ELSE 0 END) AS pc, sum(CASE WHEN y = c THEN 1 ELSE 0 END) AS ac
        FROM k, r GROUP BY c),
m AS (SELECT c, CASE WHEN pc = 0 THEN 0.0 ELSE tp / pc::DOUBLE END AS pr,
             CASE WHEN ac = 0 THEN 0.0 ELSE tp / ac::DOUBLE END AS rc, ac FROM per),
f AS (SELECT c, pr, rc, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1, ac FROM m)
SELECT CAST(c AS VARCHAR) AS label, pr AS precision, rc AS recall, f1, CAST(ac AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(pr), avg(rc), avg(f1), CAST(sum(ac) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(pr * ac) / sum(ac), sum(rc * ac) / sum(ac), sum(f1 * ac) / sum(ac), CAST(sum(ac) AS BIGINT)
FROM f"""


def sample_traffic_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred random traffic rows of every service, as they are in the table."""
    from placewise.operators.sampling import sample_per_key

    return sample_per_key(Inputs(spark, data_dir).raw("traffic_patterns"), ["service_id"], k=100, seed=42)
