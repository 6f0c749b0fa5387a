"""Scoring and comparing placement plans.

A plan is a set of (strategy, service_id, region) rows.  All plans are scored
together in one pass: rows are joined to the traffic profile (per pair), to
outbound latency and prices (per region), reduced to one row per (strategy,
service), joined to the catalogue's criticality flag, and reduced again per
strategy.  The large traffic table only enters through its profile.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.functions.draws import poisson
from placewise.functions.stats import pooled_t_test

SCORE_COLUMNS = [
    "strategy", "total_placement_pairs", "total_requests", "avg_latency_ms",
    "total_cost", "redundancy_score", "critical_services_latency_ms",
]

# Scorecard metrics shown side by side, in display order.
COMPARISON_METRICS = [
    "avg_latency_ms", "total_cost", "total_placement_pairs", "redundancy_score", "critical_services_latency_ms",
]


def plan_pairs(plans: DataFrame) -> DataFrame:
    """The distinct (strategy, service_id, region) rows of submitted plans."""
    return plans.select("strategy", "service_id", "region").distinct()


def placement_cost(pairs: DataFrame, profile: DataFrame, rates: DataFrame) -> DataFrame:
    """Requests (mean hourly, 0 without traffic) and cost of every placed pair."""
    return (
        pairs.join(profile.select("service_id", "region", "avg_requests"), ["service_id", "region"], "left")
        .join(rates.select("region", "cost_per_request"), "region", "left")
        .select(
            "strategy", "service_id", "region",
            F.coalesce("avg_requests", F.lit(0.0)).alias("requests"),
            "cost_per_request",
        )
        .withColumn("cost", F.col("requests") * F.col("cost_per_request"))
    )


def service_scores(pairs: DataFrame, services: DataFrame, profile: DataFrame, outbound: DataFrame, rates: DataFrame) -> DataFrame:
    """What each service adds to the sums of each plan's scorecard, and whether it is critical.

    With w = mean hourly requests of the pair (0 if none), L = the region's
    outbound latency and p = its price: pairs, sum w, sum(w L), sum(w p).
    """
    rows = (
        pairs.join(profile.select("service_id", "region", "avg_requests"), ["service_id", "region"], "left")
        .join(outbound.select("region", "avg_outbound_latency"), "region", "left")
        .join(rates.select("region", "cost_per_request"), "region", "left")
        .withColumn("w", F.coalesce("avg_requests", F.lit(0.0)))
    )
    per_service = rows.groupBy("strategy", "service_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("avg_outbound_latency")).alias("swl"),
        F.sum(F.col("w") * F.col("cost_per_request")).alias("swp"),
    )
    flags = services.select("service_id", F.coalesce("latency_critical", F.lit(False)).alias("_crit"))
    return per_service.join(flags, "service_id", "left").withColumn("critical", F.coalesce("_crit", F.lit(False))).drop("_crit")


def scorecards(scores: DataFrame, keys: list, times=None) -> DataFrame:
    """Six metrics per group of ``keys`` from ``service_scores``, each service counting ``times`` (once by default).

    Pairs; requests; latency as sum(w L) / (sum w + 1); cost; mean regions per
    service; and the latency formula over critical services only (0 when there are none).
    """
    n = F.lit(1) if times is None else times
    crit = F.col("critical")
    return scores.groupBy(*keys).agg(
        F.sum(n * F.col("pairs")).cast("long").alias("total_placement_pairs"),
        F.sum(n).alias("services"),
        F.sum(n * F.col("sw")).alias("total_requests"),
        F.sum(n * F.col("swl")).alias("swl"),
        F.sum(n * F.col("swp")).alias("swp"),
        F.sum(F.when(crit, n * F.col("pairs"))).alias("crit_pairs"),
        F.sum(F.when(crit, n * F.col("sw"))).alias("crit_sw"),
        F.sum(F.when(crit, n * F.col("swl"))).alias("crit_swl"),
    ).select(
        *keys,
        "total_placement_pairs",
        "total_requests",
        (F.coalesce("swl", F.lit(0.0)) / (F.col("total_requests") + F.lit(1.0))).alias("avg_latency_ms"),
        F.coalesce("swp", F.lit(0.0)).alias("total_cost"),
        (F.col("total_placement_pairs") / F.col("services")).alias("redundancy_score"),
        F.when(F.coalesce("crit_pairs", F.lit(0)) > 0,
               F.coalesce("crit_swl", F.lit(0.0)) / (F.col("crit_sw") + F.lit(1.0)))
        .otherwise(F.lit(0.0)).alias("critical_services_latency_ms"),
    )


def strategy_scorecard(pairs: DataFrame, services: DataFrame, profile: DataFrame, outbound: DataFrame,
                       rates: DataFrame) -> DataFrame:
    """The six metrics of ``scorecards`` per strategy."""
    return scorecards(service_scores(pairs, services, profile, outbound, rates), ["strategy"]).orderBy("strategy")


def rerouted_scorecard(pairs: DataFrame, profile: DataFrame, matrix: DataFrame, rates: DataFrame) -> DataFrame:
    """Score plans on the same traffic: each service's demand goes to its own region or the nearest placed one.

    Nearest means the lowest latency from the demand's region, ties by name.
    Demand without a placed region that latency is known to stays unserved.
    """
    names = pairs.agg(F.sort_array(F.collect_set("strategy"))).scalar()  # one entry per plan
    demand = profile.select("service_id", "region", F.coalesce("avg_requests", F.lit(0.0)).alias("requests"), F.explode(names).alias("strategy"))
    placed = pairs.withColumnRenamed("region", "serving")
    links = matrix.select(F.col("region1").alias("region"), F.col("region2").alias("serving"), F.col("avg_latency").alias("latency"))
    local = F.col("region") == F.col("serving")
    option = F.when(local | F.col("latency").isNotNull(), F.struct((~local).alias("moved"), "latency", "serving"))
    served = (
        demand.join(placed, ["strategy", "service_id"], "left").join(links, ["region", "serving"], "left")
        .groupBy("strategy", "service_id", "region").agg(F.first("requests").alias("requests"), F.min(option).alias("best"))
        .select("strategy", "requests", "best.*")
        .join(rates.select(F.col("region").alias("serving"), "cost_per_request"), "serving", "left"))
    requests = F.col("requests")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, requests)), F.lit(0.0))

    done = F.col("serving").isNotNull()
    return served.groupBy("strategy").agg(
        F.sum(requests).alias("total_requests"),
        total(~F.col("moved")).alias("local_requests"),
        total(F.col("moved")).alias("moved_requests"),
        total(~done).alias("unserved_requests"),
        (F.coalesce(F.sum(requests * F.col("latency")), F.lit(0.0)) / (total(done) + F.lit(1.0))).alias("avg_latency_ms"),
        F.coalesce(F.sum(requests * F.col("cost_per_request")), F.lit(0.0)).alias("total_cost"),
    ).orderBy("strategy")


def _metric(strategy: str, col: str):
    """Aggregate picking ``col`` of one strategy's scorecard row (NULL if absent)."""
    return F.max(F.when(F.col("strategy") == strategy, F.col(col)))


def _uplift_columns(control: str, treatment: str) -> list:
    def c(m):
        return _metric(control, m)

    def t(m):
        return _metric(treatment, m)

    def pct(num, den):
        return F.try_divide(F.lit(100.0) * num, den)

    return [
        pct(c("avg_latency_ms") - t("avg_latency_ms"), c("avg_latency_ms")).alias("latency_reduction_pct"),
        pct(c("total_cost") - t("total_cost"), c("total_cost")).alias("cost_reduction_pct"),
        pct(c("critical_services_latency_ms") - t("critical_services_latency_ms"),
            c("critical_services_latency_ms") + F.lit(1.0)).alias("critical_latency_reduction_pct"),
    ]


def _summary_test_columns(control: str, treatment: str, n: int, sd_share: float, alpha: float) -> tuple:
    m1 = _metric(control, "avg_latency_ms")
    m2 = _metric(treatment, "avg_latency_ms")
    nn = F.lit(int(n)).cast("long")
    return pooled_t_test(nn, m1, (F.lit(sd_share) * m1) ** 2, nn, m2, (F.lit(sd_share) * m2) ** 2, alpha)


def strategy_uplift(scorecard: DataFrame, control: str = "control", treatment: str = "treatment") -> DataFrame:
    """Percentage reductions of the treatment plan against the control plan.

    100 (c - t) / c for latency and cost, 100 (c - t) / (c + 1) for critical
    latency; NULL for a zero denominator or a missing plan.
    """
    return scorecard.agg(
        _metric(control, "total_placement_pairs").alias("control_pairs"),
        _metric(treatment, "total_placement_pairs").alias("treatment_pairs"),
        *_uplift_columns(control, treatment),
    )


REDUCTIONS = ["latency_reduction_pct", "cost_reduction_pct", "critical_latency_reduction_pct"]


def uplift_interval(scores: DataFrame, control: str = "control", treatment: str = "treatment", level: float = 0.95, draws: int = 2000,
                    seed: int = 42) -> DataFrame:
    """Each reduction of ``strategy_uplift`` with the range it takes when the fleet is drawn anew.

    In every draw a service counts a Poisson number of times, the same in both
    plans.  The draws are made side by side in one pass over ``service_scores``
    and summed before they move, so a fleet of any size comes down to one row
    per draw and plan.
    """
    # Services are few next to their draws, so they are spread before they multiply.
    tasks = scores.sparkSession.sparkContext.defaultParallelism
    both = scores.where(F.col("strategy").isin(control, treatment)).repartition(tasks, "service_id")
    drawn = both.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).withColumn(
        "times", poisson(seed, "uplift_interval", "service_id", "draw")).where("times > 0")
    redrawn = scorecards(drawn, ["draw", "strategy"], F.col("times")).groupBy("draw").agg(*_uplift_columns(control, treatment))
    tails = [(1 - level) / 2, (1 + level) / 2]
    limits = redrawn.agg(*[F.percentile(c, F.array(*map(F.lit, tails))).alias(c) for c in REDUCTIONS])
    known = scorecards(both, ["strategy"]).agg(*_uplift_columns(control, treatment))

    def by_metric(df, name):
        return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias(name)) for c in REDUCTIONS])).alias("m")).select("m.*")

    return by_metric(known, "estimate").join(by_metric(limits, "limits"), "metric").select(
        "metric", "estimate",
        F.when(F.col("estimate").isNotNull(), F.element_at("limits", 1)).alias("lower"),
        F.when(F.col("estimate").isNotNull(), F.element_at("limits", 2)).alias("upper"))


def ttest_from_summary(scorecard: DataFrame, control: str = "control", treatment: str = "treatment",
                       n: int = 1000, sd_share: float = 0.15, alpha: float = 0.05) -> DataFrame:
    """Pooled t test from per-arm summaries: n samples, mean latency, sd = share x mean."""
    return scorecard.agg(*_summary_test_columns(control, treatment, n, sd_share, alpha))


def two_sample_ttest(pairs: DataFrame, outbound: DataFrame, control: str = "control",
                     treatment: str = "treatment", alpha: float = 0.05) -> DataFrame:
    """Pooled t test of region outbound latency over the pairs of two plans.

    Each distinct pair of an arm contributes its region's outbound latency;
    pairs without one are skipped.  Counts, means and variances of both arms
    come from one conditional aggregate.
    """
    rows = pairs.join(outbound.select("region", "avg_outbound_latency"), "region").where(
        F.col("avg_outbound_latency").isNotNull())
    x = F.col("avg_outbound_latency")
    in_c = F.col("strategy") == control
    in_t = F.col("strategy") == treatment
    agg = rows.agg(
        F.count(F.when(in_c, x)).alias("n_control"),
        F.count(F.when(in_t, x)).alias("n_treatment"),
        F.avg(F.when(in_c, x)).alias("mean_control"),
        F.avg(F.when(in_t, x)).alias("mean_treatment"),
        F.var_samp(F.when(in_c, x)).alias("_v1"),
        F.var_samp(F.when(in_t, x)).alias("_v2"),
    )
    test = pooled_t_test(F.col("n_control"), F.col("mean_control"), F.col("_v1"),
                         F.col("n_treatment"), F.col("mean_treatment"), F.col("_v2"), alpha)
    return agg.select("n_control", "n_treatment", "mean_control", "mean_treatment", *test)


def experiment_report(scorecard: DataFrame, control: str = "control", treatment: str = "treatment",
                      n: int = 1000, sd_share: float = 0.15, alpha: float = 0.05) -> DataFrame:
    """One nested row: both scorecards, the reductions and the significance test.

    Everything is one aggregate over the scorecard rows (one per plan), so the
    scorecard is computed once.
    """
    def arm(name):
        return F.first(F.when(F.col("strategy") == name, F.struct(*SCORE_COLUMNS)), ignorenulls=True)

    t_statistic, _, p_value, is_significant = _summary_test_columns(control, treatment, n, sd_share, alpha)
    return scorecard.agg(
        arm(control).alias("control_metrics"),
        arm(treatment).alias("treatment_metrics"),
        F.struct(*_uplift_columns(control, treatment)).alias("improvements"),
        F.struct(t_statistic, p_value, is_significant).alias("statistical_significance"),
    )


def strategy_comparison(scorecard: DataFrame, strategies=("control", "treatment", "manual_review")) -> DataFrame:
    """Five scorecard metrics as rows, one double column per listed strategy."""
    long = scorecard.select(
        "strategy",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.lit(i).alias("pos"), F.col(m).cast("double").alias("value"))
            for i, m in enumerate(COMPARISON_METRICS)
        ])).alias("m"),
    ).select("strategy", "m.*")
    wide = long.groupBy("metric").pivot("strategy", list(strategies)).agg(F.first("value"))
    metrics = scorecard.sparkSession.createDataFrame(
        [(m, i) for i, m in enumerate(COMPARISON_METRICS)], "metric string, pos int")
    return metrics.join(wide, "metric", "left").orderBy("pos").select("metric", *strategies)
