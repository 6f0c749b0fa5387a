"""Cleaned views of the raw tables of one data folder, built lazily."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from placewise.operators import cleaning, features, grids, policies
from placewise.schemas import RAW_TABLES
from placewise.sources.tables import read_table


class Inputs:
    """Lazily built, normalized tables and shared derived tables.

    Normalized means region text trimmed and lower-cased and NaN turned into
    NULL; no row is dropped.  Derived tables (traffic profile, outbound
    latency, candidate regions) are defined once so that every consumer in a
    job shares the same plan fragment.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw_tables(self) -> dict:
        return {name: self.raw(name) for name in RAW_TABLES}

    @cached_property
    def services(self) -> DataFrame:
        return cleaning.normalize_services(self.raw("services"))

    @cached_property
    def traffic(self) -> DataFrame:
        return cleaning.normalize_traffic(self.raw("traffic_patterns"))

    @cached_property
    def latency(self) -> DataFrame:
        return cleaning.normalize_latency(self.raw("regional_latency"))

    @cached_property
    def placement(self) -> DataFrame:
        return cleaning.normalize_placement(self.raw("service_placement"))

    @cached_property
    def plans(self) -> DataFrame:
        return cleaning.normalize_plans(self.raw("plan_assignments"))

    @cached_property
    def rates(self) -> DataFrame:
        return cleaning.normalize_rates(self.raw("region_rates"))

    @cached_property
    def profile(self) -> DataFrame:
        return features.traffic_profile(self.traffic)

    @cached_property
    def outbound(self) -> DataFrame:
        return features.outbound_latency(self.latency)

    @cached_property
    def candidates(self) -> DataFrame:
        return policies.candidate_regions(self.latency)

    @cached_property
    def pair_profile(self) -> DataFrame:
        return features.pair_latency_profile(self.latency)

    @cached_property
    def pair_matrix(self) -> DataFrame:
        return grids.complete_pair_matrix(self.pair_profile)
