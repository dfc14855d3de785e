"""The batch pipeline from bronze rows to the gold star schema and marts.

``Pipeline`` wires the operators together lazily: every attribute is a DataFrame
whose plan Spark optimizes as a whole when an action runs. Nothing is collected.
Dimensions are built from the stage table, which has the same distinct values as
silver, so a dimension never waits for the master joins; the fact is built from
silver because master matches can repeat its rows.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regstar.functions.times import run_time
from regstar.operators import cleanse, dimensions, fact, marts, masters, quality
from regstar.sources import bronze, landing, tables

MART_NAMES = ["agg_yoy_growth", "agg_regional_adoption", "agg_market_share",
              "agg_cafv_eligibility", "agg_model_trends"]


class Pipeline:
    """Lazy frames of one pipeline run over a bronze document log and its records."""

    def __init__(self, documents: DataFrame, records: DataFrame | None = None,
                 now: datetime | None = None, flat: DataFrame | None = None):
        self.documents = documents
        self.records = records
        self.now = now or run_time()
        self.spark: SparkSession = documents.sparkSession
        if flat is not None:
            self.__dict__["flat"] = flat

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, now: datetime | None = None) -> "Pipeline":
        return cls(tables.documents(spark, folder), tables.records(spark, folder), now)

    @classmethod
    def from_bronze(cls, bronze: DataFrame, now: datetime | None = None) -> "Pipeline":
        """A run over bronze rows that hold whole documents (a ``raw_data`` variant)."""
        return cls(landing.bronze_log(bronze), None, now, flat=landing.bronze_flat(bronze))

    # bronze and stage
    @cached_property
    def flat(self) -> DataFrame:
        return bronze.flatten_records(self.documents, self.records)

    @cached_property
    def stage(self) -> DataFrame:
        return cleanse.bronze_to_stage(self.flat, self.now)

    @cached_property
    def rejected(self) -> DataFrame:
        return cleanse.rejected_records(self.flat, self.now)

    # masters and silver
    @cached_property
    def master_groups(self) -> DataFrame:
        return masters.all_master_values(self.flat)

    @cached_property
    def master_make_model(self) -> DataFrame:
        return masters.master_make_model(self.flat, self.now, self.master_groups)

    @cached_property
    def master_geography(self) -> DataFrame:
        return masters.master_geography(self.flat, self.now, self.master_groups)

    @cached_property
    def master_ev_type(self) -> DataFrame:
        return masters.master_ev_type(self.flat, self.now, self.master_groups)

    @cached_property
    def master_utility(self) -> DataFrame:
        return masters.master_utility(self.flat, self.now, self.master_groups)

    @property
    def masters(self) -> dict[str, DataFrame]:
        return {"master_make_model": self.master_make_model,
                "master_geography": self.master_geography,
                "master_ev_type": self.master_ev_type,
                "master_utility": self.master_utility}

    @cached_property
    def silver(self) -> DataFrame:
        return masters.silver_registrations(self.stage, self.master_make_model,
                                            self.master_geography, self.master_ev_type,
                                            self.master_utility, self.now)

    # gold
    @cached_property
    def lookup(self) -> DataFrame:
        return fact.key_lookup(self.stage, self.master_counts, self.dim_vehicle,
                               self.dim_geography, self.dim_utility)

    @cached_property
    def places(self) -> DataFrame:
        """The geography dimension without its keys."""
        return dimensions.places(self.stage)

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return dimensions.dim_vehicle(self.stage)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dimensions.dim_geography(self.stage)

    @cached_property
    def dim_utility(self) -> DataFrame:
        return dimensions.dim_utility(self.stage)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.now)

    @cached_property
    def master_counts(self) -> DataFrame:
        """Match counts of every master key, the only master input the fact needs."""
        return masters.master_match_counts(self.master_groups)

    @cached_property
    def fact(self) -> DataFrame:
        return fact.fact_from_lookup(self.stage, self.lookup, self.now)

    @property
    def star(self) -> DataFrame:
        """Counted fact rows with their attributes; read from the fact once it is wired or stored."""
        if "fact" in self.__dict__:
            return marts.star_counts(self.fact, self.dim_vehicle, self.dim_geography)
        return fact.star_from_stage(self.stage, self.master_counts)

    def mart(self, name: str) -> DataFrame:
        return getattr(marts, name)(self.star)

    @property
    def gold(self) -> dict[str, DataFrame]:
        out = {"dim_date": self.dim_date, "dim_vehicle": self.dim_vehicle,
               "dim_geography": self.dim_geography, "dim_utility": self.dim_utility,
               "fact": self.fact}
        out.update({m: self.mart(m) for m in MART_NAMES})
        return out

    def store(self, folder: str, names: tuple[str, ...] = ("stage", "dim_vehicle", "dim_geography",
                                                           "dim_utility", "fact")
              ) -> "Pipeline":
        """Write the named steps under ``folder`` in order and read them back.

        Later steps then start from the written tables instead of recomputing the
        lineage, and a lost executor only costs the tasks of the step it ran.
        """
        root = folder.rstrip("/")
        for name in names:
            getattr(self, name).write.mode("overwrite").parquet(f"{root}/{name}", compression="zstd")
            self.__dict__[name] = self.spark.read.parquet(f"{root}/{name}")
        return self

    def silver_tests(self) -> DataFrame:
        return quality.silver_quality_tests(self.silver, self.master_make_model,
                                            self.master_geography, self.master_ev_type,
                                            self.master_utility)

    def gold_tests(self, gold: dict[str, DataFrame] | None = None) -> DataFrame:
        return quality.gold_quality_tests(gold or self.gold)
