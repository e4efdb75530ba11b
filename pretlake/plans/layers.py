"""The layered model as one lazy plan: raw -> validated -> bronze -> silver.

``Layers`` composes the operator functions over two raw extracts. Nothing but a
count of the offers runs until a caller writes or collects a result, so Catalyst
sees each query's whole plan and prunes every column it does not need down to
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pretlake.operators import bronze, silver, validate
from pretlake.sources import extracts

# Load time of the extracts (taken at midnight on 2025-01-01).
DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"


@dataclass
class Layers:
    raw_applications: DataFrame
    raw_offers: DataFrame
    load_time: str | None = DEFAULT_LOAD_TIME

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, load_time: str | None = DEFAULT_LOAD_TIME) -> "Layers":
        """Layers over the Parquet extracts stored in ``folder``."""
        apps = extracts.extract_table(spark, folder, extracts.APPLICATIONS)
        return cls(apps, extracts.extract_table(spark, folder, extracts.OFFERS), load_time)

    @cached_property
    def bronze_applications(self) -> DataFrame:
        return bronze.bronze_opportunities(validate.accepted_applications(self.raw_applications), self.load_time)

    @cached_property
    def bronze_offers(self) -> DataFrame:
        return bronze.bronze_offers(validate.accepted_offers(self.raw_offers), self.load_time)

    @cached_property
    def silver_applications(self) -> DataFrame:
        return silver.silver_opportunities(self.bronze_applications)

    @cached_property
    def _join_tasks(self) -> int | None:
        least = int(self.raw_offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return silver.join_tasks(self.raw_offers.count(), least)

    @cached_property
    def silver_offers(self) -> DataFrame:
        return silver.silver_offers(self.bronze_offers, self.bronze_applications, self._join_tasks)

    @cached_property
    def offers_of_applications(self) -> DataFrame:
        return silver.silver_offers_of_applications(self.bronze_offers, self.bronze_applications, self._join_tasks)
