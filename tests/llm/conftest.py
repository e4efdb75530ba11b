"""Spark session of the corpus tests: small rows, several partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string"


@pytest.fixture
def documents(spark: SparkSession):
    """Makes a table of documents, spread over several partitions."""

    def make(rows, schema: str = DOCUMENTS):
        return spark.createDataFrame(rows, schema).repartition(3) if rows else spark.createDataFrame([], schema)

    return make
