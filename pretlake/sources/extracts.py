"""Scans of the CRM extracts: Parquet tables and headed CSV files.

Raw fields stay text. CSV parsing follows the extract format: a header line,
comma separator, double quotes escaped by doubling, quoted line breaks, UTF-8;
fields are selected by header name so column order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.operators.validate import clean_tokens

APPLICATIONS = "opportunites"
OFFERS = "propositions"
APPLICATION_UPDATES = "opportunites_maj"

#: Quoted line breaks keep Spark from splitting a CSV file, so a task reads it whole.
ROWS_PER_CSV_FILE = 100_000


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def extract_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract table stored as ``<folder>/<name>.parquet``."""
    return parquet_scan(spark, f"{folder.rstrip('/')}/{name}.parquet")


def csv_reader(spark: SparkSession, multi_line: bool = True):
    """CSV reader for extract files; every column is read as text.

    ``multi_line`` keeps quoted line breaks inside a field; turning it off lets
    Spark split one large file across tasks when no field spans lines.
    """
    return (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
    )


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Headed CSV extract as text columns, null tokens turned into nulls.

    With ``columns`` the result holds exactly those headers in that order;
    otherwise every column of the file is kept.
    """
    df = clean_tokens(csv_reader(spark, multi_line).csv(path))
    if columns is None:
        return df
    return df.select(*[F.col(f"`{c}`") for c in columns])


def write_parquet(df: DataFrame, path: str) -> None:
    """Writes a table as one Parquet dataset, in place of one that stands there."""
    df.write.mode("overwrite").parquet(path)


def offers_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    return csv_scan(spark, path, schemas.OFFER_HEADERS)


def write_extract_csv(df: DataFrame, path: str, compression: str = "none", rows_per_file: int = ROWS_PER_CSV_FILE) -> None:
    """Writes a table as a headed, quoted CSV extract (quotes doubled, UTF-8).

    Values are written byte for byte: the writer's default trimming of
    leading and trailing spaces is turned off. Files hold ``rows_per_file`` rows
    at most, so that what one task reads later doesn't grow with the table.
    """
    (
        df.write.mode("errorifexists")
        .option("compression", compression)
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(path)
    )
