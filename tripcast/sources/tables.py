"""Reading the trip tables.

A *tables directory* holds one Parquet file (or directory) per table, named
``<table>.parquet``. CSV input, the usual format of raw trip files, is
read with the same declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_trips(
    spark: SparkSession,
    path: str,
    labelled: bool = True,
    fmt: str = "parquet",
    columns: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read raw trips from Parquet or headered CSV with the declared schema.

    ``columns`` prunes the read (the scan only decodes those columns) and
    ``limit`` reads the first rows only, for a quick look at a file.
    """
    schema = schemas.TRAIN_TRIPS if labelled else schemas.TEST_TRIPS
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # Values are kept as written: a padded flag such as ' N' is data.
        df = (reader.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        df = reader.format(fmt).load(path)
    if columns is not None:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df


def combine_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack train and test trips by column name, tagging each row's split.

    Test rows have no dropoff time or label, so those columns are null for
    them. Nothing else is touched: this is a ``UNION ALL`` by name.
    """
    both = train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test")), allowMissingColumns=True
    )
    cols = ["id", "split"] + [c for c in schemas.TRIP_COLUMNS if c != "id"]
    return both.select(*cols)


def load_trips(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both raw trip tables of a tables directory: (train, test)."""
    return read_table(spark, tables_dir, "train_trips"), read_table(spark, tables_dir, "test_trips")


def load_all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test trips of a tables directory as one table with a split column."""
    return combine_splits(*load_trips(spark, tables_dir))
