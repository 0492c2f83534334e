"""Reading trips from headered CSV and writing prediction files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripcast.plans import models
from tripcast.sources.tables import read_table, read_trips, table_path


def test_csv_trips_read_back_equal(spark, odd, tmp_path):
    trips = read_table(spark, odd, "train_trips")
    path = str(tmp_path / "train.csv")
    (trips.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_trips(spark, path, labelled=True, fmt="csv")
    assert back.schema == trips.schema
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_read_trips_prunes_and_limits(spark, small):
    df = read_trips(spark, table_path(small, "test_trips"), labelled=False, columns=["id", "pickup_datetime"], limit=7)
    assert df.columns == ["id", "pickup_datetime"] and df.count() == 7


def test_prediction_file_round_trip(spark, tmp_path):
    # Made-up predictions for the test.
    rows = [("id0000000001", 123.456789012345), ("id0000000002", 0.1 + 0.2)]
    df = spark.createDataFrame(rows, models.PREDICTION_SCHEMA)
    path = str(tmp_path / "predictions")
    models.write_predictions(df, path)
    assert any(p.name.endswith(".csv.gz") for p in (tmp_path / "predictions").iterdir())
    back = models.read_predictions(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.where(F.col("trip_duration").isNull()).count() == 0


def test_preview_is_the_first_ids_in_byte_order(spark, small):
    from tripcast.plans.reports import preview_trips_report
    from tripcast.sources.tables import read_table

    trips = read_table(spark, small, "train_trips")
    rows = preview_trips_report(spark, small).collect()
    assert rows[0].__fields__ == trips.columns
    assert sorted(r.id for r in rows) == sorted(r.id for r in trips.select("id").collect())[:10]
