"""Column sets, bag union, limits and CSV reading by header name."""

import os
import tempfile

from delaycast.operators import schedule, snapshots
from delaycast.sources import gtfs


def test_matrix_column_sets_and_split(spark):
    fm = spark.createDataFrame(
        [("2024-01-08", 30300, "T", 2, "S3", "C", 0, "M", 240, 120.0, 150.0, 1, 600, 8, True,
          300, 60, None, None, 240, 60, 3600)],
        ", ".join(f"{c} {t}" for c, t in zip(snapshots.FEATURE_MATRIX_COLUMNS, (
            "string", "int", "string", "int", "string", "string", "int", "string", "bigint", "double", "double",
            "int", "int", "bigint", "boolean", "bigint", "bigint", "bigint", "bigint", "bigint", "bigint", "bigint"))),
    )
    level2 = snapshots.matrix_columns(fm, 2)
    assert "stop_id" not in level2.columns and len(level2.columns) == len(set(level2.columns))
    assert "stop_id" in snapshots.matrix_columns(fm, 1).columns
    parts = snapshots.split_sets(fm)
    assert set(parts) == {"X", "y_real", "y_pred", "y_score"}
    assert all(p.columns[:4] == list(snapshots.KEY_COLUMNS) for p in parts.values())
    both = snapshots.append_matrices(fm, fm.drop("mission"))
    assert both.count() == 2 and both.where("mission is null").count() == 1


def test_schedule_limit(spark):
    df = spark.range(10).selectExpr("cast(id as string) as trip_id")
    assert schedule.schedule_limit(df, ["trip_id"], 3).count() == 3
    assert schedule.schedule_limit(df, ["trip_id"], 0).count() == 10
    assert schedule.schedule_limit(df, ["trip_id"], "x").count() == 10


def test_gtfs_csv_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="gtfs-csv-")
    with open(os.path.join(folder, "trips.txt"), "w", encoding="utf-8") as fh:
        # made-up rows; columns in a different order than usual, one column missing
        fh.write("service_id,trip_id,route_id,direction_id\n001,T1,R1,0\n")
    rows = gtfs.read_gtfs_csv(spark, folder, "trips", "20240101").collect()
    assert rows[0].trip_id == "T1" and rows[0].service_id == "001" and rows[0].trip_headsign is None
    assert rows[0].feed_date == "20240101"
