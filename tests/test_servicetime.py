"""Service-day time conversions and key slicing on hand-checked values."""

import datetime as dt

from pyspark.sql import functions as F

from delaycast.functions import servicetime as st


def _one(spark, col, **values):
    df = spark.createDataFrame([tuple(values.values())], ",".join(f"{k} string" for k in values))
    return df.select(col.alias("v")).collect()[0]["v"]


def test_board_date_to_service_day(spark):
    ts = st.board_timestamp(F.col("d"))
    assert _one(spark, st.format_day(st.service_date_of(ts)), d="09/11/2023 17:08") == "20231109"
    assert _one(spark, st.format_service_time(st.service_seconds_of(ts)), d="09/11/2023 17:08") == "17:08:00"
    assert _one(spark, st.format_day(st.service_date_of(ts)), d="01/03/2024 02:17") == "20240229"
    assert _one(spark, st.format_service_time(st.service_seconds_of(ts)), d="01/03/2024 02:17") == "26:17:00"


def test_rollover_boundary(spark):
    ts = st.board_timestamp(F.col("d"))
    assert _one(spark, st.service_seconds_of(ts), d="06/01/2024 02:59") == 2 * 3600 + 59 * 60 + 86400
    assert _one(spark, st.service_seconds_of(ts), d="06/01/2024 03:00") == 3 * 3600


def test_service_time_rolls_to_next_day(spark):
    v = _one(spark, st.service_timestamp(st.yyyymmdd_to_date(F.col("d")), st.service_seconds(F.col("t"))),
             d="20231231", t="24:45:30")
    assert v == dt.datetime(2024, 1, 1, 0, 45, 30)


def test_service_seconds_edge_text(spark):
    assert _one(spark, st.service_seconds(F.col("t")), t="5:32:00") == 5 * 3600 + 32 * 60
    assert _one(spark, st.service_seconds(F.col("t")), t="27:10:05") == 27 * 3600 + 10 * 60 + 5
    assert _one(spark, st.service_seconds(F.col("t")), t="") is None
    assert _one(spark, st.service_seconds(F.col("t")), t="12:75:00") is None


def test_impossible_board_date_is_null(spark):
    assert _one(spark, st.board_timestamp(F.col("d")), d="25/03/2024 25:61") is None


def test_delays_across_midnight(spark):
    # (scheduled board time, observed board time, expected delay), both put in service time first
    cases = [
        ("14/10/2023 23:40", "15/10/2023 00:25", 45 * 60),
        ("15/10/2023 02:50", "15/10/2023 02:35", -15 * 60),
        ("31/12/2023 23:58", "01/01/2024 01:03", 65 * 60),
        ("01/01/2024 00:10", "31/12/2023 23:55", -15 * 60),
        ("14/10/2023 07:05", "14/10/2023 07:05", 0),
    ]
    for sched, real, want in cases:
        delay = st.service_seconds_of(st.board_timestamp(F.lit(real))) - st.service_seconds_of(
            st.board_timestamp(F.lit(sched))
        )
        assert _one(spark, delay, x="1") == want, (sched, real)


def test_keys(spark):
    assert _one(spark, st.train_num_of_trip(F.col("t")), t="XYZSN300418F02002-3_511") == "300418"
    assert _one(spark, st.station_of_stop(F.col("s")), s="StopPoint:XYZ8100200") == "8100200"
    assert _one(spark, st.station7(F.col("c")), c="81002003") == "8100200"
    assert _one(spark, st.station7(F.col("c")), c="8100200") == "8100200"
    assert _one(spark, st.station7(F.col("c")), c="810020") is None


def test_grid_points_bounded(spark):
    v = _one(spark, st.grid_points(F.lit(100), F.lit(3700), 0, 86340, 1800), x="1")
    assert v == [1800, 3600]
    assert _one(spark, st.grid_points(F.lit(100), F.lit(200), 0, 86340, 1800), x="1") == []


def test_local_wall_clock_and_epoch(spark):
    # 2024-03-31 01:30 UTC is 03:30 in Paris (after the spring-forward jump)
    v = _one(spark, st.to_local_wall_clock(F.lit("2024-03-31 01:30:00").cast("timestamp_ntz")), x="1")
    assert v == dt.datetime(2024, 3, 31, 3, 30)
    v = _one(spark, st.to_local_wall_clock(F.lit("2024-01-08 07:00:00").cast("timestamp_ntz")), x="1")
    assert v == dt.datetime(2024, 1, 8, 8, 0)
    assert _one(spark, st.epoch_seconds(F.lit("2024-01-08").cast("date"), F.lit(91800)), x="1") == 1704672000 + 91800


def test_format_and_day_keys(spark):
    assert _one(spark, st.format_service_time(F.lit(94620)), x="1") == "26:17:00"
    assert _one(spark, st.day_train_num(F.lit("2024-01-05").cast("date"), F.lit("012345")), x="1") == "20240105_012345"
    assert _one(spark, st.business_day(F.lit("2024-01-06").cast("date")), x="1") is False


def test_grid_points_need_both_bounds(spark):
    null = F.lit(None).cast("int")
    assert _one(spark, st.grid_points(null, F.lit(3700), 0, 86340, 1800), x="1") == []
    assert _one(spark, st.grid_points(F.lit(100), null, 0, 86340, 1800), x="1") == []
