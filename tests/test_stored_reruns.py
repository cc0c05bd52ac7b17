"""Jobs that keep their output folder between runs: nothing is lost, doubled or mixed."""

import os

from pyspark.sql import functions as F

from delaycast.plans import event_jobs, ingest_jobs, model_jobs


def test_later_boards_reach_a_kept_departures_table(spark, data_root, tmp_path):
    root, base = os.path.join(data_root, "sf0.001"), str(tmp_path / "boards")
    responses = spark.read.parquet(os.path.join(root, "board_responses.parquet"))
    station = responses.agg(F.min("station_8d")).first()[0]
    ingest_jobs.ingest_boards(spark, responses.where(F.col("station_8d") == station), base)
    first = ingest_jobs.read_departures(spark, base).count()
    ingest_jobs.ingest_boards(spark, responses, base)
    both = sorted(map(tuple, ingest_jobs.read_departures(spark, base).collect()), key=str)
    malformed = spark.read.parquet(base + "/quarantine/malformed").count()
    ingest_jobs.ingest_boards(spark, responses, base)
    assert len(both) > first
    assert sorted(map(tuple, ingest_jobs.read_departures(spark, base).collect()), key=str) == both
    assert spark.read.parquet(base + "/quarantine/malformed").count() == malformed


def test_stop_events_of_another_day_in_one_folder(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "events")
    event_jobs.stop_events(spark, root, "2024-03-25", "2024-03-25", out).count()
    days = event_jobs.stop_events(spark, root, "2024-03-26", "2024-03-26", out).select("service_date").distinct().collect()
    assert [str(r[0]) for r in days] == ["2024-03-26"]
    assert spark.read.parquet(out).select("service_date").distinct().count() == 2


def test_a_day_that_lost_its_labels_is_emptied(spark, data_root, tmp_path):
    root, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "training")
    build = lambda as_of: model_jobs.training_set_build(spark, root, "2024-03-25", "2024-03-25", 60, as_of, out)
    assert build(None).count() > 0
    assert build("2020-01-01 00:00:00").count() == 0
