"""Every job with a stated result matches its DuckDB reference query."""

import os

import pytest

import oracle
from delaycast.plans import event_jobs


def test_json_export_round_trip(spark, data_root):
    """Parsing the exported JSON back gives the current departures rows."""
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "sf0.001")
    out = event_jobs.json_records_export(spark, folder)
    schema = ("station_id string, day_train_num string, train_num string, service_date date, expected_sec int, "
              "expected_ts timestamp_ntz, request_ts timestamp_ntz, data_freshness bigint, mission string, "
              "terminus string, status string, n_writes bigint")
    parsed = out.select(F.from_json("json", schema).alias("r")).select("r.*")
    ok, msg = oracle.compare(parsed, oracle.duck(folder), event_jobs.DEPARTURES_LATEST_SQL)
    assert ok, msg
