"""A stored timetable: any version read back, jobs that read it instead of the raw feeds."""

import os

import pytest
from pyspark.sql import functions as F

from delaycast.plans import model_jobs, timetable_jobs
from delaycast.sources import gtfs
from delaycast.sources.timetable_store import StoredTimetable, store_timetable


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_root, tmp_path_factory):
    root, base = os.path.join(data_root, request.param), str(tmp_path_factory.mktemp("timetable"))
    raw = gtfs.read_raw_feeds(spark, root)
    return root, base, raw, store_timetable(raw, base)


def test_every_version_equals_a_merge_of_its_feeds(spark, stored):
    _, base, raw, feeds = stored
    for feed in [*feeds, None]:
        kept = StoredTimetable(spark, base, feed)
        merged = gtfs.Timetable({t: df if feed is None else df.where(F.col("feed_date") <= feed) for t, df in raw.items()})
        for name in gtfs.GTFS_KEYS:
            a, b = kept.merged(name), merged.merged(name)
            b = b.select(a.columns)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (feed, name)


def test_jobs_read_the_stored_timetable(spark, stored):
    root, base, _, _ = stored
    for job in (timetable_jobs.trips_on_day, timetable_jobs.schedule_counts, timetable_jobs.trip_details):
        from_store, from_feeds = job(spark, root, timetable=base), job(spark, root)
        assert sorted(map(str, from_store.collect())) == sorted(map(str, from_feeds.collect()))
        assert not any("gtfs_" in f for f in from_store.inputFiles())


def test_a_trip_is_predicted_without_the_raw_feeds(spark, stored):
    root, base, _, _ = stored
    files = model_jobs.predict_trip(spark, root, day="2024-03-25", timetable_path=base).inputFiles()
    assert not any("gtfs_" in f or "departure_log" in f for f in files)


def test_counts_of_changes_add_up(spark, stored):
    rows = timetable_jobs.timetable_changes(spark, stored[0]).collect()
    assert rows and all(r.trips_new == r.trips_old + r.n_added - r.n_removed for r in rows)
