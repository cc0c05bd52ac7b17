"""Disruptions and knock-on delays on small hand-made stop events."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from delaycast.operators import traffic
from delaycast.plans import traffic_jobs
from delaycast.plans.inputs import Inputs


def stop_events(spark, rows):
    """(line, day, trip, sequence, station, scheduled_sec, delay)"""
    se = spark.createDataFrame(rows, "line string, day string, trip_id string, stop_sequence int, station_id string, scheduled_sec int, delay long")
    return se.withColumn("service_date", F.to_date("day")).withColumn(
        "observed_ts", F.timestamp_add("SECOND", (F.col("scheduled_sec") + F.col("delay")).cast("int"), F.col("service_date").cast("timestamp_ntz"))
    )


def test_a_disruption_lasts_over_midnight_and_ends_after_a_gap(spark):
    rows = [
        ("A", "2024-01-08", "t1", 1, "s2", 85000, 1000), ("A", "2024-01-08", "t2", 1, "s1", 85000, 1000),
        ("A", "2024-01-09", "t1", 1, "s3", 200, 600),  # 1200 s later, on the next service day
        ("A", "2024-01-09", "t1", 2, "s3", 1401, 600),  # 1201 s later
        ("A", "2024-01-09", "t3", 1, "s9", 900, 599), (None, "2024-01-09", "t4", 1, None, 900, 700), ("A", "2024-01-09", "t5", 1, "s1", 900, None),
    ]
    got = {(r.line, str(r.begin_ts)): (str(r.end_ts), r.n_stops, r.n_trips, r.max_delay, r.first_stations) for r in traffic.line_disruptions(stop_events(spark, rows)).collect()}
    assert got == {
        ("A", "2024-01-08 23:53:20"): ("2024-01-09 00:13:20", 3, 3, 1000, ["s1", "s2"]),
        ("A", "2024-01-09 00:33:21"): ("2024-01-09 00:33:21", 1, 1, 600, ["s3"]),
        (None, "2024-01-09 00:26:40"): ("2024-01-09 00:26:40", 1, 1, 700, []),
    }


def test_a_train_is_compared_with_the_last_other_train_ahead(spark):
    def run(trip, at, first, second, sequence=1):
        return [("A", "2024-01-08", trip, sequence, "x", at, first), ("A", "2024-01-08", trip, sequence + 1, "y", at + 60, second)]

    rows = run("t1", 0, 0, 30) + run("t2", 600, 0, 50) + run("t2", 700, 0, 10, 5)  # t2 passes twice: its own first run isn't ahead of it
    rows += run("t3", 700, 0, None) + run("t4", 1900, 0, 5) + run("t5", 5000, 0, 5)  # t3's gain is unknown, but t2 wins the tie ahead of t4
    r, = traffic.section_blocking(stop_events(spark, rows)).collect()
    assert (r.from_station, r.to_station, r.n, r.n_behind_late, r.gain_behind_late, r.gain_behind_other) == ("x", "y", 3, 3, (50 + 10 + 5) / 3, None)
    assert r.blocking is None


def earliest(trips, start, at):
    """Arrivals from one station, by trying all trains again until nothing improves."""
    best, before = {start: at}, None
    while best != before:
        before = dict(best)
        for stops in trips.values():
            aboard = False
            for station, sec in stops:
                if aboard and sec < best.get(station, 10**9):
                    best[station] = sec
                aboard = aboard or best.get(station, 10**9) <= sec
    return {s: t for s, t in best.items() if s != start}


def by_hand(rows, at):
    """``rows`` (trip, sequence, station, scheduled, delay) to {(from, to): [planned, actual]}."""
    planned, actual = defaultdict(list), defaultdict(list)
    late, last = {}, {}
    for trip, _, station, sec, delay in sorted(rows, key=lambda r: r[:2]):
        if delay is not None and -3000 <= delay <= 10000:
            late[trip] = delay
        a, b = last.get(trip, (0, -10**9))
        last[trip] = max(a, sec), max(b, sec + late.get(trip, 0))
        planned[trip].append((station, last[trip][0]))
        actual[trip].append((station, last[trip][1]))
    out = defaultdict(lambda: [None, None])
    for i, trips in enumerate((planned, actual)):
        for start in {r[2] for r in rows}:
            for to, sec in earliest(trips, start, at).items():
                out[start, to][i] = sec
    return dict(out)


def test_travel_times_with_changes_and_missed_trains(spark):
    rows = [("t1", 1, "a", 100, 0), ("t1", 2, "b", 200, 50), ("t1", 3, "c", 300, None), ("t2", 1, "b", 240, 0), ("t2", 2, "d", 250, 0),
            ("t3", 1, "b", 400, 20000), ("t3", 2, "d", 390, None), ("t4", 1, "a", 99, 5), ("t4", 2, "e", 500, -450)]
    se = stop_events(spark, [("L", "2024-01-08", *r) for r in rows])
    got = {(r.from_station, r.to_station): [r.planned_sec, r.actual_sec] for r in traffic.travel_times(se, 100).collect()}
    assert got == by_hand(rows, 100)
    assert got["a", "d"] == [250, 400] and got["a", "c"] == [300, 350] and got["a", "e"] == [None, 104]


def test_only_trains_that_none_beats_are_tried(spark):
    # 200 trains within 40 seconds; every second one takes longer
    rows = [("L", "2024-01-08", f"t{i}", s, "abc"[s], 100 + i % 5 * 10 + s * (60 if i % 2 else 90), None) for i in range(200) for s in range(3)]
    rides = traffic.direct_rides(traffic.running_times(stop_events(spark, rows))).collect()
    got = {(r.kind, r.station_id, r.to_station): (r.leaves, r.arrives) for r in rides}
    five = range(0, 50, 10)
    want = {("a", "b"): ([100 + i for i in five], [160 + i for i in five]), ("a", "c"): ([100 + i for i in five], [220 + i for i in five]),
            ("b", "c"): ([160 + i for i in five] + [210, 220, 230], [220 + i for i in five] + [300, 310, 320])}
    assert len(rides) == 6 and got == {(kind, *route): times for kind in ("planned", "actual") for route, times in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_travel_times_of_a_day(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    inp = Inputs(spark, root)
    rows = inp.stop_events(inp.day()).where("scheduled_sec IS NOT NULL").select("trip_id", "stop_sequence", "station_id", "scheduled_sec", "delay").collect()
    got = {(r.from_station, r.to_station): [r.planned_sec, r.actual_sec] for r in traffic_jobs.travel_times(spark, root).collect()}
    assert got and got == by_hand([tuple(r) for r in rows], 28800)
