"""A tiny made-up network written as stored tables, for hand-checked tests."""

from __future__ import annotations

import os

from delaycast.sources.tables import SCHEMAS

DAY = "20240108"  # a Monday
DAY_ISO = "2024-01-08"


def hhmm(h: int, m: int) -> str:
    return f"{h:02d}:{m:02d}:00"


def write_tables(spark, root: str, tables: dict[str, list[dict]]) -> None:
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def worked_example_tables() -> dict[str, list[dict]]:
    """One line, three trips A, B, C over four stops; observed times as in the worked example."""
    feed = "20240101"
    stops = [f"StopPoint:OVT870000{i}" for i in range(1, 5)]
    sched = {"A": [(8, 0), (8, 5), (8, 10), (8, 15)], "B": [(8, 15), (8, 20), (8, 30), (8, 40)],
             "C": [(8, 24), (8, 29), (8, 39), (8, 49)]}
    observed = {"A": [(8, 1), (8, 5), (8, 12), (8, 18)], "B": [(8, 16), (8, 24), (8, 35), (8, 46)],
                "C": [(8, 26), None, None, None]}
    trains = {"A": "100001", "B": "100002", "C": "100003"}
    t = {
        "gtfs_agency": [dict(agency_id="AG", agency_name="Test agency", agency_url="", agency_timezone="Europe/Paris",
                             agency_lang="fr", feed_date=feed)],
        "gtfs_routes": [dict(route_id="R1", agency_id="AG", route_short_name="C", route_long_name="Line C",
                             route_desc="", route_type="2", route_url="", route_color="", route_text_color="",
                             feed_date=feed)],
        "gtfs_stops": [dict(stop_id=s, stop_name=f"Stop {i + 1}", stop_desc="", stop_lat="48.8", stop_lon="2.3",
                            zone_id="", stop_url="", location_type="0", parent_station="", feed_date=feed)
                       for i, s in enumerate(stops)],
        "gtfs_calendar": [dict(service_id="001", monday="1", tuesday="1", wednesday="1", thursday="1", friday="1",
                               saturday="0", sunday="0", start_date="20240101", end_date="20240131", feed_date=feed)],
        "gtfs_calendar_dates": [],
        "gtfs_trips": [], "gtfs_stop_times": [], "departure_log": [],
    }
    for trip, times in sched.items():
        trip_id = f"OVTSN{trains[trip]}F01"
        t["gtfs_trips"].append(dict(trip_id=trip_id, route_id="R1", service_id="001", trip_headsign="MISS",
                                    direction_id="0", block_id="", feed_date=feed))
        for seq, (h, m) in enumerate(times):
            t["gtfs_stop_times"].append(dict(trip_id=trip_id, arrival_time=hhmm(h, m), departure_time=hhmm(h, m),
                                             stop_id=stops[seq], stop_sequence=str(seq), stop_headsign="",
                                             pickup_type="0", drop_off_type="0", feed_date=feed))
            obs = observed[trip][seq]
            if obs is None:
                continue
            station = stops[seq][-7:]
            t["departure_log"].append(dict(
                station_id=station, day_train_num=f"{DAY}_{trains[trip]}", station_8d=station + "0",
                train_num=trains[trip], date=f"08/01/2024 {obs[0]:02d}:{obs[1]:02d}",
                expected_passage_day=DAY, expected_passage_time=hhmm(*obs), request_day=DAY,
                request_time=hhmm(obs[0], obs[1] - 1 if obs[1] else 0), data_freshness="60", miss="MISS",
                term="87000049", etat=None))
    return t
