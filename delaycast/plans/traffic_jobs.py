"""Jobs on how trains and delays move through the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaycast.operators import traffic
from delaycast.plans.inputs import DEFAULT_INSTANT, Inputs
from delaycast.plans.sql_common import ALL_STOP_EVENTS, FINAL_CTE, RUNS_CTE, TIMETABLE_CTES, with_ctes
from delaycast.session import ensure_checkpoint_dir, scratch_path
from delaycast.sources import store


def match_departures(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Link every final departure to its timetable stop, store the result by service day and say why others have none."""
    inp = Inputs(spark, root)
    matched = traffic.match_departures(inp.timetable, inp.final)
    return store.replace_days(matched, out_path or scratch_path(spark, "matched_departures"), lambda t: t, "station_id")


MATCH_DEPARTURES_SQL = with_ctes(TIMETABLE_CTES, RUNS_CTE, FINAL_CTE) + """,
st AS (
  SELECT r.service_date, s.trip_id, s.stop_sequence, right(s.stop_id, 7) AS station_id, t.train_num,
         CAST(r.service_date AS TIMESTAMP) + to_seconds(s.departure_sec) AS scheduled_ts
  FROM m_stop_times s JOIN m_trips t USING (trip_id) JOIN runs_all r USING (service_id)),
near AS (
  SELECT f.station_id, f.day_train_num, f.expected_ts, f.train_num, f.service_date AS board_day, st.service_date, st.trip_id, st.stop_sequence, st.scheduled_ts,
         row_number() OVER (PARTITION BY f.station_id, f.day_train_num
           ORDER BY abs(date_diff('second', st.scheduled_ts, f.expected_ts)) NULLS LAST, st.trip_id, st.stop_sequence) AS rn
  FROM final f LEFT JOIN st ON st.station_id = f.station_id AND st.train_num = f.train_num
    AND abs(date_diff('second', st.scheduled_ts, f.expected_ts)) < 43200)
SELECT station_id, day_train_num, expected_ts, service_date, trip_id, stop_sequence, scheduled_ts,
       date_diff('second', scheduled_ts, expected_ts) AS delay,
       CASE WHEN trip_id IS NOT NULL THEN NULL
            WHEN (board_day, train_num) IN (SELECT (service_date, t.train_num) FROM runs_all JOIN m_trips t USING (service_id)) THEN 'station'
            WHEN train_num IN (SELECT train_num FROM m_trips WHERE train_num IS NOT NULL) THEN 'day' ELSE 'number' END AS reason
FROM near WHERE rn = 1
"""


def line_disruptions(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                     threshold: int = 600, max_gap: int = 1200) -> DataFrame:
    """From when to when each line's trains ran late without a break, how many were hit and where it began."""
    inp = Inputs(spark, root)
    return traffic.line_disruptions(inp.stop_events(inp.days(start, end), reused=True), threshold, max_gap)


LINE_DISRUPTIONS_SQL = ALL_STOP_EVENTS + """,
late AS (SELECT * FROM se WHERE delay >= 600),
b AS (SELECT *, CASE WHEN date_diff('second', lag(observed_ts) OVER (PARTITION BY line ORDER BY observed_ts), observed_ts) <= 1200 THEN 0 ELSE 1 END AS b FROM late),
g AS (SELECT *, sum(b) OVER (PARTITION BY line ORDER BY observed_ts) AS g FROM b),
f AS (SELECT *, min(observed_ts) OVER (PARTITION BY line, g) AS begin_ts FROM g)
SELECT line, begin_ts, max(observed_ts) AS end_ts, count(*) AS n_stops, count(DISTINCT (service_date, trip_id)) AS n_trips, max(delay) AS max_delay,
       list_sort(list_distinct(list(station_id) FILTER (WHERE observed_ts = begin_ts))) AS first_stations
FROM f GROUP BY line, begin_ts
"""


def section_blocking(spark: SparkSession, root: str, start: str | None = None, end: str | None = None, max_headway: int = 1200) -> DataFrame:
    """How strongly each section between two stations passes delay on to the next train."""
    inp = Inputs(spark, root)
    return traffic.section_blocking(inp.stop_events(inp.days(start, end)), max_headway)


SECTION_BLOCKING_SQL = ALL_STOP_EVENTS + """,
k AS (SELECT *, CASE WHEN delay BETWEEN -3000 AND 10000 THEN delay END AS d FROM se),
p AS (SELECT a.service_date, a.trip_id, a.stop_sequence, a.scheduled_sec, a.station_id AS f, b.station_id AS t, b.d - a.d AS gain
      FROM k a JOIN k b ON b.service_date = a.service_date AND b.trip_id = a.trip_id AND b.stop_sequence = a.stop_sequence + 1),
h AS (SELECT p.*, q.gain AS ahead, row_number() OVER (PARTITION BY p.service_date, p.trip_id, p.stop_sequence
                                                      ORDER BY q.scheduled_sec DESC, q.trip_id, q.stop_sequence) AS rn
      FROM p JOIN p q ON q.service_date = p.service_date AND q.f = p.f AND q.t = p.t AND q.trip_id <> p.trip_id
        AND q.scheduled_sec BETWEEN p.scheduled_sec - 1200 AND p.scheduled_sec - 1)
SELECT f AS from_station, t AS to_station, count(*) AS n, count(*) FILTER (WHERE ahead > 0) AS n_behind_late,
       avg(gain) FILTER (WHERE ahead > 0) AS gain_behind_late, avg(gain) FILTER (WHERE ahead <= 0) AS gain_behind_other,
       avg(gain) FILTER (WHERE ahead > 0) - avg(gain) FILTER (WHERE ahead <= 0) AS blocking
FROM h WHERE rn = 1 AND gain IS NOT NULL AND ahead IS NOT NULL GROUP BY f, t
"""


def travel_times(spark: SparkSession, root: str, day: str | None = None, instant: int = DEFAULT_INSTANT) -> DataFrame:
    """How early one gets from every station to every other on a day, by the timetable and as the trains really ran."""
    ensure_checkpoint_dir(spark)
    inp = Inputs(spark, root)
    return traffic.travel_times(inp.stop_events(inp.day(day)), instant)
