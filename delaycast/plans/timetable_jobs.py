"""Timetable jobs: services, trips and stop times of the merged timetable.

Each job takes ``(spark, root)`` plus its parameters and returns a DataFrame.
Without explicit days they cover the service days the departure log spans.
``timetable`` names a stored timetable to read instead of merging the raw feeds.
The ``*_SQL`` constants state each default result in DuckDB SQL for tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import schedule, timetable_changes as tc
from delaycast.plans.inputs import DEFAULT_INSTANT, Inputs
from delaycast.plans.sql_common import LOG_DAYS_CTE, RUNS_CTE, TIMETABLE_CTES, secs, with_ctes, ymd
from delaycast.session import scratch_path
from delaycast.sources import gtfs
from delaycast.sources.timetable_store import StoredTimetable, store_timetable


def services_on_day(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                    weekday_flags: bool = True,
                    timetable: str | None = None) -> DataFrame:
    """Which services run on each day of a range, from weekly patterns and dated exceptions."""
    inp = Inputs(spark, root, timetable=timetable)
    return schedule.services_on_days(inp.timetable, inp.days(start, end), weekday_flags)


SERVICES_ON_DAY_SQL = with_ctes(TIMETABLE_CTES, LOG_DAYS_CTE, RUNS_CTE) + """
SELECT service_date, service_id FROM runs_all WHERE service_date IN (SELECT service_date FROM log_days)
"""


def trips_on_day(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                 timetable: str | None = None) -> DataFrame:
    """Trips running on each day with first and last scheduled departures and stop count."""
    inp = Inputs(spark, root, timetable=timetable)
    return schedule.trips_on_days(inp.timetable, inp.days(start, end))


_TRIPS_ON_DAY_CTE = """
bounds AS (
  SELECT trip_id, arg_min(departure_sec, stop_sequence) AS first_sec, arg_max(departure_sec, stop_sequence) AS last_sec,
         CAST(count(*) AS INTEGER) AS n_stops
  FROM m_stop_times GROUP BY trip_id),
tod AS (
  SELECT r.service_date, t.trip_id, t.train_num, ro.line, b.first_sec, b.last_sec, b.n_stops
  FROM m_trips t JOIN runs_all r ON r.service_id = t.service_id JOIN bounds b ON b.trip_id = t.trip_id
  LEFT JOIN m_routes ro ON ro.route_id = t.route_id
  WHERE r.service_date IN (SELECT service_date FROM log_days))
"""

TRIPS_ON_DAY_SQL = with_ctes(TIMETABLE_CTES, LOG_DAYS_CTE, RUNS_CTE, _TRIPS_ON_DAY_CTE) + """
SELECT * FROM tod
"""


def active_trips(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                 instant: int = DEFAULT_INSTANT, mode: str = "both",
                 timetable: str | None = None) -> DataFrame:
    """Trips under way at an instant on each day: begun at their first stop, not past their last."""
    inp = Inputs(spark, root, timetable=timetable)
    return schedule.active_trips(schedule.trips_on_days(inp.timetable, inp.days(start, end)), instant, mode)


ACTIVE_TRIPS_SQL = with_ctes(TIMETABLE_CTES, LOG_DAYS_CTE, RUNS_CTE, _TRIPS_ON_DAY_CTE) + f"""
SELECT service_date, trip_id, line, first_sec, last_sec FROM tod
WHERE first_sec <= {DEFAULT_INSTANT} AND last_sec >= {DEFAULT_INSTANT}
"""


def stoptimes_of_active_trips(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                              instant: int = DEFAULT_INSTANT,
                              timetable: str | None = None) -> DataFrame:
    """All stop times, past and future, of the trips under way at an instant."""
    inp = Inputs(spark, root, timetable=timetable)
    tt = inp.timetable
    act = schedule.active_trips(schedule.trips_on_days(tt, inp.days(start, end)), instant, "both")
    return schedule.stoptimes_of_trips(tt, act)


STOPTIMES_OF_ACTIVE_TRIPS_SQL = with_ctes(TIMETABLE_CTES, LOG_DAYS_CTE, RUNS_CTE, _TRIPS_ON_DAY_CTE) + f"""
SELECT a.service_date, a.trip_id, st.stop_sequence, st.stop_id, st.departure_sec
FROM tod a JOIN m_stop_times st USING (trip_id)
WHERE a.first_sec <= {DEFAULT_INSTANT} AND a.last_sec >= {DEFAULT_INSTANT}
"""


def schedule_counts(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                    step_min: int = 30,
                    timetable: str | None = None) -> DataFrame:
    """Trips under way per line and network-wide at each grid instant of each day (zeros kept)."""
    inp = Inputs(spark, root, timetable=timetable)
    return schedule.active_trip_counts(schedule.trips_on_days(inp.timetable, inp.days(start, end)), step_min * 60)


SCHEDULE_COUNTS_SQL = with_ctes(TIMETABLE_CTES, LOG_DAYS_CTE, RUNS_CTE, _TRIPS_ON_DAY_CTE) + """,
grid AS (SELECT unnest(generate_series(0, 97199, 1800)) AS snapshot_sec),
keys AS (SELECT DISTINCT service_date, line FROM tod WHERE line IS NOT NULL
         UNION SELECT DISTINCT service_date, NULL FROM tod)
SELECT k.service_date, CAST(g.snapshot_sec AS INTEGER) AS snapshot_sec, k.line,
       (SELECT count(*) FROM tod t WHERE t.service_date = k.service_date
          AND (k.line IS NULL OR t.line = k.line) AND t.first_sec <= g.snapshot_sec AND t.last_sec >= g.snapshot_sec) AS active_trips
FROM keys k, grid g
"""


def stoptimes_filter(spark: SparkSession, root: str, line: str | None = None, trip_ids: list[str] | None = None,
                     stop_id: str | None = None, station: str | None = None,
                     departure_lo: int | None = None, departure_hi: int | None = None,
                     timetable: str | None = None) -> DataFrame:
    """Merged stop times selected by optional line, trips, stop, station and departure bounds."""
    inp = Inputs(spark, root, timetable=timetable)
    return schedule.stoptimes_filter(inp.timetable, line, trip_ids, stop_id, station, departure_lo, departure_hi)


STOPTIMES_FILTER_SQL = with_ctes(TIMETABLE_CTES) + """
SELECT st.trip_id, st.stop_sequence, st.stop_id, st.departure_sec, ro.line
FROM m_stop_times st JOIN m_trips t USING (trip_id) LEFT JOIN m_routes ro ON ro.route_id = t.route_id
"""


def line_routes(spark: SparkSession, root: str,
                timetable: str | None = None) -> DataFrame:
    """The network's lines, one route each (smallest route_id), with the operating agency."""
    return schedule.line_routes(Inputs(spark, root, timetable=timetable).timetable)


LINE_ROUTES_SQL = with_ctes(TIMETABLE_CTES) + """
SELECT r.line, r.route_id, r.route_long_name, r.agency_id, a.agency_name FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY route_id) AS rn
  FROM m_routes WHERE agency_id IN (SELECT agency_id FROM m_agency)) r
JOIN m_agency a USING (agency_id) WHERE rn = 1
"""


def line_stations(spark: SparkSession, root: str,
                  timetable: str | None = None) -> DataFrame:
    """Distinct stop points each line's trips serve."""
    return schedule.line_stations(Inputs(spark, root, timetable=timetable).timetable)


LINE_STATIONS_SQL = with_ctes(TIMETABLE_CTES) + """
SELECT DISTINCT ro.line, st.stop_id, s.stop_name, right(st.stop_id, 7) AS station_id
FROM m_stop_times st JOIN m_trips t USING (trip_id) JOIN m_routes ro ON ro.route_id = t.route_id
JOIN m_stops s ON s.stop_id = st.stop_id
WHERE starts_with(st.stop_id, 'StopPoint')
"""


def trip_details(spark: SparkSession, root: str,
                 timetable: str | None = None) -> DataFrame:
    """Every trip complete at every level, with train number, calendar, route, line and agency."""
    return schedule.trip_details(Inputs(spark, root, timetable=timetable).timetable)


TRIP_DETAILS_SQL = with_ctes(TIMETABLE_CTES) + """
SELECT t.trip_id, t.train_num, ro.line, t.route_id, t.service_id, t.direction_id, t.trip_headsign AS headsign,
       ro.agency_id, c.start_date, c.end_date
FROM m_trips t JOIN m_calendar c USING (service_id) JOIN m_routes ro ON ro.route_id = t.route_id
JOIN m_agency a ON a.agency_id = ro.agency_id
"""


def stoptime_details(spark: SparkSession, root: str,
                     timetable: str | None = None) -> DataFrame:
    """Every stop time complete at every level: stop, trip, calendar, route, agency."""
    return schedule.stoptime_details(Inputs(spark, root, timetable=timetable).timetable)


STOPTIME_DETAILS_SQL = with_ctes(TIMETABLE_CTES) + """
SELECT st.trip_id, st.stop_sequence, st.stop_id, s.stop_name, right(st.stop_id, 7) AS station_id, t.train_num,
       st.arrival_sec, st.departure_sec, ro.line, t.service_id, t.direction_id, ro.agency_id
FROM m_stop_times st JOIN m_stops s USING (stop_id) JOIN m_trips t USING (trip_id)
JOIN m_calendar c ON c.service_id = t.service_id JOIN m_routes ro ON ro.route_id = t.route_id
JOIN m_agency a ON a.agency_id = ro.agency_id
"""


def gtfs_feed_check(spark: SparkSession, root: str) -> DataFrame:
    """Per feed download: tables it contains, required tables missing, completeness."""
    return gtfs.feed_check(gtfs.read_raw_feeds(spark, root))


GTFS_FEED_CHECK_SQL = """
WITH found AS (
  SELECT DISTINCT feed_date, 'agency' AS t FROM gtfs_agency UNION SELECT DISTINCT feed_date, 'calendar' FROM gtfs_calendar
  UNION SELECT DISTINCT feed_date, 'calendar_dates' FROM gtfs_calendar_dates UNION SELECT DISTINCT feed_date, 'routes' FROM gtfs_routes
  UNION SELECT DISTINCT feed_date, 'stop_times' FROM gtfs_stop_times UNION SELECT DISTINCT feed_date, 'stops' FROM gtfs_stops
  UNION SELECT DISTINCT feed_date, 'trips' FROM gtfs_trips),
p AS (SELECT feed_date, list_sort(list(t)) AS present FROM found GROUP BY feed_date)
SELECT feed_date, present,
       list_sort(list_filter(['calendar', 'calendar_dates', 'stop_times', 'stops', 'trips'], lambda x: NOT list_contains(present, x))) AS missing,
       len(list_filter(['calendar', 'calendar_dates', 'stop_times', 'stops', 'trips'], lambda x: NOT list_contains(present, x))) = 0 AS complete
FROM p
"""


def station_name_uniqueness(spark: SparkSession, root: str,
                            timetable: str | None = None) -> DataFrame:
    """How many distinct stop ids share each stop name: count, mean, std, min, quartiles, max."""
    from delaycast.operators import reports

    return reports.station_name_uniqueness(Inputs(spark, root, timetable=timetable).timetable.stops)


STATION_NAME_UNIQUENESS_SQL = with_ctes(TIMETABLE_CTES) + """,
k AS (SELECT stop_name, count(DISTINCT stop_id) AS k FROM m_stops GROUP BY stop_name)
SELECT count(*) AS n_names, avg(k) AS mean, stddev_samp(k) AS std, min(k) AS min,
       quantile_cont(k, 0.25) AS q25, quantile_cont(k, 0.5) AS q50, quantile_cont(k, 0.75) AS q75, max(k) AS max
FROM k
"""


def timetable_changes(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Store the timetable as it stood after each feed, and show what each feed changed for the days from its date on.

    The changes are stored by feed below ``base``.
    """
    base = base or scratch_path(spark, "timetable_history")
    out = os.path.join(base, "changes")
    feeds = store_timetable(gtfs.read_raw_feeds(spark, root), base)
    for earlier, feed in zip(feeds, feeds[1:]):
        day = f"{feed[:4]}-{feed[4:6]}-{feed[6:]}"
        found = tc.changes(StoredTimetable(spark, base, earlier), StoredTimetable(spark, base, feed), day)
        found.write.mode("overwrite").parquet(os.path.join(out, f"feed_date={feed}"))
    columns = ["service_date", "line", "trips_old", "trips_new", "n_added", "n_removed", "n_changed"]
    if len(feeds) < 2:
        return spark.createDataFrame([], "feed_date string, service_date date, line string, " + ", ".join(f"{c} bigint" for c in columns[2:]))
    return spark.read.parquet(out).where(F.col("feed_date").isin(feeds[1:])).select(F.col("feed_date").cast("string").alias("feed_date"), *columns)


def _at_each_feed(table: str, key: str) -> str:
    """The merged rows of a table before and after each feed."""
    return (f"SELECT s.v, s.side, x.* FROM sides s JOIN {table} x ON x.feed_date <= s.upto "
            f"QUALIFY row_number() OVER (PARTITION BY s.v, s.side, {key} ORDER BY x.feed_date DESC) = 1")


TIMETABLE_CHANGES_SQL = f"""
WITH feeds AS ({" UNION ".join(f"SELECT feed_date FROM gtfs_{t}" for t in gtfs.GTFS_KEYS)}),
steps AS (SELECT feed_date AS v, lag(feed_date) OVER (ORDER BY feed_date) AS p FROM feeds WHERE feed_date IS NOT NULL),
sides AS (SELECT v, 'old' AS side, p AS upto FROM steps WHERE p IS NOT NULL UNION ALL SELECT v, 'new', v FROM steps WHERE p IS NOT NULL),
t AS ({_at_each_feed("gtfs_trips", "trip_id")}), r AS ({_at_each_feed("gtfs_routes", "route_id")}),
c AS ({_at_each_feed("gtfs_calendar", "service_id")}), e AS ({_at_each_feed("gtfs_calendar_dates", "service_id, date, exception_type")}),
s AS ({_at_each_feed("gtfs_stop_times", "trip_id, stop_sequence")}),
calls AS (SELECT v, side, trip_id, list_sort(list_distinct(list([stop_sequence, stop_id, CAST({secs("departure_time")} AS VARCHAR)]))) AS calls FROM s GROUP BY ALL),
cal AS (SELECT v, side, service_id, {ymd("start_date")} AS lo, {ymd("end_date")} AS hi, [monday, tuesday, wednesday, thursday, friday, saturday, sunday] AS flags FROM c),
regular AS (SELECT v, side, service_id, flags, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM cal WHERE lo <= hi),
ex AS (SELECT v, side, service_id, {ymd("date")} AS d, trim(exception_type) AS kind FROM e),
runs AS ((SELECT v, side, service_id, d FROM regular WHERE trim(flags[isodow(d)]) = '1'
          UNION SELECT v, side, service_id, d FROM ex JOIN cal USING (v, side, service_id) WHERE kind = '1' AND d IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL)
         EXCEPT SELECT v, side, service_id, d FROM ex WHERE kind = '2'),
running AS (SELECT v, side, d, trip_id, r.route_short_name AS line, calls FROM t JOIN runs USING (v, side, service_id)
            LEFT JOIN r USING (v, side, route_id) LEFT JOIN calls USING (v, side, trip_id) WHERE d >= {ymd("v")}),
a AS (SELECT *, true AS here FROM running WHERE side = 'old'), b AS (SELECT *, true AS here FROM running WHERE side = 'new')
SELECT v AS feed_date, d AS service_date, CASE WHEN b.here THEN b.line ELSE a.line END AS line,
       count(a.here) AS trips_old, count(b.here) AS trips_new, count(*) FILTER (WHERE a.here IS NULL) AS n_added,
       count(*) FILTER (WHERE b.here IS NULL) AS n_removed, count(*) FILTER (WHERE a.here AND b.here AND a.calls IS DISTINCT FROM b.calls) AS n_changed
FROM a FULL JOIN b USING (v, d, trip_id) GROUP BY ALL
"""
