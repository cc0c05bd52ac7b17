"""Shared SQL building blocks for the reference queries the tests run in DuckDB.

Each job module states what its query returns as a standalone SQL constant
over the raw tables (registered as views under their table names).  These
fragments spell out, once, the merged timetable, the running services, the
final departures and the stop events the constants build on.
"""

from __future__ import annotations


def secs(x: str) -> str:
    """SQL for service seconds of an ``H:MM:SS`` text column (null when unparseable)."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{1,3}}:[0-5]\\d:[0-5]\\d') THEN "
        f"CAST(split_part({t}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({t}, ':', 2) AS INTEGER) * 60 "
        f"+ CAST(split_part({t}, ':', 3) AS INTEGER) END)"
    )


def ymd(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '\\d{{8}}') THEN CAST(try_strptime(trim({x}), '%Y%m%d') AS DATE) END)"


def merged(table: str, key: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY feed_date DESC) AS _rn "
        f"FROM {table}) WHERE _rn = 1"
    )


# Merged, typed timetable as common table expressions.
TIMETABLE_CTES = f"""
m_agency AS ({merged('gtfs_agency', 'agency_id')}),
m_routes AS (SELECT *, route_short_name AS line FROM ({merged('gtfs_routes', 'route_id')})),
m_stops AS ({merged('gtfs_stops', 'stop_id')}),
m_calendar AS (
  SELECT service_id, {ymd('start_date')} AS start_date, {ymd('end_date')} AS end_date,
         [trim(monday) = '1', trim(tuesday) = '1', trim(wednesday) = '1', trim(thursday) = '1',
          trim(friday) = '1', trim(saturday) = '1', trim(sunday) = '1'] AS flags
  FROM ({merged('gtfs_calendar', 'service_id')})),
m_calendar_dates AS (
  SELECT service_id, {ymd('date')} AS date, TRY_CAST(exception_type AS INTEGER) AS exception_type
  FROM ({merged('gtfs_calendar_dates', 'service_id, date, exception_type')})),
m_trips AS (
  SELECT trip_id, route_id, service_id, trip_headsign, TRY_CAST(direction_id AS INTEGER) AS direction_id,
         substr(trip_id, 6, 6) AS train_num
  FROM ({merged('gtfs_trips', 'trip_id')})),
m_stop_times AS (
  SELECT trip_id, stop_id, TRY_CAST(stop_sequence AS INTEGER) AS stop_sequence,
         {secs('arrival_time')} AS arrival_sec, {secs('departure_time')} AS departure_sec
  FROM ({merged('gtfs_stop_times', 'trip_id, stop_sequence')}))
"""

# Days the departure log covers.
LOG_DAYS_CTE = f"""
log_days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS service_date
  FROM (SELECT {ymd('expected_passage_day')} AS d FROM departure_log) WHERE d IS NOT NULL),
first_day AS (SELECT min(service_date) AS service_date FROM log_days)
"""

# Services running on each day of the merged calendar (weekday flags on).
RUNS_CTE = """
cal_days AS (
  SELECT service_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS service_date, flags
  FROM m_calendar WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
runs_all AS (
  (SELECT service_date, service_id FROM cal_days WHERE flags[isodow(service_date)]
   UNION
   SELECT date AS service_date, service_id FROM m_calendar_dates
   WHERE exception_type = 1 AND date IS NOT NULL AND service_id IN (SELECT service_id FROM m_calendar WHERE start_date IS NOT NULL AND end_date IS NOT NULL))
  EXCEPT
  SELECT date, service_id FROM m_calendar_dates WHERE exception_type = 2 AND date IS NOT NULL)
"""

# Final departure per (station_id, day_train_num).
FINAL_CTE = f"""
typed_log AS (
  SELECT station_id, day_train_num, station_8d, train_num,
         {ymd('expected_passage_day')} AS service_date,
         {secs('expected_passage_time')} AS expected_sec,
         CASE WHEN regexp_full_match(trim(date), '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
              THEN try_strptime(trim(date), '%d/%m/%Y %H:%M') END AS expected_ts,
         CASE WHEN {secs('request_time')} < 86400 THEN
              CAST({ymd('request_day')} AS TIMESTAMP) + to_seconds({secs('request_time')}) END AS request_ts,
         TRY_CAST(data_freshness AS BIGINT) AS data_freshness,
         CASE WHEN lower(trim(miss)) <> 'nan' THEN miss END AS mission,
         term AS terminus, etat AS status
  FROM departure_log),
final AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, day_train_num
                                 ORDER BY request_ts DESC NULLS LAST, expected_ts DESC NULLS LAST,
                                          station_8d DESC, train_num DESC, service_date DESC, expected_sec DESC,
                                          data_freshness DESC, mission DESC, terminus DESC, status DESC) AS _rn,
           count(*) OVER (PARTITION BY station_id, day_train_num) AS n_writes
    FROM typed_log) WHERE _rn = 1)
"""


def stop_events_cte(days_cte: str = "log_days") -> str:
    """Stop events over the days of ``days_cte`` (a CTE with a service_date column)."""
    return f"""
runs AS (SELECT * FROM runs_all WHERE service_date IN (SELECT service_date FROM {days_cte})),
sched AS (
  SELECT r.service_date, st.trip_id, st.stop_id, s.stop_name, right(st.stop_id, 7) AS station_id, t.train_num,
         ro.line, t.direction_id, st.stop_sequence, st.departure_sec AS scheduled_sec, t.route_id, t.service_id,
         t.trip_headsign, ro.route_long_name
  FROM m_stop_times st JOIN m_trips t USING (trip_id) JOIN runs r ON r.service_id = t.service_id
  LEFT JOIN m_routes ro ON ro.route_id = t.route_id LEFT JOIN m_stops s ON s.stop_id = st.stop_id),
se AS (
  SELECT sc.*, f.expected_sec AS observed_sec, f.expected_ts, f.mission, f.terminus, f.status, f.data_freshness,
         f.station_id IS NOT NULL AS found,
         CAST(sc.service_date AS TIMESTAMP) + to_seconds(sc.scheduled_sec) AS scheduled_ts,
         CAST(sc.service_date AS TIMESTAMP) + to_seconds(f.expected_sec) AS observed_ts,
         CAST(f.expected_sec - sc.scheduled_sec AS BIGINT) AS delay,
         isodow(sc.service_date) <= 5 AS business_day,
         CAST(count(*) OVER (PARTITION BY sc.service_date, sc.trip_id) AS INTEGER) AS trip_stop_count
  FROM sched sc LEFT JOIN final f
    ON f.service_date = sc.service_date AND f.station_id = sc.station_id AND f.train_num = sc.train_num)
"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


# Stop events of every day the log covers.
ALL_STOP_EVENTS = with_ctes(TIMETABLE_CTES, LOG_DAYS_CTE, RUNS_CTE, FINAL_CTE, stop_events_cte("log_days"))
# Stop events of the first day the log covers.
FIRST_DAY_STOP_EVENTS = with_ctes(TIMETABLE_CTES, LOG_DAYS_CTE, RUNS_CTE, FINAL_CTE, stop_events_cte("first_day"))
