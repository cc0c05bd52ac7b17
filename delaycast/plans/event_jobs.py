"""Jobs over stop events: the day matrix, realtime matching and reports.

Stop events join the merged timetable to the final departure of each
(service day, station, train).  Jobs without explicit days cover every day
of the departure log; jobs that answer for one day (their rows carry no
service date) default to the log's first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import events, reports
from delaycast.operators.schedule import restrict_days
from delaycast.plans.inputs import DEFAULT_INSTANT, Inputs
from delaycast.plans.sql_common import ALL_STOP_EVENTS, FIRST_DAY_STOP_EVENTS, FINAL_CTE, with_ctes
from delaycast.session import scratch_path
from delaycast.sources import departures, store


def stop_events(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                out_path: str | None = None) -> DataFrame:
    """Build, store and return the day matrix: every stop event with its final observation."""
    inp = Inputs(spark, root)
    days = inp.days(start, end)
    path = out_path or scratch_path(spark, "stop_events")
    stored = store.replace_days(inp.stop_events(days), path, lambda t: restrict_days(t, days), "trip_id")
    return stored.select(*events.STOP_EVENT_COLUMNS)


STOP_EVENTS_SQL = ALL_STOP_EVENTS + """
SELECT service_date, trip_id, stop_id, stop_name, station_id, train_num, line, direction_id, stop_sequence,
       scheduled_sec, observed_sec, scheduled_ts, observed_ts, delay, mission, data_freshness, business_day,
       trip_stop_count
FROM se
"""


def departures_latest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Compact the departure write log into the current departures table, stored by service day."""
    final = departures.final_departures(Inputs(spark, root).log)
    stored = store.replace_days(final, out_path or scratch_path(spark, "departures"), lambda t: t, "station_id")
    return stored.select(
        "station_id", "day_train_num", "train_num", "service_date", "expected_sec", "expected_ts",
        "request_ts", "data_freshness", "mission", "terminus", "status", "n_writes",
    )


DEPARTURES_LATEST_SQL = with_ctes(FINAL_CTE) + """
SELECT station_id, day_train_num, train_num, service_date, expected_sec, expected_ts, request_ts,
       data_freshness, mission, terminus, status, n_writes
FROM final
"""


def responding_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations present in the departure log with row counts and first/last request instants."""
    typed = departures.typed_log(Inputs(spark, root).log)
    return typed.groupBy("station_8d").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("request_ts").alias("first_request"),
        F.max("request_ts").alias("last_request"),
    ).select("station_8d", F.substring("station_8d", 1, 7).alias("station_id"), "n_rows", "first_request", "last_request")


RESPONDING_STATIONS_SQL = with_ctes(FINAL_CTE) + """
SELECT station_8d, substr(station_8d, 1, 7) AS station_id, count(*) AS n_rows,
       min(request_ts) AS first_request, max(request_ts) AS last_request
FROM typed_log GROUP BY station_8d
"""


JSON_COLUMNS = (
    "station_id", "day_train_num", "train_num", "service_date", "expected_sec", "expected_ts",
    "request_ts", "data_freshness", "mission", "terminus", "status", "n_writes",
)


def json_records_export(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Export current departures of a day range as JSON records (nulls omitted), one file set per service day.

    The returned rows are read back from the written files: key columns and
    the JSON text of each record.
    """
    inp = Inputs(spark, root)
    days = inp.days(start, end)
    rows = restrict_days(departures.final_departures(inp.log), days)
    fields = []
    for c in JSON_COLUMNS:
        if c == "service_date":
            fields.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        elif c.endswith("_ts"):
            # Casting a naive timestamp to text never applies a zone, unlike date_format.
            fields.append(F.regexp_replace(F.col(c).cast("string"), " ", "T").alias(c))
        else:
            fields.append(F.col(c))
    out = rows.select("service_date", F.to_json(F.struct(*fields)).alias("value"))
    path = out_path or scratch_path(spark, "departures_json")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("service_date").text(path)
    back = spark.read.text(path)
    if "service_date" not in back.columns:
        # nothing exported: no service_date partitions to discover
        back = back.withColumn("service_date", F.lit(None).cast("date"))
    back = restrict_days(back.withColumn("service_date", F.col("service_date").cast("date")), days)
    return back.select(
        F.get_json_object("value", "$.station_id").alias("station_id"),
        F.get_json_object("value", "$.day_train_num").alias("day_train_num"),
        F.col("service_date").cast("date").alias("service_date"),
        F.col("value").alias("json"),
    )


def schedule_realtime_join(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each scheduled stop of the days with its final observed departure and a found flag."""
    inp = Inputs(spark, root)
    return events.schedule_realtime_join(inp.timetable, inp.final, inp.days(start, end))


SCHEDULE_REALTIME_JOIN_SQL = ALL_STOP_EVENTS + """
SELECT service_date, trip_id, stop_sequence, station_id, train_num, scheduled_sec, found, observed_sec,
       expected_ts, mission, status
FROM se
"""


def results_nested(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                   realtime_only: bool = False) -> DataFrame:
    """Each stop event as nested entity records: stop time, trip, stop, route, calendar, realtime."""
    inp = Inputs(spark, root)
    return events.results_nested(inp.timetable, inp.final, inp.days(start, end), realtime_only)


RESULTS_NESTED_SQL = ALL_STOP_EVENTS + """
SELECT se.service_date,
       {'trip_id': trip_id, 'stop_id': stop_id, 'stop_sequence': stop_sequence, 'departure_sec': scheduled_sec} AS stop_time,
       {'trip_id': trip_id, 'route_id': route_id, 'service_id': se.service_id, 'direction_id': direction_id,
        'headsign': trip_headsign} AS trip,
       {'stop_id': stop_id, 'stop_name': stop_name, 'station_id': station_id} AS stop,
       {'route_id': route_id, 'line': line, 'route_long_name': route_long_name} AS route,
       {'service_id': se.service_id, 'start_date': c.start_date, 'end_date': c.end_date} AS calendar,
       CASE WHEN found THEN {'expected_ts': expected_ts, 'observed_sec': observed_sec, 'delay': delay,
                             'mission': mission, 'terminus': terminus, 'status': status} END AS realtime
FROM se LEFT JOIN m_calendar c ON c.service_id = se.service_id
"""


def results_flat(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                 realtime_only: bool = False) -> DataFrame:
    """The nested day records flattened to ``Entity_field`` columns."""
    return events.flatten_results(results_nested(spark, root, start, end, realtime_only))


RESULTS_FLAT_SQL = ALL_STOP_EVENTS + """
SELECT se.service_date, trip_id AS StopTime_trip_id, stop_id AS StopTime_stop_id, stop_sequence AS StopTime_stop_sequence,
       scheduled_sec AS StopTime_departure_sec, route_id AS Trip_route_id, se.service_id AS Trip_service_id,
       direction_id AS Trip_direction_id, trip_headsign AS Trip_headsign, stop_name AS Stop_stop_name,
       station_id AS Stop_station_id, line AS Route_line, route_long_name AS Route_route_long_name,
       c.start_date AS Calendar_start_date, c.end_date AS Calendar_end_date,
       CASE WHEN found THEN expected_ts END AS RealTime_expected_ts, observed_sec AS RealTime_observed_sec,
       CASE WHEN found THEN delay END AS RealTime_delay, mission AS RealTime_mission,
       terminus AS RealTime_terminus, status AS RealTime_status
FROM se LEFT JOIN m_calendar c ON c.service_id = se.service_id
"""


def stop_state(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
               instant: int = DEFAULT_INSTANT) -> DataFrame:
    """State of every stop event at an instant: passed by schedule/observation, delay, elapsed seconds."""
    inp = Inputs(spark, root)
    return events.stop_state(inp.stop_events(inp.days(start, end)), instant)


STOP_STATE_SQL = ALL_STOP_EVENTS + f"""
SELECT service_date, trip_id, stop_sequence, scheduled_sec <= {DEFAULT_INSTANT} AS passed_schedule,
       observed_sec <= {DEFAULT_INSTANT} AS passed_realtime, delay,
       CAST({DEFAULT_INSTANT} - scheduled_sec AS INTEGER) AS since_schedule,
       CAST({DEFAULT_INSTANT} - observed_sec AS INTEGER) AS since_observed
FROM se
"""


def previous_stop_delay(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each stop event with the delay and scheduled time of the stop at exactly the previous sequence."""
    inp = Inputs(spark, root)
    return events.previous_stop_delay(inp.stop_events(inp.days(start, end)))


PREVIOUS_STOP_DELAY_SQL = ALL_STOP_EVENTS + """
SELECT a.service_date, a.trip_id, a.stop_sequence, a.delay,
       CASE WHEN b.delay IS NOT NULL THEN b.delay END AS prev_delay,
       CASE WHEN b.delay IS NOT NULL THEN b.scheduled_sec END AS prev_scheduled_sec
FROM se a LEFT JOIN se b ON b.service_date = a.service_date AND b.trip_id = a.trip_id
                        AND b.stop_sequence = a.stop_sequence - 1
"""


def propagate_passed(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                     instant: int = DEFAULT_INSTANT) -> DataFrame:
    """Stops passed at an instant because they, or a later stop of the trip, were observed passed."""
    inp = Inputs(spark, root)
    return events.propagate_passed(inp.stop_events(inp.days(start, end)), instant)


PROPAGATE_PASSED_SQL = ALL_STOP_EVENTS + f"""
SELECT service_date, trip_id, stop_sequence, coalesce(observed_sec <= {DEFAULT_INSTANT}, false) AS observed_passed,
       bool_or(coalesce(observed_sec <= {DEFAULT_INSTANT}, false)) OVER (
         PARTITION BY service_date, trip_id ORDER BY stop_sequence
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS passed
FROM se
"""


def observation_bounds(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                       instant: int = DEFAULT_INSTANT) -> DataFrame:
    """Per trip-day: first and last observed stops and the last stop passed by observation."""
    inp = Inputs(spark, root)
    return events.observation_bounds(inp.stop_events(inp.days(start, end)), instant)


OBSERVATION_BOUNDS_SQL = ALL_STOP_EVENTS + f"""
SELECT service_date, trip_id, CAST(count(*) AS INTEGER) AS n_stops,
       min(stop_sequence) FILTER (WHERE observed_sec IS NOT NULL) AS first_observed_seq,
       max(stop_sequence) FILTER (WHERE observed_sec IS NOT NULL) AS last_observed_seq,
       max(stop_sequence) FILTER (WHERE observed_sec <= {DEFAULT_INSTANT}) AS last_passed_seq
FROM se GROUP BY service_date, trip_id
"""


def realtime_coverage(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Scheduled stops that found an observation, per line, per station and overall, per day."""
    inp = Inputs(spark, root)
    return reports.realtime_coverage(inp.stop_events(inp.days(start, end), reused=True))


REALTIME_COVERAGE_SQL = ALL_STOP_EVENTS + """,
lv AS (
  SELECT service_date, 'line' AS level, line AS value, observed_sec IS NOT NULL AS o FROM se
  UNION ALL SELECT service_date, 'station', station_id, observed_sec IS NOT NULL FROM se
  UNION ALL SELECT service_date, 'all', NULL, observed_sec IS NOT NULL FROM se)
SELECT service_date, level, value, count(*) AS n_scheduled, count(*) FILTER (WHERE o) AS n_observed,
       count(*) FILTER (WHERE o) / count(*) AS ratio
FROM lv GROUP BY service_date, level, value
"""


def missing_observations(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Why scheduled stops found no observation, per service day, line and cause."""
    inp = Inputs(spark, root)
    days = inp.days(start, end)
    return reports.missing_observations(inp.stop_events(days), inp.final_for(days))


MISSING_OBSERVATIONS_SQL = ALL_STOP_EVENTS + """,
m AS (
  SELECT *, min(stop_sequence) FILTER (WHERE observed_sec IS NOT NULL) OVER (PARTITION BY service_date, trip_id) AS lo,
         max(stop_sequence) FILTER (WHERE observed_sec IS NOT NULL) OVER (PARTITION BY service_date, trip_id) AS hi
  FROM se),
c AS (
  SELECT *, CASE WHEN lo IS NULL THEN 'trip'
                 WHEN NOT EXISTS (SELECT 1 FROM final f WHERE f.station_id = m.station_id AND f.service_date = m.service_date) THEN 'station'
                 WHEN stop_sequence < lo THEN 'before' WHEN stop_sequence > hi THEN 'after' ELSE 'gap' END AS cause
  FROM m WHERE observed_sec IS NULL),
a AS (SELECT service_date, line, count(*) AS n FROM se GROUP BY ALL)
SELECT c.service_date, c.line, c.cause, count(*) AS n_missing, count(DISTINCT trip_id) AS n_trips, count(*) / any_value(a.n) AS share
FROM c JOIN a ON a.service_date = c.service_date AND a.line IS NOT DISTINCT FROM c.line GROUP BY c.service_date, c.line, c.cause
"""


def station_hourly_stops(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Scheduled stops per station, service day and hour of scheduled time."""
    inp = Inputs(spark, root)
    return reports.station_hourly_stops(inp.scheduled_stops(inp.days(start, end)))


STATION_HOURLY_STOPS_SQL = ALL_STOP_EVENTS + """
SELECT station_id, service_date, CAST(floor(scheduled_sec / 3600) AS INTEGER) AS hour, count(*) AS n_stops
FROM se WHERE scheduled_sec IS NOT NULL GROUP BY ALL
"""


def peak_stations(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                  q: float = 0.8) -> DataFrame:
    """Busiest stations: peak hourly stops strictly above the q-quantile of all stations' peaks."""
    inp = Inputs(spark, root)
    return reports.peak_stations(reports.station_hourly_stops(inp.scheduled_stops(inp.days(start, end))), q)


PEAK_STATIONS_SQL = ALL_STOP_EVENTS + """,
h AS (SELECT station_id, service_date, floor(scheduled_sec / 3600) AS hour, count(*) AS n FROM se
      WHERE scheduled_sec IS NOT NULL GROUP BY ALL),
p AS (SELECT station_id, max(n) AS peak_stops FROM h GROUP BY station_id),
t AS (SELECT quantile_cont(peak_stops, 0.8) AS threshold FROM p)
SELECT station_id, peak_stops, threshold FROM p, t WHERE peak_stops > threshold
"""


def observed_stops_histogram(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distribution of the number of observed stops per trip-day."""
    inp = Inputs(spark, root)
    return reports.observed_stops_histogram(inp.stop_events(inp.days(start, end), reused=True))


OBSERVED_STOPS_HISTOGRAM_SQL = ALL_STOP_EVENTS + """,
k AS (SELECT service_date, trip_id, count(observed_sec) AS observed_stops FROM se GROUP BY ALL)
SELECT observed_stops, count(*) AS n_trip_days, count(*) / (SELECT count(*) FROM k) AS share
FROM k GROUP BY observed_stops
"""


def delay_profiles(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                   at_sequence: int = 15) -> DataFrame:
    """Delay at each stop sequence of every trip-day with a delay at the chosen sequence."""
    inp = Inputs(spark, root)
    return reports.delay_profiles(inp.stop_events(inp.days(start, end), reused=True), at_sequence)


DELAY_PROFILES_SQL = ALL_STOP_EVENTS + """,
keep AS (SELECT DISTINCT service_date, trip_id FROM se WHERE stop_sequence = 15 AND delay IS NOT NULL),
mx AS (SELECT service_date, trip_id, max(stop_sequence) AS m FROM se JOIN keep USING (service_date, trip_id) GROUP BY ALL),
idx AS (SELECT service_date, trip_id, unnest(range(0, m + 1)) AS i FROM mx)
SELECT idx.service_date, idx.trip_id, list(se.delay ORDER BY idx.i) AS delays
FROM idx LEFT JOIN se ON se.service_date = idx.service_date AND se.trip_id = idx.trip_id AND se.stop_sequence = idx.i
GROUP BY idx.service_date, idx.trip_id
"""


def most_delayed_trips(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                       at_sequence: int = 15, stat: str = "mean", q: float = 0.9) -> DataFrame:
    """Trip-days whose mean (or max) profile delay is above the q-quantile of all profiles."""
    inp = Inputs(spark, root)
    prof = reports.delay_profiles(inp.stop_events(inp.days(start, end), reused=True), at_sequence)
    return reports.most_delayed_trips(prof, stat, q)


MOST_DELAYED_TRIPS_SQL = ALL_STOP_EVENTS + """,
keep AS (SELECT DISTINCT service_date, trip_id FROM se WHERE stop_sequence = 15 AND delay IS NOT NULL),
v AS (SELECT k.service_date, k.trip_id, avg(se.delay) AS value
      FROM keep k JOIN se USING (service_date, trip_id) WHERE se.stop_sequence >= 0 GROUP BY ALL),
t AS (SELECT quantile_cont(value, 0.9) AS threshold FROM v)
SELECT service_date, trip_id, value, threshold FROM v, t WHERE value > threshold
"""


def delay_by_hour_line(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Average observed delay per scheduled hour and line."""
    inp = Inputs(spark, root)
    return reports.delay_by_hour_line(inp.stop_events(inp.days(start, end)))


DELAY_BY_HOUR_LINE_SQL = ALL_STOP_EVENTS + """
SELECT CAST(floor(scheduled_sec / 3600) AS INTEGER) AS hour, line, avg(delay) AS mean_delay, count(*) AS n
FROM se WHERE delay IS NOT NULL GROUP BY ALL
"""


def delay_by_hour_weekday(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Average observed delay per scheduled hour and weekday of the service day (Monday = 0)."""
    inp = Inputs(spark, root)
    return reports.delay_by_hour_weekday(inp.stop_events(inp.days(start, end)))


DELAY_BY_HOUR_WEEKDAY_SQL = ALL_STOP_EVENTS + """
SELECT CAST(floor(scheduled_sec / 3600) AS INTEGER) AS hour, CAST(isodow(service_date) - 1 AS INTEGER) AS weekday,
       avg(delay) AS mean_delay, count(*) AS n
FROM se WHERE delay IS NOT NULL GROUP BY ALL
"""


def line_delay_percentiles(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of observed delay per line and service day."""
    inp = Inputs(spark, root)
    return reports.line_delay_percentiles(inp.stop_events(inp.days(start, end)))


def timetable_matrix(spark: SparkSession, root: str, day: str | None = None, line: str | None = None) -> DataFrame:
    """Each trip's scheduled epoch seconds at each stop, one row per trip, for a line and day."""
    inp = Inputs(spark, root)
    return reports.timetable_matrix(inp.scheduled_stops(inp.day(day)), line)


TIMETABLE_MATRIX_SQL = FIRST_DAY_STOP_EVENTS + """,
f AS (SELECT service_date, trip_id, stop_id, arg_min(scheduled_sec, stop_sequence) AS s FROM se GROUP BY ALL)
SELECT trip_id, map_from_entries(list((stop_id, CAST(epoch(service_date) AS BIGINT) + s))) AS times
FROM f GROUP BY service_date, trip_id
"""


def trip_trajectories(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Each trip of a day as begin, end, line and its stops sorted by scheduled time."""
    inp = Inputs(spark, root)
    return reports.trip_trajectories(inp.scheduled_stops(inp.day(day)))


TRIP_TRAJECTORIES_SQL = FIRST_DAY_STOP_EVENTS + """,
x AS (SELECT trip_id, line, stop_id, CAST(epoch(service_date) AS BIGINT) + scheduled_sec AS time FROM se)
SELECT trip_id AS trip, any_value(line) AS line, min(time) AS "begin", max(time) AS "end",
       list({'stop_id': stop_id, 'time': time} ORDER BY time NULLS FIRST, stop_id) AS stops
FROM x GROUP BY trip_id
"""


def route_section(spark: SparkSession, root: str, day: str | None = None, template_trip: str | None = None,
                  min_stops: int = 5, passes_by_all: list[str] | None = None,
                  passes_by_one: list[str] | None = None) -> DataFrame:
    """Trips of a day serving enough stops of a template trip's section (or all/any chosen stops).

    Without a template, the day's trip with the most stops (then smallest id) is used.
    """
    inp = Inputs(spark, root)
    sched = events.scheduled_stops(inp.timetable, inp.day(day))
    if template_trip is None:
        pick = (
            sched.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("trip_id")).limit(1).select("trip_id")
        )
    else:
        pick = spark.createDataFrame([(template_trip,)], "trip_id string")
    template = inp.timetable.stop_times.join(pick, "trip_id").select("stop_id", "stop_sequence")
    return reports.route_section(sched, template, min_stops, passes_by_all, passes_by_one)


ROUTE_SECTION_SQL = FIRST_DAY_STOP_EVENTS + """,
tpl AS (SELECT trip_id FROM se GROUP BY trip_id ORDER BY count(*) DESC, trip_id LIMIT 1),
sec AS (SELECT stop_id, min(pos) AS position FROM (
          SELECT stop_id, row_number() OVER (ORDER BY stop_sequence, stop_id) - 1 AS pos
          FROM m_stop_times WHERE trip_id = (SELECT trip_id FROM tpl)) GROUP BY stop_id),
served AS (SELECT DISTINCT trip_id, stop_id FROM se)
SELECT trip_id, CAST(count(*) AS INTEGER) AS section_stops, list_sort(list(CAST(position AS INTEGER))) AS positions
FROM served JOIN sec USING (stop_id) GROUP BY trip_id HAVING count(*) >= 5
"""


def forecast_accuracy_by_lead(spark: SparkSession, root: str, bucket_sec: int = 300) -> DataFrame:
    """Board forecast error against the final forecast, by forecast lead time (whole departure log)."""
    log = Inputs(spark, root).log
    typed = departures.typed_log(log)
    return reports.forecast_accuracy_by_lead(typed, departures.latest_per_key(typed), bucket_sec)


FORECAST_ACCURACY_BY_LEAD_SQL = with_ctes(FINAL_CTE) + """
SELECT CAST(floor(w.data_freshness / 300) * 300 AS BIGINT) AS lead_bucket_sec, count(*) AS n_writes,
       avg(date_diff('second', w.expected_ts, f.expected_ts)) AS mean_error,
       avg(abs(date_diff('second', w.expected_ts, f.expected_ts))) AS mean_abs_error,
       quantile_cont(abs(date_diff('second', w.expected_ts, f.expected_ts)), 0.9) AS p90_abs_error
FROM typed_log w JOIN final f USING (station_id, day_train_num)
WHERE w.expected_ts IS NOT NULL AND w.data_freshness IS NOT NULL AND f.expected_ts IS NOT NULL
GROUP BY 1
"""


def delay_growth_by_line(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Delay gained or recovered between consecutive stops, per line and scheduled hour."""
    inp = Inputs(spark, root)
    return reports.delay_growth_by_line(inp.stop_events(inp.days(start, end), reused=True))


DELAY_GROWTH_BY_LINE_SQL = ALL_STOP_EVENTS + """
SELECT a.line, CAST(floor(a.scheduled_sec / 3600) AS INTEGER) AS hour, count(*) AS n_pairs,
       avg(a.delay - b.delay) AS mean_growth, avg(CASE WHEN a.delay - b.delay > 0 THEN 1.0 ELSE 0.0 END) AS share_growing
FROM se a JOIN se b ON b.service_date = a.service_date AND b.trip_id = a.trip_id AND b.stop_sequence = a.stop_sequence - 1
WHERE a.delay IS NOT NULL AND b.delay IS NOT NULL
GROUP BY 1, 2
"""
