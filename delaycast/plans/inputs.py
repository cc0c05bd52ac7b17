"""Loading a data folder and resolving default day selections for the jobs.

Jobs take a folder holding ``<name>.parquet`` tables.  When no days are given,
a job covers the service days its departure log spans (``all_days``), or the
first of them for questions asked about one day (``first_day``).  Both stay
lazy: they are small DataFrames joined into the plan, not values collected on
the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import events
from delaycast.operators.schedule import DaySelection
from delaycast.plans.ingest_jobs import read_departures
from delaycast.sources import departures
from delaycast.sources.gtfs import Timetable
from delaycast.session import ensure_checkpoint_dir
from delaycast.sources.timetable_store import StoredTimetable
from delaycast.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_INSTANT = 8 * 3600


class Inputs:
    """Tables of a folder.

    ``departures`` names the folder of a kept departures table to use instead of
    the write log, ``timetable`` that of a stored timetable instead of the raw feeds.
    """

    def __init__(self, spark: SparkSession, root: str, departures: str | None = None, timetable: str | None = None):
        self.spark = spark
        self.stored_timetable = timetable
        self.root = root
        self.departures = departures

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def timetable(self) -> Timetable:
        if self.stored_timetable is not None:
            return StoredTimetable(self.spark, self.stored_timetable)
        return Timetable.read(self.spark, self.root)

    @cached_property
    def log(self) -> DataFrame:
        return self.table("departure_log")

    @cached_property
    def final(self) -> DataFrame:
        if self.departures is not None:
            return read_departures(self.spark, self.departures)
        return departures.final_departures(self.log)

    def all_days(self) -> DataFrame:
        if self.departures is not None:
            span = self.final.agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi")).where("lo IS NOT NULL")
            return span.select(F.explode(F.sequence("lo", "hi")).alias("service_date"))
        raw = self.spark.read.schema(SCHEMAS["departure_log"]).parquet(table_path(self.root, "departure_log"))
        return departures.log_day_span(raw.select("expected_passage_day"))

    def first_day(self) -> DataFrame:
        return self.all_days().agg(F.min("service_date").alias("service_date"))

    def days(self, start: str | None = None, end: str | None = None) -> DaySelection:
        """An explicit inclusive range, or every day of the log."""
        if start is None and end is None:
            return self.all_days()
        return (start or end, end or start)

    def day(self, day: str | None = None) -> DaySelection:
        """One explicit day, or the first day of the log."""
        if day is None:
            return self.first_day()
        return (day, day)

    def final_for(self, days: DaySelection) -> DataFrame:
        """Final departures; of a stored departures table, only the partitions of an explicit day range."""
        if self.departures is None or not isinstance(days, tuple):
            return self.final
        return self.final.where(F.col("service_date").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))

    def stop_events(self, days: DaySelection, weekday_flags: bool = True, reused: bool = False) -> DataFrame:
        """Stop events of the days; ``reused=True`` when the caller reads them several times.

        A reused frame is checkpointed to the shared checkpoint folder, so each
        branch of the caller's plan reads it instead of re-deriving timetable
        merges and the log compaction, and the lineage is cut there.
        """
        se = events.stop_events(self.timetable, self.final_for(days), days, weekday_flags)
        if reused:
            ensure_checkpoint_dir(self.spark)
            se = se.checkpoint(eager=True)
        return se

    def scheduled_stops(self, days: DaySelection) -> DataFrame:
        """Stop events without observations, for questions that only the timetable answers."""
        return events.scheduled_stops(self.timetable, days)
