"""delaycast: suburban-rail delay analytics on Spark.

Loads GTFS timetables and realtime departure data, matches scheduled stops to
observed ones across service days that run past midnight, replays the network
at any instant to build feature matrices, trains per-line delay models and
reports on delays, traffic and data coverage.  Every operator is a function
from DataFrames to DataFrames; the jobs in ``delaycast.plans`` wire them to
tables stored as ``<root>/<name>.parquet``.
"""

__all__ = ["session"]
