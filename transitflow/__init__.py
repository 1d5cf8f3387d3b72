"""Transit telemetry analytics on Apache Spark.

Vehicle GPS pings and GTFS-style network tables go in; silver facts (distinct
pings, detected stop arrivals), gold reports (hourly speeds, daily arrivals and
headways, an inferred timetable) and serving queries come out.  Every operator
is a function from DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
