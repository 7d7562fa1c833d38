"""skyrank: rank the busiest airports in flight-route feeds with Spark.

The package reads raw route feeds (Parquet tables or headerless CSV files),
validates and normalises every record into a nested route, and ranks
airports, airlines, routes and equipment overall, per group and per
event-time or replay-time window, in batch and as Structured Streaming jobs.

Layout:

* ``skyrank.functions`` -- column expressions (field parsing, validation).
* ``skyrank.sources``   -- table, CSV and schema-registry readers.
* ``skyrank.operators`` -- generic DataFrame operators (ranking, windows,
  gap-free row index, sketches, arrival-order analysis).
* ``skyrank.plans``     -- the route analytics built from those pieces.
* ``skyrank.streaming`` -- table replay and the streaming jobs.
* ``skyrank.cli``       -- the batch job and the replayed windowed stream as
  command-line jobs over route files.
"""

__version__ = "0.1.0"
