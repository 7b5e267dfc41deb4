"""starload: turn raw JSON activity logs into a checked star schema and ranked reports on Spark.

Subpackages:

* ``sources``   -- read raw logs and the song catalogue, validate them and stage typed rows.
* ``functions`` -- column expressions shared by every job (time conversion, play keys, byte cuts).
* ``operators`` -- DataFrame -> DataFrame transforms: star tables, quality checks, reports, writers,
  and the listener, catalogue and bike-share analyses.
* ``plans``     -- whole jobs (full refresh, daily run, backfill) and the named queries.
* ``streaming`` -- Structured Streaming jobs over arriving log files.
"""

__version__ = "0.1.0"
