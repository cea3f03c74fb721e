"""fleetpulse: bus fleet tracking on Spark.

The library turns raw position reports of a bus fleet into the answer to one
question, "where is every bus now?", and serves that answer to maps:

* ``functions``  column expressions: CSV field typing, JSON payload codecs,
  Web Mercator pixels and grid cells.
* ``operators``  ``DataFrame -> DataFrame`` steps: ping ingest and quarantine,
  message de-duplication and re-keying, latest value per key, serving-table
  upserts, position feeds, viewports and density clusters.
* ``sources`` / ``sinks``  table readers, raw ping-file scans, and atomic,
  versioned table writes.
* ``plans``  the batch jobs, one function per job taking ``(spark, base_dir)``.
* ``streaming``  the same work as Structured Streaming services with
  checkpoints, exactly-once sinks and restarts.
"""

__version__ = "0.1.0"
