"""Sensor and container telemetry analytics on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   readers for the raw inputs (message log, samples, files, ...)
* ``functions`` column expressions (JSON decoding, byte-level text checks, ...)
* ``operators`` reusable multi-step operators (ordered lag, step-grid metric
  evaluation, latest-per-key merges, page numbering, ...)
* ``plans``     the end-user jobs built from the above
* ``streaming`` Structured Streaming jobs with checkpointed, exactly-once sinks
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
