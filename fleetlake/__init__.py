"""fleetlake: vehicle-telemetry lakehouse jobs on Spark.

Readings travel from a message topic (bronze, decoded JSON envelopes) to typed,
range-checked readings (silver) to per-minute metrics (gold), which dashboards
query. Every step is a plain DataFrame function built on Spark SQL and
Structured Streaming; I/O stays in ``fleetlake.sources`` and the jobs in
``fleetlake.plans`` and ``fleetlake.streaming`` tie the steps together.
"""

__version__ = "0.1.0"
