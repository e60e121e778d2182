"""Jobs and reports over a folder of telemetry tables.

Every public function of ``batch``, ``jobs`` and ``streams`` takes
``(spark, folder)``: the folder holds the Parquet tables
``telemetry_messages``, ``telemetry_bronze``, ``telemetry_silver`` and
``silver_arrivals``. Batch reports return a lazy DataFrame; jobs write to a
lake under the session's shared folder and return what they wrote, read
back. ``gold`` (the gold refresh, full and incremental), ``merge`` (the
deduplicating merge) and ``views`` (SQL access to gold) work on a lake and
serve those jobs as well as production callers.
"""
