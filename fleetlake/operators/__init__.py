"""DataFrame -> DataFrame operators.

The narrow steps (decoding, encoding, typing, range and field checks) and
the grouped aggregates work on batch and streaming frames alike. Operators
built on window functions or ordering (deduplication, latest rows, outages,
activity and sessions, top-k, forecasts) are batch operators; the stream
counterparts live in ``fleetlake.streaming``.
"""
