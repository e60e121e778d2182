"""The fixed schemas of every layer, defined once.

Streams and batch jobs read with these schemas instead of inferring them, so a
scan never has to open files to learn their layout.
"""

from pyspark.sql import types as T

PAYLOAD = T.StructType([
    T.StructField("battery_percent", T.IntegerType()),
    T.StructField("speed_mph", T.DoubleType()),
    T.StructField("odometer_miles", T.DoubleType()),
])

# The JSON envelope of one reading, as producers send it.
ENVELOPE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("ingest_time", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", PAYLOAD),
])

# A broker record, as a topic subscription delivers it.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

BRONZE = ENVELOPE

BRONZE_WITH_RAW = T.StructType(ENVELOPE.fields + [
    T.StructField("raw_json", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
])

SILVER = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("battery_percent", T.IntegerType()),
    T.StructField("speed_mph", T.DoubleType()),
    T.StructField("odometer_miles", T.DoubleType()),
])

VEHICLE_MINUTE = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("minute_ts", T.TimestampType()),
    T.StructField("avg_speed_mph", T.DoubleType()),
    T.StructField("max_speed_mph", T.DoubleType()),
    T.StructField("min_battery_percent", T.IntegerType()),
    T.StructField("event_count", T.LongType()),
])

# Vehicle minutes as stored: the sum and count behind the mean let them be added up.
VEHICLE_MINUTE_STATE = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("minute_ts", T.TimestampType()),
    T.StructField("speed_sum", T.DoubleType()),
    T.StructField("speed_n", T.LongType()),
    T.StructField("max_speed_mph", T.DoubleType()),
    T.StructField("min_battery_percent", T.IntegerType()),
    T.StructField("event_count", T.LongType()),
])

FLEET_MINUTE = T.StructType([
    T.StructField("minute_ts", T.TimestampType()),
    T.StructField("avg_speed_mph_fleet", T.DoubleType()),
    T.StructField("min_battery_percent_fleet", T.IntegerType()),
    T.StructField("total_events", T.LongType()),
])

VEHICLE_WINDOW = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_battery_level", T.DoubleType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("total_events", T.LongType()),
])

FLEET_WINDOW = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("total_vehicles", T.LongType()),
    T.StructField("avg_battery_level", T.DoubleType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("total_events", T.LongType()),
])

SILVER_COLUMNS = [f.name for f in SILVER.fields]
VEHICLE_MINUTE_COLUMNS = [f.name for f in VEHICLE_MINUTE.fields]
FLEET_MINUTE_COLUMNS = [f.name for f in FLEET_MINUTE.fields]
VEHICLE_WINDOW_COLUMNS = [f.name for f in VEHICLE_WINDOW.fields]
FLEET_WINDOW_COLUMNS = [f.name for f in FLEET_WINDOW.fields]
