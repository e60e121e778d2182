"""Batch reports: gold aggregates, cleaning steps and dashboard queries.

Each function reads the tables it needs from ``folder`` and returns a lazy
DataFrame. Dashboard reports start from the vehicle- or fleet-minute gold
computed from silver, as the served tables would hold it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import (
    activity,
    charge,
    cleaning,
    corrections,
    dashboards,
    delays,
    drain,
    forecast,
    identity,
    ledger,
    messages as wire,
    metrics,
    outages,
    quality,
)
from fleetlake.plans import tables

# The dashboard's test time range: one UTC day.
DAY_START = datetime(2026, 3, 9, tzinfo=timezone.utc)
DAY_END = datetime(2026, 3, 10, tzinfo=timezone.utc)
CHOSEN_VEHICLES = 3


def _vehicle_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.vehicle_minute_metrics(tables.silver(spark, folder))


def _fleet_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fleet_minute_metrics(tables.silver(spark, folder))


def _day_of_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the charted day. Its bounds are whole minutes, so minutes built from it are complete and the scan skips other days."""
    return dashboards.time_range(tables.silver(spark, folder), DAY_START, DAY_END, "event_ts")


# Gold aggregates ----------------------------------------------------------

def vehicle_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and event minute over all of silver."""
    return _vehicle_minutes(spark, folder)


def fleet_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per event minute over all of silver."""
    return _fleet_minutes(spark, folder)


def vehicle_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and one-minute window over all of silver."""
    return metrics.vehicle_window_metrics(tables.silver(spark, folder))


def fleet_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per one-minute window over all of silver, exact distinct vehicles."""
    return metrics.fleet_window_metrics(tables.silver(spark, folder))


def fleet_hourly_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per one-hour window, vehicles counted over the hour's own rows."""
    return metrics.fleet_window_metrics(tables.silver(spark, folder), "1 hour")


def approx_fleet_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per one-minute window with a sketch-based distinct vehicle count."""
    return metrics.approx_fleet_window_metrics(tables.silver(spark, folder))


def approx_active_vehicles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: approximate active vehicles and exact readings."""
    return metrics.approx_active_vehicles_per_day(tables.silver(spark, folder))


# Cleaned silver and its aggregates ------------------------------------------

def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.require_fields(tables.silver(spark, folder))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_events(tables.silver(spark, folder))


def clean_vehicle_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.vehicle_minute_metrics(cleaning.clean(tables.silver(spark, folder)))


def clean_fleet_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fleet_minute_metrics(cleaning.clean(tables.silver(spark, folder)))


def clean_vehicle_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.vehicle_window_metrics(cleaning.clean(tables.silver(spark, folder)))


def clean_fleet_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fleet_window_metrics(cleaning.clean(tables.silver(spark, folder)))


def latest_reading_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.latest_reading_per_vehicle(tables.silver(spark, folder))


# Decoding and quality -------------------------------------------------------

def vehicle_minutes_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records decoded, refined and aggregated per vehicle and minute."""
    bronze = wire.decode_messages(tables.messages(spark, folder))
    return metrics.vehicle_minute_metrics(cleaning.refine(bronze))


def bronze_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bronze_reject_summary(tables.bronze(spark, folder))


def source_mix_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per UTC hour and normalised source, with the raw spellings behind it."""
    return identity.source_mix_per_hour(tables.silver(spark, folder))


def vehicle_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle ids stored under more than one spelling of the same canonical id."""
    return identity.vehicle_id_variants(tables.silver(spark, folder))


def canonical_vehicle_minute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-minute gold with each car's id spellings folded into its canonical id."""
    return identity.canonical_vehicle_minute_metrics(tables.silver(spark, folder))


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    return wire.undecodable_messages(tables.messages(spark, folder))


def message_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every broker record, by partition and hour."""
    return ledger.message_ledger(tables.messages(spark, folder))


def fleet_charge_state(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet's charge hour by hour, silent vehicles at their last known battery."""
    return charge.fleet_charge_state(tables.silver(spark, folder))


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How late readings arrive from each source."""
    return delays.arrival_delay(tables.silver(spark, folder))


def gold_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle minutes that the arrivals add to gold or change."""
    return corrections.gold_corrections(tables.silver(spark, folder), tables.arrivals(spark, folder))


# Dashboards -----------------------------------------------------------------

def recent_vehicle_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.recent_vehicle_minutes(_vehicle_minutes(spark, folder))


def recent_fleet_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.recent_fleet_minutes(_fleet_minutes(spark, folder))


def battery_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.battery_over_time(_vehicle_minutes(spark, folder))


def events_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.events_per_minute(_vehicle_minutes(spark, folder))


def top_battery_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.top_buckets(battery_over_time(spark, folder), "min_battery_percent")


def top_event_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.top_buckets(events_per_minute(spark, folder), "event_count")


def avg_speed_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.avg_speed_over_time(_vehicle_minutes(spark, folder))


def max_speed_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.max_speed_per_minute(_vehicle_minutes(spark, folder))


def fleet_speed_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.fleet_speed_over_time(_fleet_minutes(spark, folder), "hour")


def avg_battery_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.avg_battery_over_time(vehicle_window_metrics(spark, folder))


def chart_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet series at 5, 15 and 30 minutes."""
    return dashboards.fleet_grains(_vehicle_minutes(spark, folder))


def chart_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The battery chart of two weeks, cut to a screen of 960 columns without losing a dip or a peak."""
    series = dashboards.battery_over_time(_vehicle_minutes(spark, folder))
    return dashboards.chart_extremes(series, "min_battery_percent", "2026-03-02T00:00:00Z", "2026-03-16T00:00:00Z", columns=960)


def total_events(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.total_events(_fleet_minutes(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.row_count(_vehicle_minutes(spark, folder))


def latest_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.latest_per_vehicle(_vehicle_minutes(spark, folder))


def vehicle_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.vehicle_hourly_series(_vehicle_minutes(spark, folder))


def fleet_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.fleet_daily_summary(_vehicle_minutes(spark, folder))


def time_range_vehicle_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.vehicle_minute_metrics(_day_of_silver(spark, folder))


def time_range_fleet_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fleet_minute_metrics(_day_of_silver(spark, folder))


def _chosen(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.busiest_vehicles(tables.silver(spark, folder), CHOSEN_VEHICLES)


def vehicle_minutes_for_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-minute gold of the busiest vehicles (a broadcast semi-join of three ids)."""
    return dashboards.for_vehicles(_vehicle_minutes(spark, folder), _chosen(spark, folder), broadcast_ids=True)


def battery_chart_filtered(spark: SparkSession, folder: str) -> DataFrame:
    minutes = metrics.vehicle_minute_metrics(_day_of_silver(spark, folder))
    return dashboards.battery_over_time(dashboards.for_vehicles(minutes, _chosen(spark, folder), broadcast_ids=True))


def events_chart_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.events_per_minute(metrics.vehicle_minute_metrics(_day_of_silver(spark, folder)))


def pivot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest battery per minute, one column per busiest vehicle."""
    ids = [r["vehicle_id"] for r in _chosen(spark, folder).collect()]
    chosen = dashboards.for_vehicles(_vehicle_minutes(spark, folder), ids)
    return dashboards.pivot_series(chosen, "minute_ts", "vehicle_id", ids, "min_battery_percent")


def battery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet's lowest battery per minute, forecast 10 minutes ahead with an 80% interval."""
    return forecast.trend_forecast(battery_over_time(spark, folder), "min_battery_percent", periods=10)


def vehicle_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than 30 minutes in each vehicle's readings."""
    return outages.vehicle_outages(tables.silver(spark, folder))


def vehicle_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and UTC day: readings, minutes reported, driven and charging."""
    return activity.vehicle_daily_activity(tables.silver(spark, folder))


def vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's reporting sessions (no silence over 5 minutes): span, distance, battery."""
    return activity.vehicle_sessions(tables.silver(spark, folder))


def battery_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Battery points each vehicle loses driving and standing, and per 100 miles."""
    return drain.battery_drain(tables.silver(spark, folder))
