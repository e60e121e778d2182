"""Reference SQL (DuckDB dialect) for the batch reports, one file per report.

Each file states what its report returns over the raw tables, registered as
views under their own names. The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


# Jobs whose result is, by design, the same table as a report's.
SAME_AS = {
    "refresh_gold": "vehicle_minute_metrics",
    "publish_gold_serving": "vehicle_minute_metrics",
    "read_served_gold": "vehicle_minute_metrics",
    "publish_gold_changes": "refresh_gold_incremental",
    "stream_vehicle_minutes": "vehicle_minute_metrics",
    "stream_fleet_minutes": "fleet_minute_metrics",
    "stream_vehicle_windows": "vehicle_window_metrics",
    "stream_fleet_windows": "fleet_window_metrics",
}


def reference_sql(name: str) -> str:
    file = SAME_AS.get(name, name)
    return resources.files(__name__).joinpath(f"{file}.sql").read_text()


def available() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted([*files, *SAME_AS])
