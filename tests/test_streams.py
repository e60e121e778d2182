"""Stream behaviour: equal to batch, restart-safe, and the dedup trade-offs.

Each test feeds broker records as Parquet files with rising modification
times into a fresh folder and drains the stream with an availableNow
trigger. The records are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlake.operators import metrics
from fleetlake.operators.messages import decode_messages
from fleetlake.plans import gold
from fleetlake.schemas import BRONZE, MESSAGE
from fleetlake.sources.lake import Lake, read_table
from fleetlake.streaming.control import resume_stream, run_to_end
from tests.test_edge_cases import BODIES

_clock = [1_700_000_000]


def add_file(folder: str, bodies: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{uuid.uuid4().hex}.parquet")
    pq.write_table(pa.table({"value": pa.array([b.encode() for b in bodies], pa.binary())}), path)
    _clock[0] += 10
    os.utime(path, (_clock[0], _clock[0]))


def body(eid: str, minute: int, second: int = 0, vehicle: str = "v1", battery: int = 50, speed: float = 10.0) -> str:
    t = f"2026-01-01T00:{minute:02d}:{second:02d}Z"
    return (f'{{"event_id":"{eid}","vehicle_id":"{vehicle}","event_time":"{t}","ingest_time":"{t}",'
            f'"payload":{{"battery_percent":{battery},"speed_mph":{speed}}}}}')


@pytest.fixture
def lake():
    return Lake(tempfile.mkdtemp(prefix="run-"))


def records(spark, folder):
    return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", "1").parquet(folder)


def test_resume_continues_without_loss_or_repeats(spark, lake):
    src = lake.staging("records")
    sink, checkpoint = lake.gold("bronze_copy"), lake.checkpoint("bronze_copy")
    add_file(src, BODIES[:6])
    run_to_end(resume_stream(decode_messages(records(spark, src)), sink, checkpoint, drain=True))
    add_file(src, BODIES[6:])
    run_to_end(resume_stream(decode_messages(records(spark, src)), sink, checkpoint, drain=True))
    run_to_end(resume_stream(decode_messages(records(spark, src)), sink, checkpoint, drain=True))
    assert read_table(spark, sink, BRONZE).count() == len(BODIES)
    with pytest.raises(RuntimeError, match="checkpoint"):
        resume_stream(decode_messages(records(spark, src)), sink, lake.checkpoint("other"), drain=True)


def test_streamed_sketch_windows_match_exact_counts(spark):
    """Sketches unioned across batches and a compacted epoch stay within the sketch's error."""
    from fleetlake.plans import batch, streams
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    exact = {r.window_start: r for r in batch.fleet_window_metrics(spark, d).collect()}
    approx = streams.stream_approx_fleet_windows(spark, d).collect()
    assert len(approx) == len(exact)
    errors = []
    for r in approx:
        e = exact[r.window_start]
        assert (r.window_end, r.total_events) == (e.window_end, e.total_events)
        assert abs(r.avg_battery_level - e.avg_battery_level) <= 1e-9 * max(1.0, abs(e.avg_battery_level))
        errors.append(abs(r.total_vehicles - e.total_vehicles) / max(e.total_vehicles, 1))
    assert sum(x <= 0.05 for x in errors) >= 0.95 * len(errors) and max(errors) <= 0.15


def test_dedup_and_strict_silver_do_not_depend_on_files(spark, tmp_path):
    """A table of one file and the same table in many files keep the same keys."""
    from fleetlake.plans import jobs, tables
    from tests.conftest import data_dir

    whole, many = data_dir("sf0.001"), str(tmp_path)
    tables.silver(spark, whole).repartition(5).write.parquet(f"{many}/telemetry_silver.parquet")
    tables.bronze(spark, whole).repartition(5).write.parquet(f"{many}/telemetry_bronze.parquet")
    keys = lambda df: sorted((r.event_id or "", str(r.event_ts)) for r in df.collect())
    kept = keys(jobs.dedup_stream(spark, whole))
    assert kept and kept == keys(jobs.dedup_stream(spark, many))
    assert len(kept) == len(set(kept))
    assert keys(jobs.refine_silver_strict(spark, whole)) == keys(jobs.refine_silver_strict(spark, many))
