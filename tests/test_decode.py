"""Decoding broker records equals a plain-Python reading of each record."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetlake.functions import times, wire
from fleetlake.operators import ledger
from fleetlake.operators.messages import decode_messages, undecodable_messages
from fleetlake.plans import batch, jobs, tables
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "odd")


def _records(spark, folder):
    return tables.messages(spark, data_dir(folder)).select("value", "topic", "partition", "offset", "timestamp").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_matches_python(spark, folder):
    records = _records(spark, folder)
    expected = [brute.decode(r.value) for r in records]
    got = decode_messages(tables.messages(spark, data_dir(folder))).collect()
    assert_same_rows(got, expected, label=f"decode@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_undecodable_matches_python(spark, folder):
    records = _records(spark, folder)
    expected = [(r.topic, r.partition, r.offset, r.timestamp, bytes(r.value) if r.value is not None else None)
                for r in records if brute.parse_object(brute.body_text(r.value)) is None]
    got = undecodable_messages(tables.messages(spark, data_dir(folder))).collect()
    assert expected, "the test data should hold undecodable records"
    assert_same_rows(got, expected, label=f"undecodable@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_with_raw_keeps_body_and_coordinates(spark, folder):
    records = _records(spark, folder)
    expected = [brute.decode(r.value) + (brute.body_text(r.value), r.topic, r.partition, r.offset, r.timestamp)
                for r in records]
    got = jobs.bronze_with_raw(spark, data_dir(folder)).collect()
    assert_same_rows(got, expected, label=f"bronze_with_raw@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_bronze_equals_batch_decode(spark, folder):
    got = jobs.ingest_bronze(spark, data_dir(folder)).collect()
    expected = [brute.decode(r.value) for r in _records(spark, folder)]
    assert_same_rows(got, expected, label=f"ingest_bronze@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_chain_equals_refine_of_decode(spark, folder):
    """Backfill, batch chain and stream chain all equal refining the decoded records."""
    from fleetlake.operators.cleaning import refine
    from fleetlake.operators.metrics import vehicle_minute_metrics
    from fleetlake.plans import streams

    d = data_dir(folder)
    silver = refine(decode_messages(tables.messages(spark, d)))
    assert_same_rows(jobs.backfill_silver_from_messages(spark, d).collect(), silver.collect(), label="backfill")
    expected = vehicle_minute_metrics(silver).collect()
    assert_same_rows(batch.vehicle_minutes_from_messages(spark, d).collect(), expected, label="batch chain")
    assert_same_rows(streams.stream_messages_to_vehicle_minutes(spark, d).collect(), expected, label="stream chain")


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_matches_python(spark, folder, monkeypatch):
    """Every record's outcome and every missing offset, worked out record by record; small blocks of offsets, so that gaps cross them."""
    monkeypatch.setattr(ledger, "OFFSET_BLOCK", 7)
    records = sorted(_records(spark, folder), key=lambda r: (r.timestamp, r.topic, r.partition, r.offset))
    texts = sorted({d[2] for r in records if (d := brute.decode(r.value))[2] is not None})
    parsed = dict(spark.createDataFrame([(t,) for t in texts], "t string").select("t", times.utc_iso_text(times.parse_iso_time("t"))).collect())
    expected, seen, last = Counter(), set(), {}
    hour = lambda r: (r.topic, r.partition, r.timestamp.replace(minute=0, second=0, microsecond=0))
    for r in records:
        event_id, _, event_time, _, _, payload = brute.decode(r.value)
        battery, speed, _ = payload or (None, None, None)
        key = (event_id, parsed.get(event_time))
        if brute.parse_object(brute.body_text(r.value)) is None:
            outcome = "undecodable"
        elif battery is None or speed is None or not 0 <= battery <= 100 or speed < 0:
            outcome = "refused"
        else:
            outcome = "repeated" if key in seen else "accepted"
            seen.add(key)
        expected[hour(r), "records"] += 1
        expected[hour(r), outcome] += 1
    for r in sorted(records, key=lambda r: (r.topic, r.partition, r.offset)):
        place = (r.topic, r.partition)
        expected[hour(r), "missing_offsets"] += max(0, r.offset - last.get(place, r.offset) - 1)
        last[place] = r.offset
    rows = [(*h, *[expected[h, c] for c in ledger.COUNTS]) for h in {h for h, _ in expected}]
    assert_same_rows(batch.message_ledger(spark, data_dir(folder)).collect(), rows, label=f"ledger@{folder}")


def test_only_one_whole_object_decodes(spark):
    """Bodies made up for this test: anything besides one JSON object gives nulls and is listed."""
    bad = ['{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"} junk}', "{'event_id':'a'}", '[{"event_id":"a"}]', '{"event_id":"a"},{"event_id":"b"}', "", "7",
           '{"event_id":"a"}]}', '{"event_id":"a"}],{}', '{"event_id":"a"}],[{}', '{"event_id":"a"},"x":{}', '{"event_id":"a"}]']
    good = [' {"event_id":"a"}\n', '{"event_id":"a","payload":{"speed_mph":NaN,"battery_percent":"x"}}']
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string")
    got = rows.select(wire.decode_envelope("t")["event_id"].alias("id"), wire.is_json_object("t").alias("sound")).collect()
    assert [tuple(r) for r in got] == [(None, False)] * len(bad) + [("a", True)] * len(good)


def test_times_are_read_strictly_and_written_exactly(spark):
    rows = spark.createDataFrame([("2026-03-05T10:11",), ("2026-03-05T10:11+01:00",), ("2026-03-05T10:11:12Z\n",), ("2500-01-01T23:59:59.999999Z",)], "t string")
    got = [r[0] for r in rows.select(times.utc_iso_text(times.parse_iso_time("t"))).collect()]
    assert got == ["2026-03-05T10:11:00.000000+00:00", "2026-03-05T09:11:00.000000+00:00", None, "2500-01-01T23:59:59.999999+00:00"]
