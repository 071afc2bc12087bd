"""The event path: decoding, insert-only landing, cursor window, cleansing, hourly refresh, schedules."""

import datetime as dt

from pyspark.sql import functions as F

from stormlake import queries as Q
from stormlake.session import scratch_path
from stormlake.streaming import events as ev
from stormlake.streaming import streams
from stormlake.streaming.store import EventStore

UTC = dt.timezone.utc


def messages(spark, rows):
    return spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, publish_time timestamp, payload string")


def payload(i, phone="912345678", time="2026-02-01T10:00:00+00:00", rsrp="-100.5", extra=""):
    return f'{{"event_id": "EVT_{i}", "phone_number": "{phone}", "device_id": "D", "network_type": "lte ", "event_time": "{time}", "rsrp": {rsrp}, "sinr": 3.0, "latitude": 39.7, "longitude": -8.8{extra}}}'


def test_decoding_keeps_text_and_parses_quoted_numbers(spark):
    # made-up topic messages, including broken payloads
    t = dt.datetime(2026, 2, 1, tzinfo=UTC)
    df = messages(spark, [(1, 0, t, payload(1, rsrp='"-95.5"')), (2, 0, t, '{"event_id": "EVT_2", "pho'), (3, 0, t, None), (4, 0, t, "[1, 2]"), (5, 0, t, payload(5, extra=', "x": 1'))])
    got = {r.msg_offset: r for r in ev.decode_messages(df).collect()}
    assert got[1].rsrp == -95.5 and got[1].network_type == "lte "
    assert all(got[i].event_id is None for i in (2, 3, 4))
    assert got[5].event_id == "EVT_5"


def test_landing_is_insert_only_and_a_replay_adds_nothing(spark):
    t = dt.datetime(2026, 2, 1, tzinfo=UTC)
    store = EventStore(spark, scratch_path(spark, "test-land"))
    first = messages(spark, [(1, 0, t, payload(1)), (2, 0, t, payload(2))])
    store.land(ev.decode_messages(first), t, "run-1")
    store.land(ev.decode_messages(first), t, "run-1")
    later = messages(spark, [(3, 0, t, payload(1, rsrp="-70.0")), (4, 0, t, payload(3))])
    counts = store.land(ev.decode_messages(later), t + dt.timedelta(hours=1), "run-2")
    bronze = {r.event_id: r for r in store.read("bronze").collect()}
    assert counts["inserted"] == 1 and len(bronze) == 3
    assert bronze["EVT_1"].rsrp == -100.5 and bronze["EVT_1"].ingest_batch_id == "run-1"


def test_insert_only_merge_same_with_and_without_broadcast_keys(spark):
    cand = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4), ("c", 5), ("", 6)], "event_id string, v int")
    # the target holds repeated ids and a null id
    target = spark.createDataFrame([("b",), ("b",), (None,), ("",), ("z",)], "event_id string")
    expected = [("a", 1), (None, 4), ("c", 5)]
    for limit in (0, 1_000):
        got = sorted(ev.new_rows(cand, target, broadcast_keys=limit).collect(), key=lambda r: r.v)
        assert [tuple(r) for r in got] == expected


def test_cursor_window_excludes_the_exact_bound(spark):
    cursor = dt.datetime(2026, 2, 1, 12, tzinfo=UTC)
    rows = [("a", cursor - dt.timedelta(hours=1)), ("b", cursor - dt.timedelta(minutes=59)), (None, cursor)]
    bronze = spark.createDataFrame(rows, "event_id string, ingestion_timestamp timestamp")
    assert [r.event_id for r in ev.since_cursor(bronze, cursor).collect()] == ["b"]


def test_cleansing_rules(spark):
    t = dt.datetime(2026, 2, 1, tzinfo=UTC)
    rows = [
        ("e1", " 912345678 ", "D", "LTE", -100.0, None, 39.7, -8.8, "2026-02-01T10:00:00Z", t, "r"),
        ("e2", "812345678", "D", "LTE", -100.0, 1.0, 39.7, -8.8, "2026-02-01T10:00:00Z", t, "r"),
        ("e3", "912345678", "D", "LTE", None, 1.0, 39.7, -8.8, "2026-02-01T10:00:00Z", t, "r"),
        ("e4", "\t912345678", "D", "5G/LTE", -200.0, 55.0, 39.7, -8.8, "2026-02-01T10:00:00", t, "r"),
        ("e5", "912345678", "D", "LTE", -100.0, 1.0, 39.7, -8.8, "not-a-date", t, "r"),
    ]
    bronze = spark.createDataFrame(rows, ev.BRONZE_SCHEMA)
    got = {r.event_id: r for r in ev.cleanse(bronze).collect()}
    assert set(got) == {"e1", "e4"}
    assert got["e1"].phone_number == "912345678" and got["e1"].sinr is None
    assert got["e4"].network_type == "NR" and got["e4"].rsrp == -140.0 and got["e4"].sinr == 40.0
    reasons = {r.reason: r.rows for r in ev.reject_reasons(bronze).collect()}
    assert reasons == {"bad_phone": 1, "no_rsrp": 1, "bad_time": 1}


def test_poor_signal_is_strictly_below_minus_110(spark):
    t = dt.datetime(2026, 2, 1, 10, tzinfo=UTC)
    clean = spark.createDataFrame([("a", "9", "d", "LTE", -110.0, None, 1.0, 1.0, t, t), ("b", "9", "d", "LTE", -110.1, 2.0, 1.0, 1.0, t, t)], ev.CLEAN_SCHEMA)
    r = ev.hourly_signal(clean, t).first()
    assert r.event_count == 2 and r.poor_signal_count == 1 and r.avg_sinr == 2.0


def test_refresh_rebuilds_the_trailing_week_only(spark):
    as_of = dt.datetime(2026, 2, 5, 0, 30, tzinfo=UTC)
    inside = dt.datetime(2026, 1, 29, 0, 10, tzinfo=UTC)
    outside = dt.datetime(2026, 1, 28, 0, 10, tzinfo=UTC)
    clean = spark.createDataFrame([("a", "9", "d", "LTE", -90.0, None, 1.0, 1.0, inside, as_of), ("b", "9", "d", "LTE", -90.0, None, 1.0, 1.0, outside, as_of)], ev.CLEAN_SCHEMA)
    frozen = spark.createDataFrame([(dt.datetime(2026, 1, 28, 0, tzinfo=UTC), "LTE", 7, -1.0, None, 0, outside)], ev.HOURLY_SCHEMA)
    out = {(r.bucket_hour, r.event_count) for r in ev.refresh_hourly(frozen, clean, as_of).collect()}
    assert out == {(dt.datetime(2026, 1, 28, 0), 7), (dt.datetime(2026, 1, 29, 0), 1)}


def test_sync_twice_changes_no_table(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    store = EventStore(spark, scratch_path(spark, "test-sync"))
    msgs = spark.read.parquet(f"{base}/event_messages.parquet")
    store.sync(msgs, ev.AS_OF)
    before = {n: store.read(n).collect() for n in ("bronze", "clean", "cursors", "hourly", "metrics")}
    store.sync(msgs, ev.AS_OF)
    after = {n: store.read(n).collect() for n in ("bronze", "clean", "cursors", "hourly", "metrics")}
    for n in before:
        assert sorted(map(tuple, before[n]), key=str) == sorted(map(tuple, after[n]), key=str), n


def test_resume_brings_the_clean_table_up_to_date(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    resumed = Q.resume_event_sync(spark, base)
    full = Q.clean_events(spark, base)
    assert resumed.exceptAll(full).count() == 0 and full.exceptAll(resumed).count() == 0


def test_closed_form_schedule_equals_replaying_every_run(spark, data_dir):
    base = f"{data_dir}/odd"
    msgs = spark.read.parquet(f"{base}/event_messages.parquet")
    start, step = dt.datetime(2026, 1, 24, 0, 15, tzinfo=UTC), dt.timedelta(hours=12)
    end = start + 8 * step
    store = EventStore(spark, scratch_path(spark, "test-schedule"))
    t = start
    while t <= end:
        store.sync(msgs.where(F.col("publish_time") <= ev.ts_lit(t)), t)
        t += step
    replayed = store.read("hourly")
    closed = ev.scheduled_sync_hourly(ev.decode_messages(msgs), start, end, step)
    assert replayed.count() > 0
    assert replayed.exceptAll(closed).count() == 0 and closed.exceptAll(replayed).count() == 0


def test_streams_land_each_id_once_and_restart_adds_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    store = EventStore(spark, scratch_path(spark, "test-stream"))
    streams.stream_land(spark, f"{base}/event_messages.parquet", store)
    streams.stream_land(spark, f"{base}/event_messages.parquet", store)
    bronze = store.read("bronze")
    ids = Q.dedup_landing_batch(spark, base).select("event_id")
    assert bronze.count() == bronze.select("event_id").distinct().count()
    assert bronze.select("event_id").exceptAll(ids).count() == 0 and ids.exceptAll(bronze.select("event_id")).count() == 0
    streams.stream_clean(spark, store)
    streams.stream_hourly(spark, store)
    total = store.read("hourly").agg(F.sum("event_count")).first()[0]
    assert total == store.read("clean").count()


def test_a_stream_takes_small_files_together(spark, data_dir, tmp_path):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/event_messages.parquet")
    messages.repartition(3).write.parquet(str(tmp_path / "event_messages.parquet"))
    store = EventStore(spark, str(tmp_path / "store"))
    streams.stream_land(spark, str(tmp_path / "event_messages.parquet"), store)
    assert store.read("bronze").select("ingest_batch_id").distinct().count() == 1


def test_stream_event_rate_matches_batch(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    s = Q.stream_event_rate(spark, base)
    b = Q.event_rate(spark, base)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_only_whole_valid_objects_decode(spark):
    # made-up topic messages
    t = dt.datetime(2026, 2, 1, tzinfo=UTC)
    good = ["\n " + payload(0), payload(1) + " \n"]
    bad = ["{'event_id': 'EVT_2'}", payload(3) + " more", payload(4) + payload(5), '{"event_id": "EVT_6", "rsrp": NaN}', "null", "7", "", payload(10) + ',"k":{"a":1}']
    df = ev.decode_messages(messages(spark, [(i, 0, t, p) for i, p in enumerate(good + bad)]))
    assert {r.msg_offset for r in df.where("_decodable").collect()} == {0, 1}
    assert df.where("event_id is not null").count() == 2


def test_a_refresh_leaves_the_files_of_frozen_days_alone(spark):
    store = EventStore(spark, scratch_path(spark, "test-hourly"))
    days = [dt.datetime(2026, 1, 10, 5, tzinfo=UTC), dt.datetime(2026, 1, 20, 5, tzinfo=UTC)]
    rows = [(1, 0, d, payload(d.day, time=d.isoformat())) for d in days]
    store.append("clean", ev.cleanse(ev.land(store.read("bronze"), ev.dedup_landing_batch(ev.decode_messages(messages(spark, rows))), days[1], "run")))
    store.rollup(days[0] + dt.timedelta(hours=1))

    def files():
        return {r.utc_day: r.file for r in spark.read.parquet(store.path("hourly")).select("utc_day", F.input_file_name().alias("file")).collect()}

    before = files()
    store.rollup(days[1] + dt.timedelta(hours=1))
    after = files()
    assert len(before) == 2 and [before[d] == after[d] for d in sorted(before)] == [True, False]
