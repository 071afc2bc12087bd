"""Named jobs, each a function of (spark, folder of landed tables) returning a DataFrame.

These are the entry points a scheduler or notebook calls; each builds what
it needs from the raw tables in that folder.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions import cleaning as cl
from stormlake.functions import technology as tech
from stormlake.operators.dedup import distinct_with_copies
from stormlake.operators.geo import filter_bbox, rescale
from stormlake.plans import audits, batch, call_quality, coverage, customers, ingest, marts, nightly, pseudonyms, repairs, scoring, silver
from stormlake.plans.feeds import CALL_TESTS, CDR, FEEDS, NETWORK_LOGS, TOWERS
from stormlake.plans.layers import SilverLayer
from stormlake.session import scratch_path
from stormlake.sources import cells, sinks
from stormlake.sources.published import PublishedTable
from stormlake.sources.tables import read_table
from stormlake.streaming import events as ev
from stormlake.streaming import logs, quality, streams
from stormlake.streaming.spells import PoorSignalSpells
from stormlake.streaming.store import EventStore

# Batch horizon of the study and the first run of the quarter-hourly sync.
HORIZON = (dt.date(2026, 1, 20), dt.date(2026, 2, 4))
SCHEDULE_START = dt.datetime(2026, 1, 24, 0, 15, tzinfo=dt.timezone.utc)

# ---------------------------------------------------------------- silver layer


def silver_cdr(spark: SparkSession, base: str) -> DataFrame:
    """Typed billing table, one row per phone, after quarantine and the loss breaker."""
    return SilverLayer(spark, base).cdr


def silver_network_logs(spark: SparkSession, base: str) -> DataFrame:
    """Typed, located, clipped radio measurements with one-hot network technology."""
    return SilverLayer(spark, base).logs


def silver_call_tests(spark: SparkSession, base: str) -> DataFrame:
    """Typed call tests with pass/fail result, one per test time and phone."""
    return SilverLayer(spark, base).calls


def silver_towers(spark: SparkSession, base: str) -> DataFrame:
    """Typed tower snapshots with up/down status, one per snapshot date and tower key."""
    return SilverLayer(spark, base).towers


def quarantine_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected raw row of the four feeds with its position and destroyed columns."""
    layer = SilverLayer(spark, base)
    parts = [silver.quarantine_rows(layer.cells(spec), spec).select("feed", "source_file", "line_number", "bad_columns") for spec in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loss_report(spark: SparkSession, base: str) -> DataFrame:
    """Destroyed counts and rates per feed and checked column, with the 5% breach flag."""
    layer = SilverLayer(spark, base)
    parts = [silver.loss_report(layer.cells(spec), spec) for spec in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def destroyed_samples(spark: SparkSession, base: str) -> DataFrame:
    """First five destroyed raw values per feed and column, in read order."""
    layer = SilverLayer(spark, base)
    parts = [silver.destroyed_samples(layer.cells(spec), spec) for spec in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cdr_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct billing records (byte-exact, nulls equal) with their copy counts."""
    return distinct_with_copies(read_table(spark, base, "cdr_extracts"), list(CDR.raw_columns))


def flag_token_classes(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw churn, call-result and status text with the boolean it cleans to."""
    churn_value, churn_lost = cl.parse_churn(F.col("raw_value"))
    churn = (
        read_table(spark, base, "cdr_extracts")
        .groupBy(F.col("churn").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("churn").alias("source"), "raw_value", churn_value.alias("parsed"), churn_lost.alias("destroyed"), "rows")
    )

    def lenient(table: str, col: str, source: str, tokens) -> DataFrame:
        return (
            read_table(spark, base, table)
            .groupBy(F.col(col).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(source).alias("source"),
                "raw_value",
                cl.flag_tokens(F.col("raw_value"), tokens).alias("parsed"),
                F.lit(False).alias("destroyed"),
                "rows",
            )
        )

    return churn.unionByName(lenient("call_tests", "result", "result", cl.RESULT_TRUE)).unionByName(
        lenient("tower_snapshots", "status", "status", cl.STATUS_TRUE)
    )


def technology_token_classes(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw technology text per feed profile with the class its rules assign."""
    from stormlake.streaming.events import decode_messages

    def profile(df: DataFrame, col: str, name: str) -> DataFrame:
        return (
            df.groupBy(F.col(col).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("profile"), "raw_value", tech.classify(F.col("raw_value"), name).alias("technology"), "rows")
        )

    decoded = decode_messages(read_table(spark, base, "event_messages")).where(F.col("_decodable"))
    return (
        profile(read_table(spark, base, "radio_logs"), "network_type", "log")
        .unionByName(profile(read_table(spark, base, "call_tests"), "technology", "call"))
        .unionByName(profile(read_table(spark, base, "tower_snapshots"), "radio", "tower"))
        .unionByName(profile(decoded, "network_type", "event"))
    )


# ---------------------------------------------------------------- attribution and marts


def latest_tower_positions(spark: SparkSession, base: str) -> DataFrame:
    """Newest located snapshot per tower key."""
    return marts.latest_tower_positions(SilverLayer(spark, base).towers)


def tower_zones(spark: SparkSession, base: str) -> DataFrame:
    """Storm-map quadrant of each current tower position."""
    return marts.tower_zones(marts.latest_tower_positions(SilverLayer(spark, base).towers))


def nearest_tower(spark: SparkSession, base: str) -> DataFrame:
    """Closest current tower of every silver log, with the distance in metres."""
    layer = SilverLayer(spark, base)
    return marts.nearest_tower(layer.numbered_measurements, layer.towers)


def log_tower_day_facts(spark: SparkSession, base: str) -> DataFrame:
    """Attributed logs joined to their tower's same-day snapshot."""
    layer = SilverLayer(spark, base)
    return marts.log_tower_day_facts(layer.numbered_measurements, layer.towers)


def last_result_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each phone's latest call test per day."""
    return marts.last_result_per_day(SilverLayer(spark, base).rows(CALL_TESTS))


def daily_call_stats(spark: SparkSession, base: str) -> DataFrame:
    """Failed tests and mean voice score per phone and day."""
    return marts.daily_call_stats(SilverLayer(spark, base).rows(CALL_TESTS))


def daily_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per phone and day, whether any measurement lay east of the storm meridian."""
    return marts.daily_exposure(SilverLayer(spark, base).rows(NETWORK_LOGS))


def activity_dates(spark: SparkSession, base: str) -> DataFrame:
    """Sorted days with any call test or radio measurement."""
    layer = SilverLayer(spark, base)
    return marts.activity_dates(layer.rows(CALL_TESTS), layer.rows(NETWORK_LOGS))


def _nq(layer: SilverLayer, keep_tower_id: bool = False, facts: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    logs, calls = layer.measurements, layer.rows(CALL_TESTS)
    guards = marts.input_guards(None, logs, calls, layer.towers)
    return marts.network_quality_daily(logs, layer.towers, calls, guards, keep_tower_id, facts, numbered)


def _cr(layer: SilverLayer, numbered: bool = True) -> DataFrame:
    cdr, calls, logs = layer.rows(CDR), layer.rows(CALL_TESTS), layer.rows(NETWORK_LOGS)
    return marts.churn_risk_daily(cdr, calls, logs, marts.input_guards(cdr, logs, calls, None), numbered)


def network_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    """Tower-day mart: zone, state, technology, radio means and phone outcomes."""
    return _nq(SilverLayer(spark, base))


def churn_risk_daily(spark: SparkSession, base: str) -> DataFrame:
    """Customer-day mart: exposure, revenue at stake, support calls, drops, voice quality, churn."""
    return _cr(SilverLayer(spark, base))


def storm_impact_executive(spark: SparkSession, base: str) -> DataFrame:
    """Day x zone executive view with the day-only join's fan-out."""
    layer = SilverLayer(spark, base)
    return marts.storm_impact(_nq(layer, numbered=False), _cr(layer, numbered=False), fanout=True)


def storm_impact_uninflated(spark: SparkSession, base: str) -> DataFrame:
    """Day x zone executive view with plain totals."""
    layer = SilverLayer(spark, base)
    return marts.storm_impact(_nq(layer, numbered=False), _cr(layer, numbered=False), fanout=False)


def towers_down(spark: SparkSession, base: str) -> DataFrame:
    """Tower-days on which the tower was down."""
    return marts.towers_down(_nq(SilverLayer(spark, base)))


def tower_drop_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of tested attached phones whose last test of the day failed, per tower-day."""
    return marts.tower_drop_rate(_nq(SilverLayer(spark, base)))


def tower_day_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Antenna-days missing from the tower-day mart: the cells a failing coverage audit lacks."""
    return marts.tower_day_gaps(_nq(SilverLayer(spark, base), numbered=False))


def approx_tower_day_phones(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct attached phones per tower-day, with exact test totals."""
    layer = SilverLayer(spark, base)
    facts = marts.log_tower_day_facts(layer.measurements, layer.towers)
    return marts.approx_tower_day_phones(_nq(layer, keep_tower_id=True, facts=facts), facts)


def storm_cohort_rows(spark: SparkSession, base: str) -> DataFrame:
    """Billing rows of customers measured east of the storm meridian during the outage."""
    layer = SilverLayer(spark, base)
    return marts.storm_cohort_rows(layer.cdr, layer.rows(NETWORK_LOGS))


def customer_storm_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: active and exposed days, drops and mean voice score over the span."""
    return marts.customer_storm_summary(_cr(SilverLayer(spark, base), numbered=False))


def tower_outage_spans(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of down days per tower, and whether a repair followed."""
    return marts.tower_outage_spans(SilverLayer(spark, base).rows(TOWERS))


def unattributed_logs(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the located logs the tower-day mart loses for lack of a same-day snapshot."""
    layer = SilverLayer(spark, base)
    return marts.unattributed_logs(layer.measurements, marts.log_tower_day_facts(layer.measurements, layer.towers))


def mart_input_guards(spark: SparkSession, base: str) -> DataFrame:
    """Pre-build guards of both marts."""
    layer = SilverLayer(spark, base)
    return marts.input_guards(*map(layer.rows, (CDR, NETWORK_LOGS, CALL_TESTS, TOWERS)))


def rescale_log_positions(spark: SparkSession, base: str) -> DataFrame:
    """Log coordinates min-max rescaled into the study box."""
    logs = SilverLayer(spark, base).logs
    out = rescale(logs, {"latitude": (39.5, 39.9), "longitude": (-9.0, -8.6)})
    return out.select("silver_row_id", "latitude", "longitude")


def rebase_log_times(spark: SparkSession, base: str, start: str = "2026-01-20 00:00:00", end: str = "2026-02-04 23:59:59") -> DataFrame:
    """Log times shifted to start on the horizon's first day, cut after its last."""
    logs = SilverLayer(spark, base).logs
    first = logs.agg(F.min("timestamp_log").alias("m")).first().m
    if first is None:
        return logs.select("silver_row_id", "timestamp_log")
    start_ts = F.lit(start).cast("timestamp_ntz")
    shift_us = F.unix_micros(start_ts.cast("timestamp")) - F.unix_micros(F.lit(first).cast("timestamp_ntz").cast("timestamp"))
    shifted = F.timestamp_micros(F.unix_micros(F.col("timestamp_log").cast("timestamp")) + shift_us).cast("timestamp_ntz")
    out = logs.select("silver_row_id", shifted.alias("timestamp_log"))
    return out.where(F.col("timestamp_log") <= F.lit(end).cast("timestamp_ntz"))


# ---------------------------------------------------------------- audits and contracts


def profile_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Profile of the four raw feeds: geography, span, outages, drops, dirt, repeats, churn share."""
    tables = {n: read_table(spark, base, n) for n in ("tower_snapshots", "radio_logs", "call_tests", "cdr_extracts")}
    return audits.profile_bronze(tables["tower_snapshots"], tables["radio_logs"], tables["call_tests"], tables["cdr_extracts"])


def audit_silver(spark: SparkSession, base: str) -> DataFrame:
    """Quality checks over the four silver tables."""
    layer = SilverLayer(spark, base)
    return audits.audit_silver(*map(layer.rows, (NETWORK_LOGS, CALL_TESTS, CDR, TOWERS)))


def audit_network_quality(spark: SparkSession, base: str) -> DataFrame:
    """Gold audit of the tower-day mart."""
    return audits.audit_network_quality(_nq(SilverLayer(spark, base), numbered=False))


def audit_churn(spark: SparkSession, base: str) -> DataFrame:
    """Gold audit of the customer-day mart."""
    return audits.audit_churn(_cr(SilverLayer(spark, base), numbered=False))


def contract_check_network_quality(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the tower-day mart's published rules."""
    return audits.contract_check_network_quality(_nq(SilverLayer(spark, base)))


def contract_check_churn(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the customer-day mart's published rules."""
    return audits.contract_check_churn(_cr(SilverLayer(spark, base)))


# ---------------------------------------------------------------- cell dump


def extract_country_cells(spark: SparkSession, base: str, mcc: int = 268) -> DataFrame:
    """Typed cells of one country from the raw dump, malformed lines skipped."""
    return cells.extract_country_cells(read_table(spark, base, "cell_dump"), mcc)


def cells_to_daily_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Study-box cells expanded to one snapshot per day of the batch horizon."""
    country = cells.extract_country_cells(read_table(spark, base, "cell_dump"))
    boxed = filter_bbox(country, "lat", "lon")
    return cells.expand_daily(boxed, HORIZON[0], HORIZON[1])


# ---------------------------------------------------------------- event path


def _events(spark: SparkSession, base: str):
    return read_table(spark, base, "event_messages"), read_table(spark, base, "landed_events"), read_table(spark, base, "sync_cursors")


def decode_event_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic payloads decoded into the nine typed event fields."""
    decoded = ev.decode_messages(read_table(spark, base, "event_messages"))
    return decoded.select("msg_offset", "publish_time", "event_id", "phone_number", "device_id", "network_type", "rsrp", "sinr", "latitude", "longitude", "event_time")


def dedup_landing_batch(spark: SparkSession, base: str) -> DataFrame:
    """One landing candidate per event id from the whole topic as one batch."""
    return ev.dedup_landing_batch(ev.decode_messages(read_table(spark, base, "event_messages")))


def _land_events(spark: SparkSession, base: str, as_of=ev.AS_OF) -> DataFrame:
    messages, landed, _ = _events(spark, base)
    candidates = ev.dedup_landing_batch(ev.decode_messages(messages))
    batch_id = "run-" + as_of.strftime("%Y%m%dT%H%M")
    return landed.select(*ev.BRONZE_COLUMNS).unionByName(ev.land(landed, candidates, as_of, batch_id))


def land_events(spark: SparkSession, base: str) -> DataFrame:
    """Bronze event table after an insert-only landing of the topic."""
    return _land_events(spark, base)


def landing_load_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Counts recorded by the landing run (four scalar counts, assembled into one row)."""
    messages, landed, _ = _events(spark, base)
    candidates = ev.dedup_landing_batch(ev.decode_messages(messages))
    in_window, clean, before = messages.count(), candidates.count(), landed.count()
    new = ev.new_rows(candidates, landed).count()
    row = ("landing", in_window, clean, new, new, 0, before, before + new)
    schema = "step string, in_window bigint, clean bigint, new bigint, inserted bigint, deleted bigint, rows_before bigint, rows_after bigint"
    return spark.createDataFrame([row], schema)


def _cursor(spark: SparkSession, base: str) -> dt.datetime:
    _, landed, cursors = _events(spark, base)
    return ev.read_cursor(cursors, ev.cleanse(landed))


def events_since_cursor(spark: SparkSession, base: str) -> DataFrame:
    """Bronze rows an incremental cleanse must read: ingested after cursor - 1 hour."""
    return ev.since_cursor(_land_events(spark, base), _cursor(spark, base))


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Every landed event validated and normalised into the clean table."""
    return ev.cleanse(_land_events(spark, base))


def clean_events_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned rows of the bronze window since the cursor."""
    return ev.cleanse(ev.since_cursor(_land_events(spark, base), _cursor(spark, base)))


def advance_cursor(spark: SparkSession, base: str) -> DataFrame:
    """Cursor table after a successful cleanse."""
    _, _, cursors = _events(spark, base)
    return ev.advance_cursor(cursors, ev.cleanse(_land_events(spark, base)), ev.AS_OF)


def hourly_signal(spark: SparkSession, base: str) -> DataFrame:
    """Hourly signal rollup per network type over all clean events."""
    return ev.hourly_signal(ev.cleanse(_land_events(spark, base)), ev.AS_OF)


def hourly_signal_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Trailing seven days of the hourly rollup rebuilt; older buckets frozen."""
    return ev.refresh_hourly(None, ev.cleanse(_land_events(spark, base)), ev.AS_OF)


def event_reject_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Rejected landed events by first failed rule."""
    return ev.reject_reasons(_land_events(spark, base))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Repeated event ids in bronze and clean tables."""
    bronze = _land_events(spark, base)
    return quality.duplicate_keys({"bronze": bronze, "silver": ev.cleanse(bronze)})


def approx_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Estimated repeated event ids in bronze and clean tables."""
    bronze = _land_events(spark, base)
    return quality.approx_duplicate_keys({"bronze": bronze, "silver": ev.cleanse(bronze)})


def event_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Recently landed ids that never reached the clean table."""
    bronze = _land_events(spark, base)
    return quality.orphans(bronze, ev.cleanse(bronze), ev.AS_OF)


def streaming_quality_check(spark: SparkSession, base: str) -> DataFrame:
    """Alert summary over the event tables."""
    bronze = _land_events(spark, base)
    return quality.quality_summary(bronze, ev.cleanse(bronze), ev.AS_OF)


def sync_events(spark: SparkSession, base: str) -> DataFrame:
    """Whole event path from an empty state into a fresh store; returns the hourly table."""
    store = EventStore(spark, scratch_path(spark, "event-sync"))
    store.sync(read_table(spark, base, "event_messages"), ev.AS_OF)
    return store.read("hourly")


def resume_event_sync(spark: SparkSession, base: str) -> DataFrame:
    """Restart from the saved landing table and cursor; returns the clean table after the run."""
    messages, landed, cursors = _events(spark, base)
    store = EventStore(spark, scratch_path(spark, "event-resume"))
    store.seed("bronze", landed)
    cursor = ev.read_cursor(cursors, None)
    lower = ev.ts_lit(cursor - ev.LOOKBACK)
    store.seed("clean", ev.cleanse(landed.where(F.col("ingestion_timestamp") <= lower)))
    store.seed("cursors", cursors)
    store.sync(messages, ev.AS_OF)
    return store.read("clean")


def sync_runs_every_15_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Hourly table left by a quarter-hourly sync over the whole span, in closed form."""
    decoded = ev.decode_messages(read_table(spark, base, "event_messages"))
    return ev.scheduled_sync_hourly(decoded, SCHEDULE_START, ev.AS_OF)


def stream_land_events(spark: SparkSession, base: str) -> DataFrame:
    """Bronze table after landing the topic as a checkpointed stream."""
    store = EventStore(spark, scratch_path(spark, "event-stream"))
    streams.stream_land(spark, f"{base}/event_messages.parquet", store)
    return store.read("bronze")


def stream_clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Clean table produced by the landing and cleansing streams."""
    store = EventStore(spark, scratch_path(spark, "event-stream"))
    streams.stream_land(spark, f"{base}/event_messages.parquet", store)
    streams.stream_clean(spark, store)
    return store.read("clean")


def stream_hourly_signal(spark: SparkSession, base: str) -> DataFrame:
    """Hourly table maintained by the streaming rollup with a seven-day watermark."""
    store = EventStore(spark, scratch_path(spark, "event-stream"))
    streams.stream_land(spark, f"{base}/event_messages.parquet", store)
    streams.stream_clean(spark, store)
    streams.stream_hourly(spark, store)
    return store.read("hourly")


def stream_poor_signal_spells(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every phone's spells of poor signal, followed on the live topic and corrected by late events."""
    spells = PoorSignalSpells(spark, root or scratch_path(spark, "signal-spells"))
    spells.follow(f"{base}/event_messages.parquet")
    return spells.read()


# ---------------------------------------------------------------- application logs


def event_rate(spark: SparkSession, base: str) -> DataFrame:
    """Non-duplicate published events per second over sliding minutes."""
    return logs.event_rate(read_table(spark, base, "app_log_lines"))


def stream_event_rate(spark: SparkSession, base: str) -> DataFrame:
    """The event rate computed by a checkpointed stream over the log records."""
    return streams.stream_event_rate(spark, f"{base}/app_log_lines.parquet", scratch_path(spark, "event-rate"))


def search_app_logs(spark: SparkSession, base: str, application: str = "lakehouse", terms=("ERROR",)) -> DataFrame:
    """Log records of an application holding every term, with their key=value fields."""
    return logs.search_logs(read_table(spark, base, "app_log_lines"), application, list(terms))


def step_metrics_from_logs(spark: SparkSession, base: str) -> DataFrame:
    """Typed per-run load metrics recovered from the steps' log records."""
    return logs.step_metrics(read_table(spark, base, "app_log_lines"))


# ---------------------------------------------------------------- batch runs, exports and scoring


def export_daily_partitions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write silver logs as ';'-separated text, one folder per day, and count what reads back."""
    target = out or scratch_path(spark, "log-export")
    logs = SilverLayer(spark, base).logs
    sinks.write_daily(logs, F.to_date("timestamp_log"), target, sep=";")
    back = sinks.read_daily_csv(spark, target, sep=";")
    return back.groupBy(F.col("day").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def batch_rebuild(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Nightly rebuild: silver tables, quarantine, silver audit, both marts, the view, gold audits."""
    return batch.rebuild(spark, base, warehouse or scratch_path(spark, "warehouse"))


def churn_propensity(spark: SparkSession, base: str) -> DataFrame:
    """Per customer churn probability from exposure, drops, voice quality, support calls and charges."""
    layer = SilverLayer(spark, base)
    return scoring.churn_propensity(layer.rows(CDR), _cr(layer, numbered=False))


def churn_propensity_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Log loss and AUC of the churn model on customers it has not seen, for each day it might have been trained on."""
    layer = SilverLayer(spark, base)
    landed = layer.typed(CDR).select(F.col("landing_day").cast("date").alias("day")).where("day is not null").distinct()
    days = [r["day"] for r in landed.collect()]  # one row a day
    calls, logs = (silver.silver_rows(layer.typed(spec), spec) for spec in (CALL_TESTS, NETWORK_LOGS))
    return scoring.churn_holdout(customers.day_states(layer.typed(CDR)), calls, logs, days)


def raw_to_bronze_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily bronze feeds from the raw sources (with a deterministic storm outage), read back per day."""
    return ingest.raw_to_bronze(spark, base, out or scratch_path(spark, "bronze"))


def rebuild_from_bronze_files(spark: SparkSession, base: str, bronze: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Write the landed rows as daily files, and rebuild the four silver tables from these files alone."""
    bronze = bronze or scratch_path(spark, "bronze-files")
    for spec in FEEDS:
        sinks.write_source_files(read_table(spark, base, spec.table), list(spec.raw_columns), f"{bronze}/{spec.feed}")
    return batch.rebuild_from_files(spark, bronze, warehouse or scratch_path(spark, "warehouse"))


def publish_marts(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Both marts checked as stored and published, each in one step that a crash cannot split."""
    return batch.publish_marts(spark, base, warehouse or scratch_path(spark, "warehouse"))


def tower_repair_priority(spark: SparkSession, base: str) -> DataFrame:
    """Towers that are down each day, ranked by the subscribers they leave without their closest tower."""
    layer = SilverLayer(spark, base)
    return repairs.tower_repair_priority(layer.measurements, layer.towers)


def tower_call_drops(spark: SparkSession, base: str) -> DataFrame:
    """Call drop rate per tower and day, with each call test placed where its phone was measured."""
    layer = SilverLayer(spark, base)
    return call_quality.tower_call_drops(layer.rows(CALL_TESTS), layer.rows(NETWORK_LOGS), layer.towers)


def voice_score_holdout(spark: SparkSession, base: str) -> DataFrame:
    """How well a model trained on earlier days predicts each day's voice scores from radio conditions."""
    return call_quality.voice_score_holdout(SilverLayer(spark, base).rows(CALL_TESTS))


def lost_coverage_areas(spark: SparkSession, base: str) -> DataFrame:
    """Connected areas where the storm turned usable signal into poor signal, to place mobile masts."""
    return coverage.lost_coverage_areas(SilverLayer(spark, base).rows(NETWORK_LOGS), ingest.STORM_DAY)


PHONE_TABLES = ("cdr_extracts", "radio_logs", "call_tests", "event_messages", "landed_events", "app_log_lines")


def pseudonymised_feeds(spark: SparkSession, base: str, out: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Copies of all feeds for analysts, without phone numbers; a new secret is drawn if none is given."""
    tables = {name: read_table(spark, base, name) for name in PHONE_TABLES}
    return pseudonyms.write_pseudonymised(tables, out or scratch_path(spark, "pseudonymised"), secret or secrets.token_bytes(32))


# ---------------------------------------------------------------- customers over time


def nightly_churn_mart_runs(spark: SparkSession, base: str, mart: str | None = None) -> DataFrame:
    """Customer-day mart after one incremental run for each day on which data landed."""
    layer = SilverLayer(spark, base)
    return nightly.run_nights(PublishedTable(spark, mart or scratch_path(spark, "nightly-mart")), *map(layer.typed, (CDR, CALL_TESTS, NETWORK_LOGS)))


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of what was known about a subscriber, with the days from and until which it held."""
    return customers.versions(customers.day_states(SilverLayer(spark, base).typed(CDR)))


def revenue_at_risk_projection(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and day, the coming thirty days' revenue at risk from poor voice quality and support calls."""
    layer = SilverLayer(spark, base)
    return customers.revenue_at_risk(customers.day_states(layer.typed(CDR)), layer.rows(CALL_TESTS))


def storm_effect_by_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Churn, support calls and call quality before and after the storm, by days of exposure."""
    layer = SilverLayer(spark, base)
    calls, logs = (silver.silver_rows(layer.typed(spec), spec) for spec in (CALL_TESTS, NETWORK_LOGS))
    periods = {"before": (HORIZON[0], ingest.STORM_DAY - dt.timedelta(days=1)), "after": (ingest.STORM_DAY, HORIZON[1])}
    return customers.storm_effect(customers.day_states(layer.typed(CDR)), calls, logs, periods)
