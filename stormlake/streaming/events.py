"""The network-event path: decode, land insert-only, cleanse since a cursor, roll up hourly.

All steps are DataFrame functions, so the same code serves a batch re-run,
a ``foreachBatch`` micro-batch and the tests. Deduplication is against the
whole target table (first write wins), which makes every step safe to
replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlake.functions.cleaning import clip, exact_mean, parse_iso_instant, strip_ws, utc_hour
from stormlake.functions.technology import classify

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
LIVE_CURSOR = "bronze_to_silver"
LOOKBACK = dt.timedelta(hours=1)
REFRESH_DAYS = 7
POOR_RSRP = -110.0
# Largest number of distinct batch keys broadcast by the insert-only merge.
BROADCAST_KEYS = 5_000_000

TEXT_FIELDS = ("event_id", "phone_number", "device_id", "network_type", "event_time")
NUMBER_FIELDS = ("rsrp", "sinr", "latitude", "longitude")
# Every field is read as text so that quoted numbers survive; numbers are parsed afterwards.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in ("event_id", "phone_number", "device_id", "network_type", "rsrp", "sinr", "latitude", "longitude", "event_time")]
)
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("rsrp", T.DoubleType()),
        T.StructField("sinr", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_time_raw", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("ingest_batch_id", T.StringType()),
    ]
)
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("rsrp", T.DoubleType()),
        T.StructField("sinr", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("bucket_hour", T.TimestampType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("avg_rsrp", T.DoubleType()),
        T.StructField("avg_sinr", T.DoubleType()),
        T.StructField("poor_signal_count", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("last_silver_watermark", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
HOURLY_COLUMNS = [f.name for f in HOURLY_SCHEMA.fields]


def micros(value: dt.datetime) -> int:
    return (value - EPOCH) // dt.timedelta(microseconds=1)


def from_micros(value: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=value)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the Python process time zone."""
    return F.timestamp_micros(F.lit(micros(value)))


# ---------------------------------------------------------------- decode and land


def _number(c: Column) -> Column:
    t = c
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic messages decoded with a declared schema into the nine event fields.

    Keeps ``msg_offset``, ``publish_time`` and ``payload``; ``_decodable``
    marks payloads that are a valid JSON object. Anything else decodes to
    nine nulls.
    """
    # the parser stops after the first value, so a field behind the payload shows that nothing else follows it,
    # and the number of fields that the payload is not followed by fields of its own
    framed = F.concat(F.lit('{"message":'), "payload", F.lit(',"complete":true}'))
    schema = T.StructType([T.StructField("message", PAYLOAD_SCHEMA), T.StructField("complete", T.BooleanType()), T.StructField("_corrupt", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    m = messages.withColumn("_p", F.from_json(framed, schema, options))
    ok = F.col("_p.message").isNotNull() & F.col("_p.complete") & F.col("_p._corrupt").isNull() & (F.size(F.json_object_keys(framed)) == 2)
    cols = {f: F.when(ok, F.col(f"_p.message.{f}")) for f in TEXT_FIELDS}
    cols.update({f: F.when(ok, _number(F.col(f"_p.message.{f}"))) for f in NUMBER_FIELDS})
    return m.select(
        "msg_offset",
        "publish_time",
        "payload",
        *[cols[f].alias(f) for f in ("event_id", "phone_number", "device_id", "network_type", "rsrp", "sinr", "latitude", "longitude", "event_time")],
        F.coalesce(ok, F.lit(False)).alias("_decodable"),
    )


def dedup_landing_batch(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One candidate per event id: greatest event_time text (null lowest), then greatest payload."""
    w = Window.partitionBy("event_id").orderBy(F.col("event_time").desc_nulls_last(), F.col("payload").desc_nulls_last())
    top = decoded.where(F.col("event_id").isNotNull()).withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return top.select(
        "event_id", "phone_number", "device_id", "network_type", "rsrp", "sinr", "latitude", "longitude",
        F.col("event_time").alias("event_time_raw"),
        *keep,
    )


def new_rows(candidates: DataFrame, target: DataFrame, key: str = "event_id", broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Candidates whose key is not yet in the target (insert-only merge).

    A load is small next to the history it merges into. When the batch has
    few enough distinct keys (counted first), they are broadcast and the
    target's key column is filtered where it is read, so the history is never
    shuffled; the keys found, at most one per batch key, are then broadcast
    into the anti join. A larger batch takes a plain shuffle anti join.
    Candidates with a null key never match and are kept.
    """
    keys = candidates.select(key).where(F.col(key).isNotNull()).distinct()
    if keys.count() > broadcast_keys:
        return candidates.join(target.select(key), key, "left_anti")
    seen = target.select(key).join(F.broadcast(keys), key, "left_semi").distinct()
    return candidates.join(F.broadcast(seen), key, "left_anti")


def stamp_landing(rows: DataFrame, ingested: Column, batch_id: Column) -> DataFrame:
    return rows.select(
        *[c for c in BRONZE_COLUMNS if c not in ("ingestion_timestamp", "ingest_batch_id")],
        ingested.alias("ingestion_timestamp"),
        batch_id.alias("ingest_batch_id"),
    )


def land(bronze: DataFrame, candidates: DataFrame, as_of: dt.datetime, batch_id: str) -> DataFrame:
    """Rows to append to bronze: candidates with new ids, stamped with the run time and id."""
    return stamp_landing(new_rows(candidates, bronze), ts_lit(as_of), F.lit(batch_id))


# ---------------------------------------------------------------- cursor and cleanse


def read_cursor(cursors: DataFrame | None, clean: DataFrame | None, name: str = LIVE_CURSOR) -> dt.datetime:
    """Saved cursor, else the clean table's newest ingestion time, else the epoch (one small row)."""
    if cursors is not None:
        row = cursors.where(F.col("pipeline_name") == name).select(F.unix_micros("last_silver_watermark")).first()
        if row is not None and row[0] is not None:
            return from_micros(row[0])
    if clean is not None:
        m = clean.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        if m is not None:
            return from_micros(m)
    return EPOCH


def since_cursor(bronze: DataFrame, cursor: dt.datetime, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Bronze rows ingested strictly after cursor - lookback, with an id."""
    return bronze.where((F.col("ingestion_timestamp") > ts_lit(cursor - lookback)) & F.col("event_id").isNotNull())


PHONE = r"^9[0-9]{8}\z"


def _normalised(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "event_id",
        strip_ws(F.col("phone_number")).alias("phone_number"),
        strip_ws(F.col("device_id")).alias("device_id"),
        classify(F.col("network_type"), "event").alias("network_type"),
        F.when(F.col("rsrp").isNotNull(), clip(F.col("rsrp"), -140.0, -60.0)).alias("rsrp"),
        F.when(F.col("sinr").isNotNull(), clip(F.col("sinr"), -20.0, 40.0)).alias("sinr"),
        "latitude",
        "longitude",
        parse_iso_instant(F.col("event_time_raw")).alias("event_time"),
        F.col("ingestion_timestamp").alias("ingested_at"),
    )


def reject_reason() -> Column:
    """First failed validation rule of a normalised event, null when it passes."""
    return (
        F.when(~F.coalesce(F.col("phone_number").rlike(PHONE), F.lit(False)), F.lit("bad_phone"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_gps"))
        .when(F.col("rsrp").isNull(), F.lit("no_rsrp"))
    )


def cleanse(bronze: DataFrame) -> DataFrame:
    """Newest row per id, normalised, then validated; invalid rows are dropped, not quarantined."""
    w = Window.partitionBy("event_id").orderBy(F.col("ingestion_timestamp").desc_nulls_last())
    newest = bronze.where(F.col("event_id").isNotNull()).withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return _normalised(newest).where(reject_reason().isNull()).select(*CLEAN_COLUMNS)


def reject_reasons(bronze: DataFrame) -> DataFrame:
    rejected = _normalised(bronze.where(F.col("event_id").isNotNull())).withColumn("reason", reject_reason())
    return rejected.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def advance_cursor(cursors: DataFrame, clean: DataFrame, as_of: dt.datetime, name: str = LIVE_CURSOR) -> DataFrame:
    """Cursor table with ``name`` moved to the clean table's newest ingestion time."""
    newest = clean.agg(F.max("ingested_at").alias("last_silver_watermark")).select(
        F.lit(name).alias("pipeline_name"), "last_silver_watermark", ts_lit(as_of).alias("updated_at")
    )
    others = cursors.where(F.col("pipeline_name") != name).select(*[f.name for f in CURSOR_SCHEMA.fields])
    return others.unionByName(newest)


# ---------------------------------------------------------------- hourly rollup


def hour_floor(value: dt.datetime) -> dt.datetime:
    return value.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


AS_OF = dt.datetime(2026, 2, 5, 0, 30, tzinfo=UTC)


def refresh_cutoff(as_of: dt.datetime, days: int = REFRESH_DAYS) -> dt.datetime:
    """One hour-aligned cutoff for both the delete and the insert side."""
    return hour_floor(as_of) - dt.timedelta(days=days)


def hourly_rollup(clean: DataFrame, updated_at: Column) -> DataFrame:
    """Tumbling UTC hour x network type: count, mean RSRP and SINR, poor-signal count."""
    return clean.groupBy(utc_hour(F.col("event_time")).alias("bucket_hour"), "network_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        exact_mean(F.col("rsrp")).alias("avg_rsrp"),
        exact_mean(F.col("sinr")).alias("avg_sinr"),
        F.count_if(F.col("rsrp") < POOR_RSRP).cast("bigint").alias("poor_signal_count"),
    ).withColumn("updated_at", updated_at)


def hourly_signal(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    return hourly_rollup(clean, ts_lit(as_of)).select(*HOURLY_COLUMNS)


def utc_day(instant: Column) -> Column:
    """The UTC day of an instant, as days since 1970."""
    return F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int")


def refresh_hourly(previous: DataFrame | None, clean: DataFrame, as_of: dt.datetime, days: int = REFRESH_DAYS) -> DataFrame:
    """Hourly table after rebuilding buckets at or after the cutoff; older buckets stay frozen."""
    cutoff = ts_lit(refresh_cutoff(as_of, days))
    rebuilt = hourly_rollup(clean.where(F.col("event_time") >= cutoff), ts_lit(as_of)).select(*HOURLY_COLUMNS)
    if previous is None:
        return rebuilt
    return previous.where(F.col("bucket_hour") < cutoff).select(*HOURLY_COLUMNS).unionByName(rebuilt)


# ---------------------------------------------------------------- closed form of a run schedule


def scheduled_sync_hourly(
    decoded: DataFrame,
    first_run: dt.datetime,
    last_run: dt.datetime,
    step: dt.timedelta = dt.timedelta(minutes=15),
    days: int = REFRESH_DAYS,
) -> DataFrame:
    """Hourly table left by running the sync at every ``step`` from ``first_run`` to ``last_run``.

    Computed in one pass instead of replaying every run: an id lands in the
    first run at or after its first publication, from the copies published
    by then; it is clean from that run on; a bucket keeps what its last
    rebuilding run saw, i.e. the last run whose cutoff is not after it.
    """
    step_us = step // dt.timedelta(microseconds=1)
    t0_us = micros(first_run)
    tn_us = micros(last_run)
    hour_us = 3_600_000_000
    day_us = 86_400_000_000

    pub_us = F.unix_micros(F.col("publish_time"))
    msgs = decoded.where(F.col("event_id").isNotNull()).withColumn("_pub", pub_us)
    first_pub = msgs.groupBy("event_id").agg(F.min("_pub").alias("_first"))
    # the first run at or after the first publication
    ahead = F.greatest(F.col("_first") - F.lit(t0_us), F.lit(0))
    run_us = F.lit(t0_us) + F.ceil(ahead / F.lit(step_us)).cast("bigint") * F.lit(step_us)
    runs = first_pub.withColumn("_run", run_us).where(F.col("_run") <= F.lit(tn_us)).select("event_id", "_run")
    visible = msgs.join(runs, "event_id").where(F.col("_pub") <= F.col("_run"))
    bronze = dedup_with_run(visible)
    clean = cleanse(bronze)
    bucket = utc_hour(F.col("event_time"))
    # last run t with hour(t) - days <= bucket, i.e. t < bucket + days + 1 hour
    limit_us = F.unix_micros(bucket) + F.lit(days * day_us + hour_us)
    last_rebuild = F.least(
        F.lit(t0_us) + F.floor((limit_us - F.lit(1) - F.lit(t0_us)) / F.lit(step_us)).cast("bigint") * F.lit(step_us),
        F.lit(tn_us),
    )
    eligible = clean.withColumn("_tb", last_rebuild).where(
        (F.col("_tb") >= F.lit(t0_us)) & (F.unix_micros(F.col("ingested_at")) <= F.col("_tb"))
    )
    return (
        eligible.groupBy(bucket.alias("bucket_hour"), "network_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            exact_mean(F.col("rsrp")).alias("avg_rsrp"),
            exact_mean(F.col("sinr")).alias("avg_sinr"),
            F.count_if(F.col("rsrp") < POOR_RSRP).cast("bigint").alias("poor_signal_count"),
            F.max("_tb").alias("_tb"),
        )
        .withColumn("updated_at", F.timestamp_micros(F.col("_tb")))
        .select(*HOURLY_COLUMNS)
    )


def dedup_with_run(visible: DataFrame) -> DataFrame:
    """Landing candidates per id among the copies visible at its landing run, stamped with that run."""
    cand = dedup_landing_batch(visible, keep=("_run",))
    return stamp_landing(
        cand,
        F.timestamp_micros(F.col("_run")),
        F.concat(F.lit("run-"), F.date_format(F.timestamp_micros(F.col("_run")), "yyyyMMdd'T'HHmm")),
    )


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
