"""Spells of poor signal while events arrive late, twice and in several batches."""

import datetime as dt
import json
import random

from stormlake.streaming.spells import PoorSignalSpells
from stormlake.streaming.streams import MESSAGE_SCHEMA

START = dt.datetime(2026, 1, 30, 12, tzinfo=dt.timezone.utc)


def made_up_messages(draw, n):
    """Messages made up for this test: three phones over three days, some repeated with another signal, some invalid."""
    sent = []
    for offset in range(n):
        if sent and draw.random() < 0.15:
            event = {**draw.choice(sent), "rsrp": -60.0}
        else:
            time = START + dt.timedelta(hours=draw.randrange(72))
            phone = draw.choice(["900000001", "900000002", " 900000003", "12"])
            event = {"event_id": f"E{offset}", "phone_number": phone, "event_time": time.isoformat(), "rsrp": draw.choice([-120.0, -115.5, -110.0, -90.0, -118.0]), "latitude": 39.7, "longitude": -8.8}
        sent.append(event)
        yield offset, 0, START, json.dumps(event)


def by_hand(rows):
    first = {}
    for _, _, _, payload in sorted(rows):
        event = json.loads(payload)
        first.setdefault(event["event_id"], event)
    phones = {}
    for event in first.values():
        if len(event["phone_number"].strip()) == 9:
            phones.setdefault(event["phone_number"].strip(), []).append((dt.datetime.fromisoformat(event["event_time"]), event["event_id"], event["rsrp"]))
    spells = []
    for phone, events in phones.items():
        current = None
        for time, name, rsrp in sorted(events):
            if rsrp < -110:
                if current is None:
                    current = [phone, name, time, time, 0, rsrp, None]
                    spells.append(current)
                current[3:6] = time, current[4] + 1, min(current[5], rsrp)
            elif current is not None:
                current[6], current = time, None
    return sorted((p, f, s.timestamp(), t.timestamp(), n, r, e and e.timestamp()) for p, f, s, t, n, r, e in spells)


def found(spells):
    columns = "phone_number, first_event_id, unix_micros(start_time) / 1e6D, unix_micros(last_poor_time) / 1e6D, events, min_rsrp, unix_micros(end_time) / 1e6D"
    return sorted(tuple(r) for r in spells.read().selectExpr(*columns.split(", ")).collect())


def test_late_events_correct_the_spells_of_earlier_batches(spark, tmp_path):
    rows = list(made_up_messages(random.Random(5), 240))
    topic, spells = str(tmp_path / "topic.parquet"), PoorSignalSpells(spark, str(tmp_path / "spells"))
    for upto, since in ((100, 0), (170, 100), (240, 170)):
        spark.createDataFrame(rows[since:upto], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        spells.follow(topic)
        assert found(spells) == by_hand(rows[:upto])
    spells._follow(spark.createDataFrame(rows[170:], MESSAGE_SCHEMA), 2)  # a batch that is repeated after a crash
    assert found(spells) == by_hand(rows)
