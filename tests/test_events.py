import datetime as dt
import json

from wattlake.operators import clean, events

EVENTS = ("event_id bigint, site_id string, time_fired timestamp, sent_at timestamp, "
          "new_state struct<entity_id:string, state:string, last_changed:string>")
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _event(i, age_s, state="1.0", entity="sensor.a", site="s1"):
    return (i, site, T0, T0 + dt.timedelta(seconds=age_s), (entity, state, "2024-01-01T12:00:00+00:00"))


def test_drop_stale_uses_total_age(spark):
    ev = spark.createDataFrame([_event(1, 35.9), _event(2, 36), _event(3, 86410), _event(4, -1)], EVENTS)
    kept = [r.event_id for r in events.drop_stale(clean.state_changes(ev)).collect()]
    assert sorted(kept) == [1, 4]


def test_stale_counts_ignore_invalid_states(spark):
    ev = spark.createDataFrame([_event(1, 100), _event(2, 100, state="unavailable")], EVENTS)
    r = events.stale_drop_counts(events.valid_allowed_changes(ev, None)).collect()
    assert [(x.checked, x.stale) for x in r] == [(1, 1)]


def test_allow_list_and_null_states(spark):
    ev = spark.createDataFrame([_event(1, 1, entity="sensor.a"), _event(2, 1, entity="sensor.b"),
                                _event(3, 1, entity=None), _event(4, 1, site="s2", entity=None),
                                (5, "s1", T0, T0, None), _event(6, 1, state="on", site="s2")], EVENTS)
    allow = spark.createDataFrame([("s1", "sensor.a"), ("s1", "sensor.a")], "site_id string, entity_id string")
    kept = sorted(r.event_id for r in events.valid_allowed_changes(ev, allow).collect())
    assert kept == [1, 4, 6]


def test_encode_decode_round_trip(spark):
    # Made-up entity and state values, including Unicode and a NULL.
    ev = spark.createDataFrame([_event(1, 1, state="Ünterverteilung ✓"), _event(2, 1, state=None)], EVENTS)
    enc = {r.event_id: json.loads(bytes(r.value).decode("utf-8"))
           for r in events.encode_events(clean.state_changes(ev)).collect()}
    assert enc[1] == {"entity_id": "sensor.a", "state": "Ünterverteilung ✓", "last_changed": "2024-01-01T12:00:00+00:00"}
    assert enc[2]["state"] is None and set(enc[2]) == {"entity_id", "state", "last_changed"}


def test_decode_marks_corrupt_and_keeps_number_text(spark):
    # Made-up broker payloads: valid, numeric state, truncated, non-object, bad UTF-8, NULL, missing key.
    payloads = [b'{"entity_id": "sensor.a", "state": "12.5", "last_changed": "2024-01-01T00:00:00+00:00"}',
                b'{"entity_id": "sensor.a", "state": 2781.80, "attributes": {"state": 1}}',
                b'{"entity_id": "sensor.a", "state": "1', b'[1, 2]', b'\xc3\x28', None,
                b'{"state": "1"}', b'{"entity_id": 5}', b'{"entity_id": "sensor.b", "state": true}']
    msgs = spark.createDataFrame([(i, "s1", T0, p) for i, p in enumerate(payloads)],
                                 "message_id bigint, site_id string, enqueued_at timestamp, value binary")
    got = {r.message_id: r for r in events.decode_events(msgs).collect()}
    assert got[0].state == "12.5" and got[0].ts == dt.datetime(2024, 1, 1) and not got[0].corrupt
    assert got[1].state == "2781.80" and got[1].last_changed is None
    assert [got[i].corrupt for i in range(2, 8)] == [True] * 6
    assert got[2].entity_id is None
    assert not got[8].corrupt and got[8].state is None


def test_active_sensor_count_is_exact_for_small_counts(spark):
    ev = spark.createDataFrame([_event(i, 1, entity=f"sensor.e{i % 37}") for i in range(500)], EVENTS)
    r = events.active_sensor_count(events.valid_allowed_changes(ev, None)).collect()[0]
    assert r.entities == 37 and r.events == 500
