import datetime as dt
import json

from wattlake.sources import history

REPLIES = ("request_id bigint, site_id string, entity_id string, start_time timestamp, fetched_at timestamp, "
           "body string")
DAY = dt.datetime(2024, 1, 1)


def _state(entity, state, t):
    return {"entity_id": entity, "state": state, "last_changed": t, "attributes": {"friendly_name": "made up"}}


def test_flatten_shapes(spark):
    two = json.dumps([[_state("a", "1", "2024-01-01T01:00:00+00:00"), _state("a", "2", "2024-01-01T02:00:00+00:00")],
                      [_state("b", "3", "2024-01-01T01:00:00+00:00"), {"entity_id": "b", "state": 4}]])
    rows = [(1, "s1", "a", DAY, DAY, "[]"), (2, "s1", "a", DAY, DAY, "[[]]"), (3, "s1", "a", DAY, DAY, two),
            (4, "s1", "a", DAY, DAY, two[:40]), (5, "s1", "a", DAY, DAY, None), (6, "s1", "a", DAY, DAY, "[[1]]")]
    flat = history.flatten_history(spark.createDataFrame(rows, REPLIES)).collect()
    assert sorted(r.request_id for r in flat) == [3, 3, 3, 3]
    assert sorted((r.entity_id, r.state or "<null>") for r in flat) == [
        ("a", "1"), ("a", "2"), ("b", "3"), ("b", "<null>")]


def test_slices_take_latest_usable_reply_and_its_day(spark):
    old = json.dumps([[_state("a", "1", "2024-01-01T01:00:00+00:00")]])
    new = json.dumps([[_state("a", "2", "2024-01-01T03:00:00+00:00"), _state("a", "late", "2024-01-02T00:00:00+00:00"),
                       _state("b", "x", "2024-01-01T03:00:00+00:00")]])
    rows = [(1, "s1", "a", DAY, DAY, old), (2, "s1", "a", DAY, DAY + dt.timedelta(days=1), new),
            (3, "s1", "a", DAY, DAY + dt.timedelta(days=2), "[[{\"truncated")]
    got = history.history_sensor_day_slices(spark.createDataFrame(rows, REPLIES)).collect()
    assert [(r.state, r.request_id, r.date) for r in got] == [("2", 2, dt.date(2024, 1, 1))]
