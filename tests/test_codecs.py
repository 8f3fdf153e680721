"""Message encoding and decoding checked against Python's json module on the smallest tables."""

from __future__ import annotations

import json
import os

from wattlake.plans import queries
from wattlake.plans.inputs import Inputs


def _python_decode(value: bytes | None):
    """Reference decoding with the standard library: (entity_id, state, last_changed) or None if corrupt."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_float=lambda s: ("number", s), parse_int=lambda s: ("number", s))
    except (UnicodeDecodeError, json.JSONDecodeError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("entity_id"), str):
        return None
    st = obj.get("state")
    state = st if isinstance(st, str) else st[1] if isinstance(st, tuple) else None
    lc = obj.get("last_changed")
    return obj["entity_id"], state, lc if isinstance(lc, str) else None


def test_decode_matches_python_json(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    raw = {r.message_id: r.value for r in spark.read.parquet(os.path.join(root, "wire_messages.parquet")).collect()}
    decoded = queries.decode_events(spark, root).collect()
    assert len(decoded) == spark.read.parquet(os.path.join(root, "wire_messages.parquet")).count()
    for r in decoded:
        want = _python_decode(raw[r.message_id])
        if want is None:
            assert r.corrupt and r.entity_id is None
        else:
            assert not r.corrupt and (r.entity_id, r.state, r.last_changed) == want


def test_encode_round_trips_exactly(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    changes = sorted((r.event_id, r.entity_id, r.state, r.last_changed)
                     for r in Inputs(spark, root).changes().collect())
    encoded = []
    for r in queries.encode_events(spark, root).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == {"entity_id", "state", "last_changed"}
        encoded.append((r.event_id, obj["entity_id"], obj["state"], obj["last_changed"]))
    assert encoded and sorted(encoded) == changes
