"""Plain-Python versions of the message and changelog jobs, row by row, for small tables.

They follow the stated rules literally and share no code with the library, so
agreeing with them checks the Spark jobs' logic.
"""

from __future__ import annotations

import datetime
import json
import math
import re

import pyarrow.parquet as pq

REQUIRED = ["latitude", "longtitude", "timeReceived", "busID", "phase", "routeID", "nextStopDistance", "nextStopID"]
ISO_MINUTE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$")


def load(base_dir: str, name: str) -> list[dict]:
    table = pq.read_table(f"{base_dir}/{name}.parquet")
    rows = table.to_pylist()
    for row in rows:
        for key, value in row.items():
            if isinstance(value, datetime.datetime) and value.tzinfo is not None:
                row[key] = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return rows


def parse_object(text):
    """The JSON object at the start of ``text`` (trailing text ignored), or None."""
    if text is None:
        return None
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    value = float(value)
    return value if math.isfinite(value) else None


def integer(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -(2**31) <= value < 2**31 else None


def text(value):
    return value if isinstance(value, str) else None


def bus_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    return json.dumps(value, separators=(",", ":"))


def iso_minute(value):
    if not isinstance(value, str):
        return None
    m = ISO_MINUTE.match(value)
    if not m:
        return None
    try:
        return datetime.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def first_deliveries(messages):
    first = {}
    for row in messages:
        key = row["msg_key"]
        if key is not None and (key not in first or row["seq"] < first[key]["seq"]):
            first[key] = row
    return [r for r in messages if r["msg_key"] is None or first[r["msg_key"]] is r]


def delivered(messages):
    return [r for r in first_deliveries(messages) if r["value"] not in (None, "")]


def decode(messages):
    pings, rejects = [], []
    for row in delivered(messages):
        obj = parse_object(row["value"])
        if obj is None:
            rejects.append((row["seq"], row["value"], "invalid_json"))
        elif any(k not in obj for k in REQUIRED):
            rejects.append((row["seq"], row["value"], "missing_field"))
        else:
            pings.append(
                (
                    row["seq"],
                    number(obj.get("latitude")),
                    number(obj.get("longtitude")),
                    iso_minute(obj.get("timeReceived")),
                    bus_text(obj.get("busID")),
                    number(obj.get("distanceAlong")),
                    integer(obj.get("directionID")),
                    text(obj.get("phase")),
                    text(obj.get("routeID")),
                    number(obj.get("nextStopDistance")),
                    text(obj.get("nextStopID")),
                )
            )
    return pings, rejects


def keyed(messages):
    out = []
    for row in delivered(messages):
        obj = parse_object(row["value"])
        if obj is not None and obj.get("busID") is not None:
            out.append({**row, "bus_key": bus_text(obj["busID"]), "obj": obj})
    return out


def latest(rows, key, order):
    best = {}
    for row in rows:
        k = key(row)
        if k not in best or order(row) > order(best[k]):
            best[k] = row
    return best


def retried(messages):
    groups = {}
    for row in messages:
        if row["msg_key"] is not None:
            groups.setdefault(row["msg_key"], []).append(row)
    out = []
    for key, rows in groups.items():
        if len(rows) >= 2:
            out.append(
                (
                    key,
                    len(rows),
                    min(r["seq"] for r in rows),
                    max(r["seq"] for r in rows),
                    min(r["ingest_time"] for r in rows),
                    max(r["ingest_time"] for r in rows),
                    len({r["value"] for r in rows}) == 1,
                )
            )
    return out


def records(changelog):
    by_offset = {}
    for row in changelog:
        by_offset.setdefault(row["topic_offset"], row)
    return list(by_offset.values())


SERVING_KEYS = ["latitude", "longtitude", "nextStopDistance", "nextStopID", "phase", "routeID", "timeReceived", "busID"]


def classify(record):
    value = record["value"]
    if value is None:
        return ("tombstone", None) if record["bus_key"] is not None else ("skip", None)
    if value == "":
        return ("skip", None)
    obj = parse_object(value)
    if obj is None:
        return ("reject", "invalid_json")
    if any(k not in obj for k in SERVING_KEYS) or obj.get("busID") is None:
        return ("reject", "missing_field")
    return ("update", obj)


def serving_row(obj):
    def num_text(v):
        n = number(v)
        return None if n is None else repr(n)

    return (
        bus_text(obj["busID"]),
        num_text(obj["latitude"]),
        num_text(obj["longtitude"]),
        num_text(obj["nextStopDistance"]),
        text(obj["nextStopID"]),
        text(obj["phase"]),
        text(obj["routeID"]),
        text(obj["timeReceived"]),
    )


def last_applicable(changelog):
    last = {}
    for rec in records(changelog):
        kind, obj = classify(rec)
        if kind == "tombstone":
            bus, entry = rec["bus_key"], (rec["topic_offset"], None)
        elif kind == "update":
            row = serving_row(obj)
            bus, entry = row[0], (rec["topic_offset"], row)
        else:
            continue
        if bus not in last or entry[0] > last[bus][0]:
            last[bus] = entry
    return last


STATE_COLUMNS = ["busid", "latitude", "longitude", "nextstopdistance", "nextstopid", "phase", "routeid", "timereceived"]


def synced(state, changelog):
    table = {r["busid"]: tuple(r[c] for c in STATE_COLUMNS) for r in state}
    for bus, (_, row) in last_applicable(changelog).items():
        if row is None:
            table.pop(bus, None)
        else:
            table[bus] = row
    return table
