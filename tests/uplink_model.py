"""A plain-Python model of the uplink frame rules, line by line.

It decodes each line with the standard ``json`` module (refusing NaN,
Infinity and repeated keys) and applies the acceptance and typing rules
independently of Spark, so the Spark ingest can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal

from fleetlens.sources.uplinks import FRAME_PATHS

EPOCH = dt.datetime(1970, 1, 1)
INT_RANGE = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


class _Refused(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def decode(line: str):
    return json.loads(line, object_pairs_hook=_no_dups, parse_constant=_no_constants)


def is_blank(line: str) -> bool:
    return line.strip() == "" or all(c.isspace() or c == "﻿" for c in line)


_MISSING = object()


def _get(d, path: str):
    cur = d
    for part in path[2:].replace("[0]", ".0").split("."):
        if part == "0":
            if not isinstance(cur, list) or not cur:
                return _MISSING
            cur = cur[0]
        else:
            if not isinstance(cur, dict) or part not in cur:
                return _MISSING
            cur = cur[part]
    return cur


def reject_reason(data) -> str | None:
    if not isinstance(data, dict):
        return "root"
    for sec in ("_devLocation", "txInfo", "object"):
        if sec in data and not isinstance(data[sec], dict):
            return sec
    if "rxInfo" in data:
        rx = data["rxInfo"]
        if not isinstance(rx, list) or not rx:
            return "rxInfo"
        if not isinstance(rx[0], dict):
            return "rxInfo[0]"
        if "location" in rx[0] and not isinstance(rx[0]["location"], dict):
            return "location"
    if data.get("_date") in (None, "") and "_timestamp" in data and data["_timestamp"] is None:
        return "_timestamp"
    return None


def _parse_iso(text) -> dt.datetime:
    if not isinstance(text, str):
        raise _Refused("time")
    if len(text.strip()) < 16:
        raise _Refused("time")
    try:
        t = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    except ValueError as exc:
        raise _Refused("time") from exc
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def event_time(data) -> dt.datetime:
    if data.get("_date") not in (None, ""):
        return _parse_iso(data["_date"])
    ms = data.get("_timestamp", 0)
    if isinstance(ms, bool) or not isinstance(ms, (int, float)):
        raise _Refused("time")
    us = int(Decimal(str(ms)).scaleb(3).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return EPOCH + dt.timedelta(microseconds=us)


def _typed(value, type_: str, name: str):
    if value is _MISSING or value is None:
        return None
    if isinstance(value, (dict, list)):
        raise _Refused(name)
    if type_ == "string":
        if isinstance(value, bool):
            return "true" if value else "false"
        return value if isinstance(value, str) else str(value)
    if type_ == "boolean":
        if isinstance(value, bool):
            return value
        if isinstance(value, str) and value.strip().lower() in ("true", "false"):
            return value.strip().lower() == "true"
        raise _Refused(name)
    if isinstance(value, bool):
        raise _Refused(name)
    if isinstance(value, str):
        try:
            value = Decimal(value.strip())
        except Exception as exc:
            raise _Refused(name) from exc
    if type_ == "double":
        out = float(value)
        if math.isinf(out) or math.isnan(out):
            raise _Refused(name)
        return out
    n = int(Decimal(str(value)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    lo, hi = INT_RANGE[type_]
    if not lo <= n <= hi:
        raise _Refused(name)
    return n


def classify(line: str):
    """('blank'|'reject'|'quarantine'|'accept', detail) for one line.

    For an accepted line the detail is a dict of the reading columns
    (``raw_object`` as a decoded value).
    """
    if is_blank(line):
        return "blank", None
    try:
        data = decode(line)
    except ValueError:
        return "reject", "json"
    reason = reject_reason(data)
    if reason:
        return "reject", reason
    try:
        row = {"time": event_time(data)}
        for name, path, type_ in FRAME_PATHS:
            row[name] = _typed(_get(data, path), type_, name)
    except _Refused as exc:
        return "quarantine", str(exc)
    row["raw_object"] = data.get("object", {})
    return "accept", row
