"""A plain-Python statement of the export ingest rules, used as the expected result in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from tidyledger.plans.schema import EXPORT_FIELDS

_INT = re.compile(r"-?[0-9]+")
_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


class Rejected(Exception):
    pass


def decode(payload: bytes) -> str:
    text = payload.decode("utf-16-le")
    return text[1:] if text.startswith("﻿") else text


def envelope(text: str) -> tuple[str, str | None]:
    t = text.strip(" \t\r\n")
    starts, ends = t.startswith("["), t.endswith("]")
    if starts and ends:
        return "array", t
    if not starts and not ends:
        return "wrapped", "[" + t + "]"
    return "broken", None


def _no_constants(name):
    raise Rejected(name)


def _field(v, typ: str, max_len):
    if v is None:
        return None
    if typ in ("int", "bigint"):
        if isinstance(v, bool):
            raise Rejected("bool")
        if isinstance(v, int):
            x = v
        elif isinstance(v, str) and _INT.fullmatch(v):
            x = int(v)
        else:
            raise Rejected("not an integer")
        lo, hi = _RANGES[typ]
        if not lo <= x <= hi:
            raise Rejected("out of range")
        return x
    if typ == "double":
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            raise Rejected("not a number")
        return float(v)
    if not isinstance(v, str):
        raise Rejected("string field holds another JSON type")
    return v[:max_len]


def parse(text: str | None) -> list[list] | None:
    """Rows of a repaired document, or None when the document is rejected."""
    if text is None:
        return None
    try:
        arr = json.loads(text, parse_constant=_no_constants)
        if not isinstance(arr, list) or not all(isinstance(o, dict) for o in arr):
            return None
        return [[_field(o.get(key), typ, n) for key, _, typ, n in EXPORT_FIELDS] for o in arr]
    except (ValueError, Rejected):
        return None


def serial(s: float | None) -> dt.datetime | None:
    if s is None or math.isnan(s) or not -693_593 <= s < 2_958_466:
        return None
    d = math.trunc(s)
    ms = math.trunc((s - d) * 1000.0 * 60.0 * 60.0 * 24.0)
    tick = math.floor((3 * ms + 5) / 10)
    ms2 = math.floor((10 * tick + 1) / 3)
    return dt.datetime(1899, 12, 30) + dt.timedelta(days=d, milliseconds=ms2)


def ingest(files: list[tuple[str, bytes]]) -> tuple[list[tuple], dict[str, dict]]:
    """(lines, status per path) as ingest_exports states them."""
    lines, status = [], {}
    for path, payload in files:
        env, text = envelope(decode(payload))
        rows = parse(text)
        status[path] = {"has_bom": payload[:2] == b"\xff\xfe", "envelope": env, "accepted": rows is not None,
                        "records": None if rows is None else len(rows), "text": text}
        for row in rows or []:
            out = [serial(v) if c in ("admitted_at", "discharged_at") else v
                   for v, (_, c, _, _) in zip(row, EXPORT_FIELDS)]
            lines.append((path, *out))
    return lines, status


def unknown_keys(files: list[tuple[str, bytes]]) -> list[tuple[str, str, int]]:
    declared = {key for key, _, _, _ in EXPORT_FIELDS}
    out = []
    for path, payload in files:
        _, text = envelope(decode(payload))
        if text is None:
            continue
        try:
            arr = json.loads(text)
        except ValueError:
            continue
        if not isinstance(arr, list) or not all(isinstance(o, dict) for o in arr):
            continue
        counts: dict[str, int] = {}
        for o in arr:
            for k in o:
                if k not in declared:
                    counts[k] = counts.get(k, 0) + 1
        out += [(path, k, n) for k, n in counts.items()]
    return out
