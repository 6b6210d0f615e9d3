"""A plain-Python model of the record rules, for checking the Spark jobs.

It parses every payload with the standard ``json`` module (numbers kept as
their text, the last of duplicated keys winning) and applies the rules one
record at a time, the slow and obvious way.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

MISSING = object()


class Num(str):
    """A JSON number, kept as the text it was written with."""

    kind = "integer"


class Dec(Num):
    kind = "decimal"


class Pairs(list):
    """A JSON object as its (key, value) pairs in order, duplicates kept."""

    def get(self, key, default=MISSING):
        found = default
        for k, v in self:
            if k == key:
                found = v
        return found


def _no_constants(name):
    raise ValueError(name)


def parse(payload):
    """(valid, value) of a payload; objects become :class:`Pairs`."""
    if payload is None or payload == "":
        return False, None
    try:
        return True, json.loads(
            payload, object_pairs_hook=Pairs, parse_int=Num, parse_float=Dec, parse_constant=_no_constants
        )
    except ValueError:
        return False, None


def at(value, path):
    for seg in path:
        if isinstance(value, Pairs):
            value = value.get(seg)
        elif isinstance(value, list) and seg.isdigit() and (seg == "0" or not seg.startswith("0")):
            i = int(seg)
            value = value[i] if i < len(value) else MISSING
        else:
            return MISSING
        if value is MISSING:
            return MISSING
    return value


def json_type(v):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Num):
        return v.kind
    if isinstance(v, str):
        return "string"
    if isinstance(v, Pairs):
        return "object"
    return "array"


def text(v):
    if v is MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (Pairs, list)):
        return ""
    return str(v)


def _numeric_text(s: str):
    s = s.strip()
    try:
        return int(s)
    except ValueError:
        pass
    try:
        f = float(s)
    except ValueError:
        return 0
    if math.isnan(f) or math.isinf(f) or "_" in s:
        return 0
    return int(f)


def long_of(v):
    if v is MISSING:
        return None
    if v is None or isinstance(v, (Pairs, list)):
        return 0
    if isinstance(v, bool):
        return 1 if v else 0
    return _numeric_text(str(v))


def dump(v) -> str:
    """Compact JSON text: no white space outside strings, key order and number text kept."""
    if isinstance(v, Pairs):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(dump(x) for x in v) + "]"
    if isinstance(v, Num):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


H = ("eventRecordHeader",)


class Record:
    """One distinct message with its decoded fields."""

    def __init__(self, row: dict):
        self.tp = row["topic_partition"]
        self.offset = row["msg_offset"]
        self.key = row["msg_key"]
        self.ts = row["msg_ts"]
        self.payload = row["payload"]
        self.valid, self.doc = parse(self.payload)
        doc = self.doc if self.valid else MISSING
        self.event_id = at(doc, H + ("EventId",))
        self.result = at(doc, H + ("Result",))
        self.start = at(doc, H + ("StartTime",))
        self.end = at(doc, H + ("EndTime",))
        self.cause = at(doc, H + ("Cause",))
        self.code = at(doc, H + ("Cause", "ErrorCode"))
        self.sub = at(doc, H + ("Cause", "SubCause"))
        self.proto = at(doc, H + ("Cause", "SubCause", "SubProtocol"))
        self.sub_error = at(doc, H + ("Cause", "SubCause", "SubError"))
        self.user = at(doc, H + ("KeyIds", "ServedUser"))

    @property
    def event_type(self):
        return text(self.event_id)

    @property
    def failed(self):
        return text(self.result) == "1"

    @property
    def has_code(self):
        return isinstance(self.cause, Pairs) and self.code is not MISSING

    def bad_histogram(self):
        return not self.valid or self.event_id is MISSING

    def bad_duration(self):
        return self.bad_histogram() or self.start is MISSING or self.end is MISSING

    def bad_counters(self):
        if self.bad_histogram() or self.result is MISSING:
            return True
        if self.failed:
            if not isinstance(self.cause, Pairs) or self.code is MISSING:
                return True
            if self.sub is not MISSING and self.proto is MISSING:
                return True
            if text(self.proto) == "Diameter" and self.sub_error is MISSING:
                return True
        return False

    def token(self):
        """Subscriber number to mask, or None when the record cannot be masked."""
        if not self.valid or json_type(self.user) != "string" or len(self.user) < 23:
            return None
        return self.user[11:23]

    def counters(self):
        f = self.failed
        sub = f and self.sub is not MISSING
        proto = text(self.proto) if sub else None
        dia = proto == "Diameter"
        code = text(self.code) or ""
        se = text(self.sub_error) or ""
        return [
            int(f), int(not f),
            int(f and code.startswith("4")), int(f and code.startswith("5")), int(f and code.startswith("6")),
            int(sub), int(proto == "DNS"), int(dia),
            int(dia and se.startswith("3")), int(dia and se.startswith("4")), int(dia and se.startswith("5")),
        ]


def load_records(folder: str) -> list[Record]:
    table = pq.read_table(f"{folder}/signal_records.parquet").to_pylist()
    seen = {}
    for row in table:
        seen.setdefault((row["topic_partition"], row["msg_offset"]), row)
    return [Record(r) for r in seen.values()]


def window_start(ts: datetime, seconds: int) -> datetime:
    micros = int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
    step = seconds * 1_000_000
    start = micros - micros % step
    return datetime(1970, 1, 1) + timedelta(microseconds=start)


def naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def late_flags(records: list[Record], good) -> dict:
    """(tp, offset) -> is_late for good records, by the per-partition, per-event-type clock."""
    by_clock = defaultdict(list)
    for r in records:
        if good(r):
            by_clock[(r.tp, r.event_type)].append(r)
    out = {}
    for rs in by_clock.values():
        rs.sort(key=lambda r: r.offset)
        clock = None
        for r in rs:
            end = window_start(r.ts, 1) + timedelta(seconds=1)
            out[(r.tp, r.offset)] = clock is not None and naive(clock) >= end
            clock = r.ts if clock is None or r.ts > clock else clock
    return out


def counters_by_window(records, seconds, good, late=None):
    out = defaultdict(lambda: [0] * 11)
    for r in records:
        if not good(r) or (late and late.get((r.tp, r.offset))):
            continue
        key = (r.event_type, window_start(r.ts, seconds))
        out[key] = [a + b for a, b in zip(out[key], r.counters())]
    return dict(out)


def histogram_by_window(records, seconds, late=None):
    out = {}
    for r in records:
        if r.bad_histogram() or (late and late.get((r.tp, r.offset))):
            continue
        h = out.setdefault((r.event_type, window_start(r.ts, seconds)), {})
        if r.has_code:
            c = long_of(r.code)
            h[c] = h.get(c, 0) + 1
    return out


def durations_by_window(records, seconds, late=None):
    out = {}
    for r in records:
        if r.bad_duration() or (late and late.get((r.tp, r.offset))):
            continue
        n, s = out.get((r.event_type, window_start(r.ts, seconds)), (0, 0))
        out[(r.event_type, window_start(r.ts, seconds))] = (n + 1, s + long_of(r.end) - long_of(r.start))
    return out
