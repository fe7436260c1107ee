"""Plain-Python statements of the detector rules, used as brute-force checks."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import Decimal

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
END_OF_9999 = 253402300800


def _no_constants(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_no_constants)


def clean(value):
    if value is None:
        return None
    text = value.replace("\\", "")
    start = text.find("{")
    end = text.rfind("}")
    if start < 0 or end < start:
        return ""
    return text[start : end + 1]


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, int) or v == 0 or 1e-3 <= abs(v) < 1e7:
        return str(v)
    # Spark writes other doubles as a number below 10 and a power of ten.
    sign, digits, exponent = Decimal(repr(v)).normalize().as_tuple()
    first, *rest = map(str, digits)
    return f"{'-' * sign}{first}.{''.join(rest) or 0}E{exponent + len(rest)}"


def parse(value):
    """(reason, event_seconds, category_id, ip, event_type) for one raw value."""
    text = clean(value)
    if text is None or text == "":
        return ("no_object", None, None, None, None)
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return ("malformed", None, None, None, None)
    if not isinstance(obj, dict):
        return ("malformed", None, None, None, None)
    fields = {k: obj.get(k) for k in ("unix_time", "category_id", "ip", "type")}
    ut, cat, ip, typ = fields.values()
    if ut is not None and not _is_number(ut):
        return ("malformed", None, None, None, None)
    if cat is not None and not (isinstance(cat, int) and not isinstance(cat, bool) and INT_MIN <= cat <= INT_MAX):
        return ("malformed", None, None, None, None)
    for v in (ip, typ):
        if v is not None and not (isinstance(v, str) or _is_number(v)):
            return ("malformed", None, None, None, None)
    if any(v is None for v in fields.values()):
        return ("missing_field", None, None, None, None)
    seconds = math.trunc(ut) if not (isinstance(ut, float) and math.isinf(ut)) else None
    if seconds is None or not (0 <= seconds < END_OF_9999):
        return ("bad_time", None, None, None, None)
    return (None, int(seconds), int(cat), _as_text(ip), _as_text(typ))


def expiring_entries(times, ttl):
    """Greedy replay over one IP's sorted distinct times: [(start, hits)]."""
    times = sorted(set(times))
    out = []
    i = 0
    while i < len(times):
        start = times[i]
        j = i
        while j < len(times) and times[j] < start + ttl:
            j += 1
        out.append((start, j - i))
        i = j
    return out


def group_counts(rows, key):
    counts = defaultdict(int)
    for r in rows:
        counts[key(r)] += 1
    return counts
