"""Plain-Python statements of the page and load rules, used as the expected side of tests.

They read the same Parquet tables with pandas and apply the rules record by record, with no
Spark involved, so a Spark plan that agrees with them is checked against an independent
reading of the rules.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pandas as pd

from runledger.entities import COUNTER, DOUBLE, ENTITIES, JSON, STRING, TIMESTAMP

_ISO = re.compile(
    r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?\s*(Z|[+-]\d{2}(?::?\d{2})?)?\s*$"
)


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse(body: str):
    """The body as a Python value, or None when it is not JSON or repeats a key."""
    try:
        return json.loads(body, object_pairs_hook=_no_dups, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except (ValueError, _Dup, RecursionError):
        return None


def file_state(body: str):
    doc = parse(body)
    parsed = isinstance(doc, dict)
    valid = parsed and doc.get("error") is None
    results = doc.get("results") if parsed else None
    return doc, parsed, valid, results if isinstance(results, list) else None


def to_timestamp(v):
    if not isinstance(v, str):
        return None
    m = _ISO.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, _ = m.groups()
    micro = int((frac or "0")[:6].ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


def to_counter(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        try:
            v = decimal.Decimal(v.strip())
        except decimal.InvalidOperation:
            return None
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
        if not d.is_finite():
            return None
        q = d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
        return q if len(q.as_tuple().digits) <= 38 else None
    return None


def to_double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    if isinstance(v, (int, decimal.Decimal, float)):
        return float(v)
    return None


def canonical(v) -> str:
    """JSON text of a value with sorted keys, for comparing JSON values."""
    def norm(x):
        if isinstance(x, decimal.Decimal):
            return float(x) if x != x.to_integral_value() else int(x)
        if isinstance(x, dict):
            return {k: norm(y) for k, y in x.items()}
        if isinstance(x, list):
            return [norm(y) for y in x]
        return x

    return json.dumps(norm(v), sort_keys=True, separators=(",", ":"))


def to_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, decimal.Decimal):
        return str(v)
    return canonical(v)


MISSING = object()


def convert(v, kind):
    """(value, failed) for one field value under the lenient conversion rules.

    ``MISSING`` is an absent key; ``None`` is JSON null, which a JSON column keeps as ``'null'``.
    """
    if v is MISSING:
        return None, False
    if v is None:
        return ("null" if kind == JSON else None), False
    if kind == STRING:
        return to_text(v), False
    if kind == JSON:
        return canonical(v), False
    out = {TIMESTAMP: to_timestamp, COUNTER: to_counter, DOUBLE: to_double}[kind](v)
    return out, out is None


def records(pages: pd.DataFrame, entity: str | None = None, once: bool = True):
    """(file row, position, record) for every element of results in valid files."""
    seen = set()
    out = []
    rows = pages.sort_values("file_path")
    for row in rows.itertuples(index=False):
        if entity is not None and row.entity != entity:
            continue
        _, _, valid, results = file_state(row.body)
        if not valid or results is None:
            continue
        if once:
            if (row.load_id, row.page) in seen:
                continue
            seen.add((row.load_id, row.page))
        for pos, rec in enumerate(results):
            out.append((row, pos, rec))
    return out


def record_bad(rec, spec) -> bool:
    if not isinstance(rec, dict) or rec.get("id") is None:
        return True
    return any(convert(rec.get(f.key, MISSING), f.kind)[1] for f in spec.fields)


def load_report(pages: pd.DataFrame, requests: pd.DataFrame) -> list[tuple]:
    out = []
    for req in requests.itertuples(index=False):
        spec = ENTITIES[req.entity]
        files = pages[pages.load_id == req.load_id]
        failed = sum(1 for b in files.body if not file_state(b)[2])
        recs = records(files)
        accepted = not any(record_bad(r, spec) for _, _, r in records(files, once=False))
        msg = (
            f"Successfully processed {len(recs)} {spec.label} (inserted new or updated existing)" if accepted else None
        )
        out.append((req.load_id, req.entity, files.page.nunique(), failed, len(recs), accepted, msg))
    return out


def merged(pages: pd.DataFrame, requests: pd.DataFrame, stored: pd.DataFrame, entity: str) -> list[tuple]:
    """The stored table after merging every accepted load of the entity, as row tuples."""
    spec = ENTITIES[entity]
    report = {r[0]: r[5] for r in load_report(pages[pages.entity == entity], requests[requests.entity == entity])}
    stamp = dict(zip(requests.load_id, requests.requested_at))
    best = {}
    for row, pos, rec in records(pages, entity, once=False):
        if not report.get(row.load_id, False):
            continue
        origin = (row.load_id, row.page, pos)
        rid = to_text(rec["id"])
        if rid not in best or origin > best[rid][0]:
            best[rid] = (origin, rec, row.load_id)
    rows = [tuple(_stored_value(v, spec, c) for c, v in zip(spec.columns, r)) for r in stored.itertuples(index=False)
            if r.id not in best]
    for rid, (_, rec, load_id) in best.items():
        vals = [convert(rec.get(f.key, MISSING), f.kind)[0] for f in spec.fields]
        rows.append(tuple(vals) + (pd.Timestamp(stamp[load_id]).to_pydatetime(),))
    return rows


def _stored_value(v, spec, column):
    kinds = {f.column: f.kind for f in spec.fields}
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if kinds.get(column) == JSON:
        return canonical(parse(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def accepted_loads(pages: pd.DataFrame, requests: pd.DataFrame, entity: str) -> set:
    return {r[0] for r in load_report(pages[pages.entity == entity], requests[requests.entity == entity]) if r[5]}


def winners(pages: pd.DataFrame, requests: pd.DataFrame, entity: str) -> dict:
    """id -> (origin, record) of the last-arriving record among accepted loads."""
    ok = accepted_loads(pages, requests, entity)
    best = {}
    for row, pos, rec in records(pages, entity, once=False):
        if row.load_id not in ok:
            continue
        origin = (row.load_id, row.page, pos)
        rid = to_text(rec["id"])
        if rid not in best or origin > best[rid][0]:
            best[rid] = (origin, rec)
    return best


def typed(rec, spec) -> list:
    return [convert(rec.get(f.key, MISSING), f.kind)[0] for f in spec.fields]


def stored_rows(stored: pd.DataFrame, spec) -> list[tuple]:
    return [tuple(_stored_value(v, spec, c) for c, v in zip(spec.columns, r)) for r in stored.itertuples(index=False)]
