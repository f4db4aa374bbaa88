"""Plain-Python implementations used to check the Spark plans on small tables.

They read the same Parquet files with pyarrow and follow the written rules of
each job step by step, with the standard csv, json and ast modules for parsing.
"""

from __future__ import annotations

import ast
import csv
import io
import json
import math
import re

import pyarrow.parquet as pq

LISTED = ("TechTrendEnergyPatent", "TechTrendLithiumBatteries", "TechTrendMetaverse")
FIELDS = ("technologyName", "technologyCode", "totalPatentsInTechnology", "worldClassPatentsInTechnology", "specialisation")
ATTRS = ("owner", "totalPatents", "environment", "environmentWorldClass")
NUMBER = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?(?:inf|infinity)$", re.I)
PATH = re.compile(r"(?:^|/)universe/([^/]+)/([0-9]{8})/[^/]+$")


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def nan_key(v):
    return ("nan",) if isinstance(v, float) and math.isnan(v) else v


def row_key(r):
    return tuple(nan_key(r[k]) for k in r)


def none_first(v):
    if v is None:
        return (0,)
    if isinstance(v, float) and math.isnan(v):
        return (2,)
    return (1, v)


def split_line(line, sep):
    rows = list(csv.reader(io.StringIO(line), delimiter=sep))
    return rows[0] if rows else []


def to_numeric(text):
    if text is None:
        return None
    t = text.strip()
    if NUMBER.match(t) or INF.match(t):
        return float(t)
    return None


def clean_text(v):
    if v is None or v.lower() in ("nan", "none"):
        return ""
    return v


def truncate(v):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    return int(v)


def typed_detail(r):
    spec = r["specialisation"]
    spec = None if spec is not None and math.isnan(spec) else spec
    return (
        clean_text(r["technologyName"]),
        clean_text(r["technologyCode"]),
        r["totalPatentsInTechnology"],
        truncate(r["worldClassPatentsInTechnology"]),
        spec,
    )


def usable(rows, cutoffs=None):
    seen, out = set(), []
    for r in rows:
        if r["vendor"] in LISTED and r["entityId"] is not None and (cutoffs is None or r["cutoff"] in cutoffs):
            k = row_key(r)
            if k not in seen:
                seen.add(k)
                out.append(r)
    return out


def wide_snapshot(rows, cutoffs):
    groups = {}
    for r in usable(rows, cutoffs):
        groups.setdefault((r["cutoff"], r["entityId"]), {}).setdefault(r["vendor"], []).append(r)
    out = []
    for (c, e), per in groups.items():
        row = [c, e]
        for v in LISTED:
            rs = per.get(v)
            if not rs:
                row += [None] * 5
                continue
            first = min(rs, key=lambda r: (r["delivered_at"], r["batch_id"], *[none_first(r[a]) for a in ATTRS]))
            row += [first[a] for a in ATTRS]
            row.append(sorted((typed_detail(r) for r in rs), key=lambda d: tuple(none_first(x) for x in d)))
        out.append(tuple(row))
    return out


def extract_pages(root):
    """{file_name: (index, cutoff_text, header, [(line_no, line, fields)])} of well-formed lines."""
    pages = {}
    lines = table(root, "extract_lines")
    headers = {r["file_name"]: split_line(r["line"], "|") for r in lines if r["line_no"] == 0}
    for r in lines:
        if r["line_no"] == 0 or r["file_name"] not in headers:
            continue
        m = PATH.search(r["file_name"])
        fields = split_line(r["line"], "|")
        h = headers[r["file_name"]]
        entry = pages.setdefault(r["file_name"], (m.group(1), m.group(2), h, []))
        if len(fields) == len(h):
            entry[3].append((r["line_no"], r["line"], fields))
    for f, h in headers.items():
        if f not in pages:
            m = PATH.search(f)
            pages[f] = (m.group(1), m.group(2), h, [])
    return pages


def parse_cell(text):
    """(records, reason) with records as five-text tuples, or (None, reason) for a bad cell."""
    if text is None or text.strip() == "":
        return [], None
    t = text.strip()
    value = None
    for loader in (json.loads, ast.literal_eval):
        try:
            value = loader(t)
            break
        except Exception:
            continue
    if not isinstance(value, list) or not all(isinstance(x, dict) for x in value):
        return None, "malformed"
    if any(set(d) - set(FIELDS) for d in value):
        return None, "unknown_field"
    if any(set(FIELDS) - set(d) for d in value):
        return None, "missing_field"
    def text_of(x):
        return None if x is None else (x if isinstance(x, str) else json.dumps(x))
    return [tuple(text_of(d[f]) for f in FIELDS) for d in value], None


def close(a, b, rtol=1e-5, atol=1e-8):
    if a is None and b is None:
        return True
    if a is None or b is None:
        return False
    if a == b:
        return True
    if math.isinf(a) or math.isinf(b):
        return False
    return abs(a - b) <= max(rtol * max(abs(a), abs(b)), atol)


def reconcile_run(root, index, cutoff, vendor_items, rows=None, pages=None):
    """Status counts {(vendor, status): n} and bad-cell count of one run, by the pairing rules."""
    import datetime as dt

    rows = rows if rows is not None else table(root, "tech_stats")
    pages = pages if pages is not None else extract_pages(root)
    c = dt.date.fromisoformat(cutoff)
    ymd = c.strftime("%Y%m%d")
    vendors = vendor_items.split(",")
    lines = set()
    for f, (ix, d, header, data) in pages.items():
        if ix == index and d == ymd:
            for _, line, fields in data:
                lines.add((tuple(header), line, tuple(fields)))
    src_entities = {r["entityId"] for r in rows if r["cutoff"] == c and r["vendor"] in LISTED and r["entityId"] is not None}
    pub = {}
    bad = 0
    for header, _, fields in lines:
        bound = dict(zip(header, fields)) if len(set(header)) == len(header) else {h: fields[header.index(h)] for h in header}
        e = bound.get("internalId")
        if e not in src_entities:
            continue
        for v in vendors:
            if not any(h.endswith("@" + v) for h in header):
                continue
            cell = bound.get(f"technologydetails@{v}")
            recs, reason = (None, "absent") if cell is None else parse_cell(cell)
            if recs is None:
                bad += 1
                continue
            for name, code, total, wc, ratio in recs:
                pub.setdefault((e, v, name), []).append((code, to_numeric(total), wc, to_numeric(ratio)))
    shared = {dict(zip(h, f)).get("internalId") for (h, _line, f) in lines} & src_entities
    src = {}
    for r in usable(rows, {c}):
        if r["entityId"] in shared and r["vendor"] in vendors:
            name, code, total, wc, ratio = typed_detail(r)
            src.setdefault((r["entityId"], r["vendor"], name), []).append(
                (code, None if total is None else float(total), "" if wc is None else str(wc), ratio)
            )
    counts = {}
    for k in set(pub) | set(src):
        p = sorted(pub.get(k, []), key=lambda t: tuple(none_first(x) for x in t))
        s = sorted(src.get(k, []), key=lambda t: tuple(none_first(x) for x in t))
        for i in range(max(len(p), len(s))):
            if i >= len(s):
                st = "only_published"
            elif i >= len(p):
                st = "only_source"
            else:
                a, b = p[i], s[i]
                same = a[0] == b[0] and a[2] == b[2] and close(a[1], b[1]) and close(a[3], b[3])
                st = "match" if same else "mismatch"
            counts[(k[1], st)] = counts.get((k[1], st), 0) + 1
    return counts, bad
