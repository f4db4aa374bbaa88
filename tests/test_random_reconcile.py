"""Random small runs, made up for the test, reconciled by Spark and by the plain-Python rules."""

import datetime as dt
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute
from vendorsnap.plans import reconcile as R
from vendorsnap.sources.tables import read_table

VENDORS = ("TechTrendMetaverse", "TechTrendEnergyPatent")
CUTOFF = dt.date(2024, 1, 31)


def text(v):
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v) if not math.isinf(v) else ("inf" if v > 0 else "-inf")
    return str(v)


def make_case(seed: int, folder: str) -> None:
    rnd = random.Random(seed)
    names = ["a", "b", "c", None, "nan", "None"]
    codes = ["k1", "k2", None, "NONE"]
    long_rows, lines = [], []
    header = ["internalId"] + [f"{a}@{v}" for a in brute_attrs() for v in sorted(VENDORS)]
    lines.append(("universe/XT/20240131/page-000000.psv", 0, "|".join(header)))
    t0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    for e in range(rnd.randint(1, 5)):
        entity = f"E{e}"
        cells = {}
        for v in VENDORS:
            recs = []
            for _ in range(rnd.randint(0, 4)):
                rec = {
                    "technologyName": rnd.choice(names),
                    "technologyCode": rnd.choice(codes),
                    "totalPatentsInTechnology": rnd.choice([1, 2, 3, None]),
                    "worldClassPatentsInTechnology": rnd.choice([0.0, 1.0, 2.9, float("nan"), None]),
                    "specialisation": rnd.choice([0.5, 1.25, float("nan"), None, float("inf")]),
                }
                recs.append(rec)
                for _ in range(rnd.choice([1, 1, 2])):  # exact repeats now and then
                    long_rows.append({"cutoff": CUTOFF, "vendor": v, "entityId": entity, "owner": "O",
                                      "totalPatents": 10, "environment": 1, "environmentWorldClass": 0, **rec,
                                      "batch_id": 1, "delivered_at": t0})
            published = []
            for rec in recs:
                n = rec["technologyName"]
                pub = {
                    "technologyName": "" if n is None or n.lower() in ("nan", "none") else n,
                    "technologyCode": "" if rec["technologyCode"] is None or rec["technologyCode"].lower() in ("nan", "none") else rec["technologyCode"],
                    "totalPatentsInTechnology": text(rec["totalPatentsInTechnology"]) or "",
                    "worldClassPatentsInTechnology": "" if rec["worldClassPatentsInTechnology"] is None or math.isnan(rec["worldClassPatentsInTechnology"]) else str(int(rec["worldClassPatentsInTechnology"])),
                    "specialisation": "" if rec["specialisation"] is None or math.isnan(rec["specialisation"]) else text(rec["specialisation"]),
                }
                fault = rnd.random()
                if fault < 0.1:
                    continue  # record missing
                if fault < 0.2:
                    published.append(dict(pub))  # record doubled
                if fault < 0.3 and pub["specialisation"] not in ("", "inf"):
                    pub["specialisation"] = repr(float(pub["specialisation"]) * rnd.choice([1.001, 1.0000001]))
                if fault < 0.35:
                    pub["totalPatentsInTechnology"] = "x"
                published.append(pub)
            rnd.shuffle(published)
            style = rnd.random()
            if v == VENDORS[1] and style < 0.15:
                cells[v] = '[{"technologyName": "a"'  # truncated cell
            elif style < 0.5:
                cells[v] = json.dumps(published)
            elif style < 0.9:
                cells[v] = repr(published)
            else:
                cells[v] = "" if not published else json.dumps(published)
        values = {"internalId": entity}
        for v in VENDORS:
            values.update({f"owner@{v}": "O", f"totalPatents@{v}": "10", f"environment@{v}": "1",
                           f"environmentWorldClass@{v}": "0", f"technologydetails@{v}": cells[v]})
        def q(x):
            return '"' + x.replace('"', '""') + '"' if ("|" in x or '"' in x) else x
        lines.append(("universe/XT/20240131/page-000000.psv", len(lines), "|".join(q(values[h]) for h in header)))
    from vendorsnap.spec import LONG_COLUMNS

    schema = pa.schema([("cutoff", pa.date32()), ("vendor", pa.string()), ("entityId", pa.string()), ("owner", pa.string()),
                        ("totalPatents", pa.int64()), ("environment", pa.int64()), ("environmentWorldClass", pa.int64()),
                        ("technologyName", pa.string()), ("technologyCode", pa.string()),
                        ("totalPatentsInTechnology", pa.int64()), ("worldClassPatentsInTechnology", pa.float64()),
                        ("specialisation", pa.float64()), ("batch_id", pa.int64()), ("delivered_at", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pylist([{c: r[c] for c in LONG_COLUMNS} for r in long_rows], schema), f"{folder}/tech_stats.parquet")
    pq.write_table(pa.Table.from_pylist([{"file_name": f, "line_no": n, "line": l} for f, n, l in lines]), f"{folder}/extract_lines.parquet")
    pq.write_table(pa.Table.from_pylist([{"index_symbol": "XT", "cutoff": CUTOFF, "vendor_items": ",".join(VENDORS)}]), f"{folder}/run_grid.parquet")


def brute_attrs():
    return ("environment", "environmentWorldClass", "owner", "technologydetails", "totalPatents")


@pytest.mark.parametrize("seed", range(8))
def test_random_run_matches_rules(spark, tmp_path, seed):
    folder = str(tmp_path)
    make_case(seed, folder)
    got = R.reconcile_history(read_table(spark, folder, "tech_stats"), read_table(spark, folder, "extract_lines"),
                              read_table(spark, folder, "run_grid")).collect()[0]
    counts, bad = brute.reconcile_run(folder, "XT", CUTOFF.isoformat(), ",".join(VENDORS))
    for status in R.STATUSES:
        assert getattr(got, f"n_{status}") == sum(n for (_, st), n in counts.items() if st == status), (seed, status)
    assert got.bad_cells == bad
