"""Jobs without a SQL statement, checked against brute-force versions computed in plain Python."""

from __future__ import annotations

import csv
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from runlens.plans import outliers, quality, summaries
from runlens.sources.tables import RUN_COLUMNS, RUN_FIELDS

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")


def brute_parse(line: str):
    text = line[1:] if line.startswith("\ufeff") else line
    text = text[:-1] if text.endswith("\r") else text
    if text == ",".join(RUN_COLUMNS) or text == "":
        return "skip", None
    if len(re.sub(r'"[^"]*"', "", text).split(",")) != len(RUN_FIELDS):
        return "quarantine", None
    fields = next(csv.reader([text]))
    out = []
    for (name, typ), raw in zip(RUN_FIELDS, fields):
        if raw == "":
            out.append(None)
        elif typ.simpleString() == "int":
            out.append(int(raw) if INT.match(raw) and -2**31 <= int(raw) < 2**31 else None)
        elif typ.simpleString() == "double":
            out.append(float(raw) if NUM.match(raw) else None)
        else:
            out.append(raw)
    return "data", tuple(out)


def brute_normalize(name):
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name)
    text = "".join("-" if unicodedata.category(ch) == "Pd" or ch in "\u00ad\u2043" else ch for ch in text)
    return text.strip().lower()


def test_normalized_names_match_python(spark, odd):
    got = {r["raw_name"]: (r["normalized_name"], r["registered"], r["row_count"])
           for r in quality.normalize_model_names(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/training_runs.parquet").select("model_name").collect()
    counts = Counter(r["model_name"] for r in raw)
    registry = {r["model_name"] for r in spark.read.parquet(f"{odd}/model_registry.parquet").collect()}
    want = {n: (brute_normalize(n), brute_normalize(n) in registry if n is not None else False, c)
            for n, c in counts.items()}
    assert got == want


def ranks(values):
    xs = sorted(values)
    lo, hi = {}, {}
    for i, v in enumerate(xs, start=1):
        lo.setdefault(v, i)
        hi[v] = i
    return lo, hi, len(xs)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    cur = outliers.current(spark, sf001).collect()
    for r in outliers.approx_quantiles(spark, sf001).collect():
        vals = [float(x[r["metric"]]) for x in cur if x[r["metric"]] is not None]
        lo, hi, n = ranks(vals)
        for name, p in [("p01", .01), ("p25", .25), ("p50", .5), ("p75", .75), ("p99", .99)]:
            q = r[name]
            assert q in lo
            assert min(abs(k - p * n) for k in (lo[q], hi[q])) <= 0.001 * n + 1 or lo[q] <= p * n <= hi[q]


def test_approx_percentile_outliers_bound(spark, sf001):
    cur = outliers.current(spark, sf001).collect()
    flagged = {r["run_id"]: set(r["flagged"]) for r in outliers.approx_percentile_outliers(spark, sf001).collect()}
    for m in outliers.PROFILE_METRICS:
        vals = [float(x[m]) for x in cur if x[m] is not None]
        lo, hi, n = ranks(vals)
        for x in cur:
            if x[m] is None:
                continue
            v = float(x[m])
            if hi[v] < 0.009 * n - 1 or lo[v] > 0.991 * n + 1:
                assert m in flagged.get(x["run_id"], set())
            if lo[v] >= 0.011 * n + 1 and hi[v] <= 0.989 * n - 1:
                assert m not in flagged.get(x["run_id"], set())


def test_approx_distinct_daily_close_to_exact(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/training_runs.parquet").collect()
    runs, models, rows = defaultdict(set), defaultdict(set), Counter()
    for r in raw:
        d = r["ingested_at"].date()
        rows[d] += 1
        runs[d].add(r["run_id"])
        if r["model_name"] is not None:
            models[d].add(r["model_name"].strip(" ").lower())
    got = summaries.approx_distinct_daily(spark, sf001).collect()
    assert {r["day"] for r in got} == set(rows)
    close = sum(abs(r["distinct_runs"] - len(runs[r["day"]])) <= 0.05 * len(runs[r["day"]])
                and abs(r["distinct_models"] - len(models[r["day"]])) <= 0.05 * max(1, len(models[r["day"]]))
                for r in got)
    assert close >= 0.95 * len(got)
    assert all(r["rows"] == rows[r["day"]] and r["distinct_runs"] <= r["rows"] for r in got)


def test_heavy_hitters_are_the_top_counts(spark, sf001):
    cur = summaries.current_runs(spark, sf001).collect()
    counts = Counter(None if r["model_name"] is None else r["model_name"].strip(" ").lower() for r in cur)
    got = summaries.heavy_hitter_models(spark, sf001).collect()
    assert len(got) == min(10, len(counts))
    tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    for r in got:
        assert r["est_runs"] == counts[r["model_name"]]
    listed = {r["model_name"] for r in got}
    assert all(k in listed for k, c in counts.items() if c > tenth)
