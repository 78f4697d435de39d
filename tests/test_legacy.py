"""Layout extraction and the legacy fixed-width wave, checked against plain-Python readings."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from surveyspark import presets
from surveyspark.sources.fixed_width import read_lines
from surveyspark.operators import legacy as L
from surveyspark.sources.layouts import extract_layouts

PROGRAM = """/* a layout made up for the test */
INPUT
  @1 id 5.
  @6 nm $3.
  @9 w 8.2
  @20 Dup 2.
  X 1-5
  @25 dup 4.
;
/* @30 stale 1. */
"""


def test_layout_entries(spark):
    progs = spark.createDataFrame([("p.sas", PROGRAM), ("empty.txt", "no entries here")], "path string, text string")
    got = {r["name"]: (r["start"], r["length"], r["ordinal"]) for r in extract_layouts(progs).collect()}
    assert got == {"ID": (1, 5, 1), "NM": (6, 3, 2), "W": (9, 8, 3), "DUP": (25, 4, 4), "STALE": (30, 1, 5)}


def _read_lines(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "legacy_lines.parquet"))


def _field(text, start, end):
    v = text[start - 1:end].strip(" \r")
    return v or None


def _num(v):
    if v is None:
        return None
    try:
        x = float(v)
    except ValueError:
        return None
    return None if x != x else x


def brute_force_legacy(data_dir):
    lines = _read_lines(data_dir).sort_values("line_no")
    seen = {}
    for line_no, rec in zip(lines.line_no, lines.record):
        text = bytes(rec).decode("latin-1")
        if text.strip(" \r") == "":
            continue
        seqn = _field(text, 1, 5)
        seqn = int(seqn) if seqn is not None and re.fullmatch(r"[+-]?\d+", seqn) else None
        if seqn is None or seqn in seen:
            continue
        f = {k: _num(_field(text, s, e)) for k, (s, e) in presets.LEGACY_FIELDS.items()}
        had = [f["HAD1"], f["HAD2"], f["HAD3"]]
        chd = 1.0 if any(h == 1 for h in had) else (0.0 if all(h == 2 for h in had) else None)
        race = presets.LEGACY_RACE_RECODE.get(int(f["DMARETHN"])) if f["DMARETHN"] is not None else None
        seen[seqn] = (f["HSAGEIR"], f["HSSEX"], race, f["DMPPIR"], f["WTPFEX6"], f["SDPSTRA6"], f["SDPPSU6"], chd)
    return seen


def test_harmonize_legacy_matches_plain_python(spark, small_dir):
    want = brute_force_legacy(small_dir)
    lines = spark.read.parquet(os.path.join(small_dir, "legacy_lines.parquet"))
    got = {
        r["SEQN"]: (r["RIDAGEYR"], r["RIAGENDR"], r["RIDRETH1"], r["INDFMPIR"], r["WTMEC2YR"], r["SDMVSTRA"], r["SDMVPSU"], r["chd_composite"])
        for r in L.harmonize_legacy(lines).collect()
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        g = got[k]
        for a, b in zip(g, v):
            assert (a is None and b is None) or a == pytest.approx(b), (k, g, v)


def test_validate_legacy_lines(spark, small_dir):
    pdf = _read_lines(small_dir).sort_values("line_no")
    first = {}
    want = {}
    for line_no, rec in zip(pdf.line_no, pdf.record):
        rec = bytes(rec)
        text = rec.decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        seqn = text[0:5].strip()
        if text.strip(" ") == "":
            reason = "empty"
        elif not re.fullmatch(r"[+-]?\d+", seqn):
            reason = "no_id"
        elif len(text) < 69:
            reason = "short"
        elif rec in first:
            reason = "repeat"
        else:
            reason = None
        first.setdefault(rec, line_no)
        want[int(line_no)] = (len(text), reason)
    lines = spark.read.parquet(os.path.join(small_dir, "legacy_lines.parquet"))
    got = {r["line_no"]: (r["length"], r["reason"]) for r in L.validate_legacy_lines(lines).collect()}
    assert got == want


def test_convert_legacy_cuts_every_field(spark, small_dir):
    fields = [("SEQN", 1, 5), ("HSSEX", 15, 1), ("HAD1", 1561, 1), ("HFNOTE", 1580, 24)]
    lines = spark.read.parquet(os.path.join(small_dir, "legacy_lines.parquet"))
    got = {(r["line_no"], r["name"]): r["value"] for r in L.convert_legacy(lines, fields).collect()}
    pdf = _read_lines(small_dir)
    n = 0
    for line_no, rec in zip(pdf.line_no, pdf.record):
        text = bytes(rec).decode("latin-1")
        if text.strip(" \r") == "":
            assert (line_no, "SEQN") not in got
            continue
        n += 1
        for name, start, length in fields:
            assert got[(line_no, name)] == _field(text, start, start + length - 1)
    assert len(got) == n * len(fields)


def test_field_profile_matches_plain_python(spark, data_root):
    d = os.path.join(data_root, "odd")
    fields = [("SEQN", 1, 5), ("DMPPIR", 36, 6), ("WTPFEX6", 61, 9), ("HAD1", 1561, 1), ("HFNOTE", 1580, 24)]
    lines = spark.read.parquet(os.path.join(d, "legacy_lines.parquet"))
    got = {r["name"]: r for r in L.legacy_field_profile(lines, fields).collect()}
    pdf = _read_lines(d)
    decimal = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
    for name, start, length in fields:
        n_lines = n_cut = n_blank = n_numeric = 0
        nums, distinct = [], set()
        for rec in pdf.record:
            text = bytes(rec).decode("latin-1")
            if text.strip(" \r") == "":
                continue
            n_lines += 1
            body = text[:-1] if text.endswith("\r") else text
            v = _field(text, start, start + length - 1)
            if len(body) < start:
                n_cut += 1
            elif v is None:
                n_blank += 1
            if v is not None:
                distinct.add(v)
                if decimal.match(v):
                    n_numeric += 1
                    nums.append(float(v))
        r = got[name]
        assert (r["n_lines"], r["n_cut"], r["n_blank"], r["n_numeric"], r["n_distinct"]) == (
            n_lines, n_cut, n_blank, n_numeric, len(distinct)), name
        assert r["min_value"] == (min(nums) if nums else None)
        assert r["max_value"] == (max(nums) if nums else None)


@pytest.mark.parametrize("split", ["700", "200000"])
def test_lines_of_a_file_read_in_splits(spark, scratch, split):
    """Made-up lines: empty ones, Latin-1 letters and carriage returns, which don't end a line."""
    records = [b"", b"1 caf\xe9 \xff", b"2 end\r", b"3 a\rb", b"", b"x" * 900] + [b"%d %s" % (i, b"." * (i % 90)) for i in range(400)] + [b""]
    for name in ("A.DAT", "B.DAT"):
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(b"".join(record + b"\n" for record in records))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, split)
        got = read_lines(spark, scratch).collect()
        assert (spark.read.text(scratch).rdd.getNumPartitions() > 20) == (split == "700")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r["file_name"], r["line_no"], bytes(r["record"])) for r in got) == [(name, i, record) for name in ("A.DAT", "B.DAT") for i, record in enumerate(records, 1)]
