"""Merging later releases equals a full rebuild; a stopped run resumes to the same table."""

from __future__ import annotations

import os

import pytest

from surveyspark.operators import harmonize as H
from surveyspark.plans import incremental as INC


def rows(df):
    return sorted(tuple(r) for r in df.select(*H.HARMONIZED_COLUMNS).collect())


@pytest.fixture(scope="module")
def full(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    demo = spark.read.parquet(os.path.join(d, "demo_records.parquet"))
    exam = spark.read.parquet(os.path.join(d, "exam_values.parquet"))
    return d, rows(H.harmonize_continuous(demo, exam))


@pytest.mark.parametrize("cutoff", ["2005-01-01 00:00:00", "2024-06-01 00:00:00"])
def test_merge_equals_rebuild_and_is_idempotent(spark, full, scratch, cutoff):
    d, want = full
    got = INC.merge_new_releases_job(spark, d, scratch, cutoff)
    assert rows(got) == want
    table = INC.PersonTable(spark, scratch)
    v = table.version()
    # Merging the same later batch again leaves the table as it is.
    demo = spark.read.parquet(os.path.join(d, "demo_records.parquet"))
    exam = spark.read.parquet(os.path.join(d, "exam_values.parquet"))
    _, new_demo = INC.split_by_release(demo, cutoff)
    _, new_exam = INC.split_by_release(exam, cutoff)
    table.merge(new_demo, new_exam, table.cutoff())
    assert table.version() == v + 1
    assert rows(table.persons()) == want


def test_merge_writes_only_the_cycles_of_its_batch(spark, full, scratch):
    d, want = full
    INC.merge_new_releases_job(spark, d, scratch)
    table = INC.PersonTable(spark, scratch)
    before = set(table.persons().inputFiles())
    demo = spark.read.parquet(os.path.join(d, "demo_records.parquet")).where("cycle = '2009-2010'")
    exam = spark.read.parquet(os.path.join(d, "exam_values.parquet")).where("cycle = '2009-2010'")
    table.merge(demo, exam, table.cutoff())
    assert rows(table.persons()) == want
    written = set(table.persons().inputFiles()) - before
    assert written and all("/cycle=2009-2010/" in name for name in written)
    assert before & set(table.persons().inputFiles())
    table.merge(demo.limit(0), exam.limit(0), table.cutoff())
    assert rows(table.persons()) == want


def test_merge_scans_component_values_only_for_their_own_table(spark, full, scratch, monkeypatch):
    d, _ = full
    INC.merge_new_releases_job(spark, d, scratch)
    scans = {}

    def note_scans(self, cutoff, inputs, replaced, tables):
        done = {part: self.read(part) for part in self.PARTS}
        scans.update({part: any("exam_values" in name for name in build(done).inputFiles()) for part, build in tables.items()})

    monkeypatch.setattr(INC.PersonTable, "_write", note_scans)
    INC.PersonTable(spark, scratch).merge(*[spark.read.parquet(os.path.join(d, f"{name}.parquet")) for name in ("demo_records", "exam_values")], "2030-01-01")
    assert scans == {"values": True, "demo": False, "persons": False}


def test_prints_of_early_and_all_rows_from_one_scan(spark):
    rows = [("a", 1, "2010-01-01"), ("a", 1, "2010-01-01"), ("a", None, "2012-01-01"), ("b", 2, "2012-01-01"), ("b", 3, None), (None, 4, "2009-01-01")]
    df = spark.createDataFrame(rows, "cycle string, SEQN bigint, day string").selectExpr("cycle", "SEQN", "CAST(day AS timestamp) AS released_at")
    early, total, reached = INC.cycle_prints(df, "2011-01-01 00:00:00")
    assert early == INC.cycle_prints(df.where("released_at <= '2011-01-01'"))[1] and early.keys() == {"a", None}
    assert total == INC.cycle_prints(df)[0] == INC.cycle_prints(df)[1]
    assert [total[c].split()[0] for c in ("a", "b", None)] == ["3", "2", "1"]
    assert reached == "2012-01-01 00:00:00.000000" and INC.cycle_prints(df, reached)[2] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("cutoff", ["2015-01-01 00:00:00", "2009-06-01 00:00:00"])
def test_release_impact_lists_changed_persons(spark, data_root, folder, cutoff):
    d = os.path.join(data_root, folder)
    demo = spark.read.parquet(os.path.join(d, "demo_records.parquet"))
    exam = spark.read.parquet(os.path.join(d, "exam_values.parquet"))
    old_demo, _ = INC.split_by_release(demo, cutoff)
    old_exam, _ = INC.split_by_release(exam, cutoff)
    a = {(r["cycle"], r["SEQN"]): r for r in H.harmonize_continuous(old_demo, old_exam).collect()}
    b = {(r["cycle"], r["SEQN"]): r for r in H.harmonize_continuous(demo, exam).collect()}
    want = {}
    for key in a.keys() | b.keys():
        if key not in a:
            want[key] = "added"
        elif key not in b:
            want[key] = "removed"
        else:
            diffs = [c for c in INC.IMPACT_COLUMNS if a[key][c] != b[key][c]]
            if diffs:
                want[key] = ",".join(diffs)
    got = {(r["cycle"], r["SEQN"]): r["changed"] for r in INC.release_impact(spark, d, cutoff).collect()}
    assert got == want


def test_resume_after_a_stop(spark, full, scratch):
    d, want = full
    with pytest.raises(INC.StopRequested):
        INC.resume_harmonization_job(spark, d, scratch, stop_after=3)
    with pytest.raises(INC.StopRequested):
        INC.resume_harmonization_job(spark, d, scratch, stop_after=2)
    got = INC.resume_harmonization_job(spark, d, scratch)
    assert rows(got) == want
    # A further run over unchanged inputs skips every cycle and returns the same rows.
    assert rows(INC.resume_harmonization_job(spark, d, scratch)) == want
