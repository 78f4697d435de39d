"""Tables at a fixed place: replaced at once, readable while a write runs, and empty ones too."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from surveyspark.operators import harmonize as H
from surveyspark.plans import incremental as INC
from surveyspark.plans import jobs
from surveyspark.sources import sinks


def test_a_write_replaces_the_table_at_once(spark, scratch):
    place = f"{scratch}/t"
    first = sinks.replace_table(spark.createDataFrame([(1, "07", "a")], "n int, cycle string, b string"), place, ["cycle"])
    assert first.columns == ["n", "cycle", "b"] and first.first() == (1, "07", "a")
    stop = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("int").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_table(stop, place)
    assert sinks.read_current(spark, place).collect() == [(1, "07", "a")]
    second = sinks.replace_table(first.withColumn("n", F.lit(2)), place)  # reads the table that it replaces
    assert second.collect() == [(2, "07", "a")] and sinks.read_current(spark, place).collect() == [(2, "07", "a")]
    assert first.collect() == [(1, "07", "a")]
    assert len(sinks.superseded(spark, place)) == 2


def test_empty_tables_and_reports(spark, scratch):
    none = spark.createDataFrame([], "cycle string, n bigint")
    assert sinks.replace_table(none, f"{scratch}/t", ["cycle"]).schema == none.schema
    assert sinks.write_report_csv(none, f"{scratch}/r", ["n"]).count() == 0
    with pytest.raises(FileNotFoundError):
        sinks.read_current(spark, f"{scratch}/missing")


def test_two_writers_do_not_hide_each_other(spark, scratch):
    sinks.change_state(spark, scratch, 0, {"a": 1})
    with pytest.raises(FileExistsError):
        sinks.change_state(spark, scratch, 0, {"a": 2})
    assert sinks.current_state(spark, scratch) == (1, {"a": 1})


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("demo_records", "exam_values", "legacy_lines", "transport_files", "layout_programs"):
        df = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        (df if name == "layout_programs" else df.limit(0)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    "harmonize_continuous", "harmonize_legacy", "build_full_period", "convert_legacy", "merge_new_releases",
    "resume_harmonization", "validate_legacy_lines",
])
def test_jobs_on_empty_tables(spark, empty_dir, job):
    assert getattr(jobs, job)(spark, empty_dir).count() == 0


def test_other_jobs_on_empty_tables(spark, empty_dir):
    from surveyspark.plans import activity, covariates, harmonization

    for job in (activity.harmonize_activity, covariates.build_covariates, harmonization.harmonize_transport_files):
        assert job(spark, empty_dir).count() == 0


def test_the_whole_study_on_empty_tables(spark, empty_dir):
    written = {r["output"]: r["n_rows"] for r in jobs.run_study(spark, empty_dir).collect()}
    assert written["harmonize_continuous"] == written["trend_tests"] == written["survey_prevalence_by_era"] == 0 and len(written) == 13


def rows(df):
    return sorted(tuple(r) for r in df.select(*H.HARMONIZED_COLUMNS).collect())


class Inputs:
    """A folder of raw tables that tests add rows to."""

    def __init__(self, spark, data_root, folder):
        self.spark, self.folder = spark, folder
        self.demo, self.exam = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")) for name in ("demo_records", "exam_values"))

    def add(self, condition):
        for name, df in (("demo_records", self.demo), ("exam_values", self.exam)):
            df.where(condition).write.mode("append").parquet(f"{self.folder}/{name}.parquet")

    def rebuilt(self):
        return rows(H.harmonize_continuous(*[self.spark.read.parquet(f"{self.folder}/{name}.parquet") for name in ("demo_records", "exam_values")]))


@pytest.fixture()
def inputs(spark, data_root, scratch):
    return Inputs(spark, data_root, scratch)


def test_merge_of_late_releases_only(spark, inputs):
    inputs.add("released_at > '2016-01-01'")
    assert rows(INC.merge_new_releases_job(spark, inputs.folder, f"{inputs.folder}/out")) == inputs.rebuilt()


def test_jobs_notice_rows_added_with_old_release_times(spark, inputs):
    merge = lambda: rows(INC.merge_new_releases_job(spark, inputs.folder, f"{inputs.folder}/merged"))
    resume = lambda: rows(INC.resume_harmonization_job(spark, inputs.folder, f"{inputs.folder}/resumed"))
    inputs.add("SEQN % 2 = 0")
    assert merge() == resume() == inputs.rebuilt()
    inputs.add("SEQN % 2 = 1 AND cycle < '2010'")
    files = set(spark.read.parquet(f"{inputs.folder}/demo_records.parquet").inputFiles())
    kept = {f for f in INC.PersonTable(spark, f"{inputs.folder}/merged").persons().inputFiles() if "2013-2014" in f}
    assert merge() == resume() == inputs.rebuilt() and files
    assert kept <= set(INC.PersonTable(spark, f"{inputs.folder}/merged").persons().inputFiles())


def test_a_second_batch_merges_only_new_rows(spark, inputs, monkeypatch):
    inputs.add("released_at <= '2018-01-01'")
    root = f"{inputs.folder}/out"
    INC.merge_new_releases_job(spark, inputs.folder, root)
    reached = INC.PersonTable(spark, root).cutoff()
    assert "2015-01-01" < reached <= "2018-01-01"
    inputs.add("released_at > '2018-01-01'")
    batches, merge = [], INC.PersonTable.merge
    monkeypatch.setattr(INC.PersonTable, "merge", lambda self, demo, exam, *more: (batches.append(exam.agg(F.min("released_at")).first()[0]), merge(self, demo, exam, *more)))
    monkeypatch.setattr(INC.PersonTable, "rebuild", lambda *_: pytest.fail("no cycle has changed"))
    assert rows(INC.merge_new_releases_job(spark, inputs.folder, root)) == inputs.rebuilt()
    assert [str(t)[:10] > "2018-01-01" for t in batches] == [True]
    version = INC.PersonTable(spark, root).version()
    INC.merge_new_releases_job(spark, inputs.folder, root)
    assert INC.PersonTable(spark, root).version() == version and len(batches) == 1
