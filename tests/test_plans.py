"""Physical-plan checks for the properties that matter at scale: effective
rows by hash aggregation, no Python in relational jobs, no window over a
whole table, filters and pruning at the scan, no pixel bytes in shuffles
that only rank rows."""

import os
import re

import pytest

from thorax.plans import curation, evaluation


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [evaluation.classification_report, evaluation.weighted_score,
                                 evaluation.confusion_matrix, evaluation.prediction_set_audit])
def test_metric_jobs_are_hash_aggregates_without_python(spark, root, job):
    text = plan(job(spark, root))
    assert "HashAggregate" in text
    assert "SortAggregate" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, root):
    text = plan(curation.filter_sources(spark, root))
    assert re.search(r"PushedFilters: \[.*In\(source", text)
    counts = plan(curation.class_counts(spark, root))
    assert "ReadSchema: struct<list_name:string,class:string>" in counts


@pytest.mark.parametrize("job", [curation.balance_head, curation.undersample, curation.holdout_split])
def test_rank_windows_are_partitioned_by_bucket(spark, root, job):
    text = plan(job(spark, root))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows, text
    big_windows = [w for w in windows if "__bucket" in w]
    assert big_windows, windows


def test_ranking_shuffles_carry_no_pixels(spark, root):
    from thorax.sources import images as SI
    from thorax.tables import read_table
    split = curation.stratified_split(spark, root)
    assert "binary" not in split.schema.simpleString()
    decoded = SI.probe_files(read_table(spark, root, "scan_files").select("path", "content"), ("path",))
    assert "data" not in decoded.columns
