"""Steps that every experiment repeats take few Spark jobs, as many small jobs cost more time than their rows."""

import uuid
from anchorwin.operators.cleaning import column_medians
from anchorwin.sources.sinks import load_or_build, write_features


def jobs_of(spark, call):
    """What ``call`` returns, and how many Spark jobs it ran."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "counted")
    try:
        result = call()
        context._jsc.sc().listenerBus().waitUntilEmpty(30_000)  # jobs are noted a little after they end
        return result, len(context.statusTracker().getJobIdsForGroup(group))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_a_stored_table_is_read_back_without_a_job(spark, tmp_path):
    stored, jobs = jobs_of(spark, lambda: write_features(spark.range(0, 5, 1, 1), str(tmp_path / "rows")))
    assert jobs == 1
    assert sorted(r["id"] for r in stored.collect()) == [0, 1, 2, 3, 4]


def test_a_table_is_built_once_for_each_fingerprint(spark, tmp_path):
    path = str(tmp_path / "cached")
    first, again, other = (load_or_build(spark, path, lambda n=n: spark.range(n), mark).count() for n, mark in ((3, "a"), (4, "a"), (5, "b")))
    assert (first, again, other) == (3, 3, 5)


def test_medians_of_many_columns_take_few_jobs(spark):
    rows = spark.range(1000).selectExpr(*[f"cast(id * {i} % 101 as double) AS c{i}" for i in range(1, 30)])
    medians, jobs = jobs_of(spark, lambda: column_medians(rows, rows.columns))
    assert medians["c1"] == 49.5 and jobs <= 15
