"""Tests for the shared checkpoint directory and concurrent job execution."""

from types import SimpleNamespace

import pytest

from lapwright import runtime
from lapwright.sources.files import Folder


def test_workspace_path_is_under_configured_checkpoint_dir(spark):
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"},
        sparkContext=spark.sparkContext,
    )
    runtime.get_checkpoint_dir(spark)
    assert runtime.new_workspace_path(stub_session, "job").startswith(
        "hdfs://cluster/shared/lapwright/job-"
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: results.append(spark.range(3).count())],
            at_once=1,
        )
    assert results == [3]


def test_shared_property_is_computed_once_across_concurrent_jobs(spark):
    calls = []

    class Owner:
        @runtime.shared_property
        def rows(self):
            calls.append(spark.range(3).count())
            return len(calls)

    owner = Owner()
    assert runtime.run_concurrently(spark, [lambda: owner.rows] * 4) == [1] * 4


def test_scratch_tables_are_deleted_on_exit_and_staged_tables_remain(spark):
    with runtime.scratch(spark) as materialise_scratch:
        scratch_df = materialise_scratch(spark.range(3))
        staged_df = runtime.materialise_as_parquet(scratch_df)
        scratch_files = scratch_df.inputFiles()
    assert scratch_files and not any(
        Folder(spark, file).has() for file in scratch_files
    )
    assert staged_df.count() == 3
