from types import SimpleNamespace

import pytest

from marketloom import workspace


def make_stub_spark_session(master: str, conf: dict[str, str]):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    spark, checkpoint_dirs = make_stub_spark_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.resolve_output_folder(spark, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_spark_session("yarn", {})[0])


def test_local_session_sets_default_checkpoint_dir():
    spark, checkpoint_dirs = make_stub_spark_session("local[2]", {})
    assert [workspace.get_shared_folder(spark)] == checkpoint_dirs


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert workspace.run_together(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        workspace.run_together(spark, spark.range(3).count, lambda: 1 / 0)
