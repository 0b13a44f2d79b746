from unittest.mock import Mock

import pytest

from loadcast.runtime import cached, meanwhile, run_concurrently, new_scratch_path
from tests.sessions import SimulatedCrash


def session_without_checkpoint_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session_without_checkpoint_folder("yarn"), "job")


def test_cached_unpersists_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(SimulatedCrash), cached(df):
        assert df.storageLevel.useMemory
        raise SimulatedCrash
    assert not df.storageLevel.useMemory


def test_background_exception_propagates_to_caller(spark):
    with pytest.raises(SimulatedCrash), meanwhile(
        spark, Mock(side_effect=SimulatedCrash)
    ):
        pass


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    try:
        result = run_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("owner")), [1, 2], 2
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert result == [(1, "test"), (2, "test")]
