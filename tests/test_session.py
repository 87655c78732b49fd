"""Where intermediate tables go: the session's checkpoint folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from imagelake.session import checkpoint_dir, work_path


def _session(master: str, conf_value=None, context_dir=None):
    """A stand-in exposing only what the folder lookup reads."""
    calls = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: context_dir,
                              setCheckpointDir=calls.append)
    conf = SimpleNamespace(get=lambda key, default=None: conf_value)
    return SimpleNamespace(conf=conf, sparkContext=context), calls


def test_a_cluster_session_without_a_folder_is_refused():
    spark, calls = _session("spark://master:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(spark)
    assert calls == []
    assert checkpoint_dir(spark, required=False) is None


def test_the_configured_folder_is_used_and_given_to_the_context():
    spark, calls = _session("spark://master:7077", conf_value="hdfs://shared/ckpt")
    assert checkpoint_dir(spark) == "hdfs://shared/ckpt"
    assert calls == ["hdfs://shared/ckpt"]
    assert work_path(spark, "quarantine").startswith("hdfs://shared/ckpt/imagelake/quarantine/")


def test_a_local_session_without_a_folder_gets_one_of_its_own():
    spark, calls = _session("local[2]")
    folder = checkpoint_dir(spark)
    assert calls and calls[0] == folder
