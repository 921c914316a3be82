"""Where intermediate tables may lie."""

from types import SimpleNamespace

import pytest

from lendflow.session import ensure_checkpoint_dir


def session(master, configured=None):
    """A stand-in for a session, as the tests have no cluster."""
    chosen = [None]
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: chosen[0], setCheckpointDir=lambda path: chosen.__setitem__(0, path))
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: configured or default))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session("spark://host:7077"))
    assert ensure_checkpoint_dir(session("spark://host:7077", "hdfs:///shared")) == "hdfs:///shared"


def test_a_single_machine_gets_a_folder_of_its_own():
    assert ensure_checkpoint_dir(session("local[2]"))
