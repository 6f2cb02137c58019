"""Where intermediate tables go: the configured shared folder, never a machine-local one on a cluster."""

import pytest

from reviewprep.session import work_root


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """Stands in for a SparkSession: only the attributes the folder choice reads."""

    def __init__(self, master, conf=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_cluster_session_without_setting_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(_Session("yarn"))


def test_configured_folder_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert work_root(s) == "hdfs:///shared/ckpt"


def test_existing_checkpoint_folder_wins():
    s = _Session("k8s://cluster", {"spark.checkpoint.dir": "hdfs:///other"}, current="hdfs:///current")
    assert work_root(s) == "hdfs:///current"


def test_local_session_gets_a_scratch_folder():
    s = _Session("local[4]")
    path = work_root(s)
    assert path and s.sparkContext.getCheckpointDir() == path
    assert work_root(s) == path
