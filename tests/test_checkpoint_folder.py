"""The checkpoint-folder rule, exercised with stand-in session objects (no cluster needed)."""

import pytest

from pricevault.sources.tables import checkpoint_base


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Session:
    def __init__(self, master, setting=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(setting)


def test_existing_folder_is_used():
    assert checkpoint_base(_Session("yarn", current="hdfs:///cp/x")) == "hdfs:///cp/x"


def test_setting_is_registered():
    s = _Session("yarn", setting="hdfs:///shared/cp")
    assert checkpoint_base(s) == "hdfs:///shared/cp"
    assert s.sparkContext.current == "hdfs:///shared/cp"


def test_cluster_without_shared_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_base(_Session("yarn"))


def test_local_mode_gets_a_scratch_folder():
    s = _Session("local[4]")
    assert checkpoint_base(s) and s.sparkContext.current
