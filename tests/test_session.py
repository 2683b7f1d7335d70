"""Shared folders of a session."""

from types import SimpleNamespace

import pytest

from quarry.session import checkpoint_root


def test_cluster_needs_a_checkpoint_folder():
    settings = SimpleNamespace(get=lambda key, default=None: {"spark.master": "yarn"}.get(key, default))
    context = SimpleNamespace(getConf=lambda: settings, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=settings, sparkContext=context))
