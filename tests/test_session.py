"""The shared working folder: taken from the session, one new scratch
folder per call."""

from __future__ import annotations

import os

from tarmac.session import checkpoint_root, scratch_dir


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == root


def test_scratch_dirs_are_new_each_time(spark):
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b
    for path in (a, b):
        local = path[len("file:"):] if path.startswith("file:") else path
        assert os.path.isdir(local) and not os.listdir(local)
