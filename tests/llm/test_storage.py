"""Tables written in parts are whole, and need room for the steps of one part only."""

from __future__ import annotations

import os

from tarmac.llm.storage import settled, settled_in_parts


def test_steps_of_a_part_are_removed_before_the_next(spark):
    folders = []

    def make(part):
        assert not any(map(os.path.exists, folders))
        step = settled(spark.range(10 * part, 10 * part + 10), "step")
        folders.append(os.path.dirname(step.inputFiles()[0].removeprefix("file://")))
        assert os.path.exists(folders[-1])
        return step.where("id % 2 = 0")

    whole = settled_in_parts(make, 3, "whole")
    assert sorted(r.id for r in whole.collect()) == list(range(0, 30, 2))
    assert len(folders) == 3 and not any(map(os.path.exists, folders))
