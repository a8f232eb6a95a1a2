"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import os

from insightframe.session import materialize, materialize_alone, work_dir


def test_only_the_result_of_a_chain_stays(spark):
    def tables() -> set[str]:
        folder = os.path.join(work_dir(spark).removeprefix("file:"), "insightframe")
        return {os.path.join(folder, job, run) for job in (os.listdir(folder) if os.path.isdir(folder) else ()) for run in os.listdir(os.path.join(folder, job))}

    earlier = materialize(spark.range(5), "numbers")
    before = tables()

    def chain():
        halves = materialize_alone(lambda: materialize(earlier.where("id > 1"), "above_one").where("id < 4"), "halves")
        return materialize(halves.selectExpr("id * 2 AS id"), "doubled").where("id > 4")

    result = materialize_alone(chain, "chain")
    assert len(tables() - before) == 1 and before <= tables()
    assert [r.id for r in result.collect()] == [6]
    assert earlier.count() == 5
