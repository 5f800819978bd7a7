"""Tasks that die after doing all their work, files included, must leave no trace in the results."""

import os

import pytest
from pyspark import TaskContext

from riskloom.llm import queries
from tests.llm.corpus import bag


@pytest.fixture
def smallest_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize(
    "report",
    [queries.language_model_scores, queries.sequence_packing, queries.warc_round_trip],
    ids=lambda report: report.__name__,
)
def test_a_report_is_the_same_when_every_python_task_fails_once(
    spark, smallest_dir, monkeypatch, report
):
    undisturbed = bag(report(spark, smallest_dir))
    frame = type(spark.range(0))
    map_in_arrow = frame.mapInArrow

    def unreliably(rows, function, schema):
        def finish_and_die(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose for the test")

        return map_in_arrow(rows, finish_and_die, schema)

    monkeypatch.setattr(frame, "mapInArrow", unreliably)
    assert bag(report(spark, smallest_dir)) == undisturbed
