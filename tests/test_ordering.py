import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators.ordering import exact_quantiles, running_totals
from riskloom.session import create_small_dataframe
from tests.compare import assert_same_rows
from tests.made_up import INF

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randrange(9))
        for position in range(600)
    ]
    df = create_small_dataframe(spark, rows, "team string, position int, points int")
    result_df = running_totals(
        df, ["team"], [F.desc("position")], {"so_far": F.col("points")}
    )

    expected, team_totals = [], Counter()
    for team, position, points in reversed(rows):
        team_totals[team] += points
        expected.append(
            (
                team,
                position,
                team_totals[team],
                sum(row[2] for row in rows if row[0] == team),
            )
        )
    assert_same_rows(
        result_df.select("team", "position", "so_far", "so_far_all").collect(), expected
    )
    assert len(result_df.inputFiles()) > 4


@pytest.mark.parametrize("parts", [2, 10])
def test_quantiles_are_exact_for_any_distribution(spark, parts):
    rng = random.Random(4)
    samples = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(301)
        ],
        "crowded": [1e15 + rng.randrange(1000) for _ in range(300)],
        "tied": [0.0] * 90 + [-0.0] * 90 + [5e-324, -5e-324, 1.0] * 20,
        "extreme": [INF, INF, -INF, 1.7e308, None],
        "single": [3.0],
        "missing": [None],
    }
    df = create_small_dataframe(
        spark,
        [(name, x) for name in samples for x in samples[name]],
        "sample string, value double",
    )
    sorted_samples = {
        name: sorted(x for x in values if x is not None)
        for name, values in samples.items()
    }
    expected = [
        (name, part, values[math.ceil(part * len(values) / parts) - 1])
        for name, values in sorted_samples.items()
        for part in range(1, parts)
        if values
    ]
    assert sorted(exact_quantiles(df, ["sample"], parts).collect()) == sorted(expected)
