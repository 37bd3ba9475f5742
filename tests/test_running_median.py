"""Running medians against a plain version, with groups cut into many spans."""

import random
from statistics import median

import pytest

from phaselens.operators.running_median import median_of_earlier


@pytest.mark.parametrize("span", [3, 10, 1000])
def test_equals_median_of_each_prefix(spark, span):
    draw = random.Random(span)
    sizes = {"one": 1, "few": 9, "many": 400, "rising": 150, "equal": 60}
    value = {"rising": lambda i: i, "equal": lambda i: 5}
    rows = [(g, i, value.get(g, lambda i: draw.randint(0, 300 + 3 * i))(i)) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(draw.sample(rows, len(rows)), "name string, t int, v long").repartition(4)
    got = {(r.name, r.t): (r.earlier, r.median) for r in median_of_earlier(table, ["name"], ["t"], "v", span).collect()}
    series = {g: [v for own, _, v in rows if own == g] for g in sizes}
    assert got == {(g, t): (t, median(series[g][:t]) if t else None) for g, t, _ in rows}
