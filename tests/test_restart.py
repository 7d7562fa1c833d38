"""What a job finds when it starts again, and joins on both sides of the broadcast limit."""

from __future__ import annotations

import os

import pytest

from skyrank.operators.joins import join_reference
from tests.conftest import normalized_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_result_does_not_depend_on_the_broadcast_limit(spark, how):
    large = spark.createDataFrame([(i, i % 4) for i in range(40)], "row int, k int")
    reference = spark.createDataFrame([(0, "a"), (1, "b"), (9, "z")], "k int, name string")
    small, salted = (
        normalized_rows(
            join_reference(large, reference, "k", ["row"], how, max_broadcast_rows=n).collect()
        ) for n in (100, 0)
    )
    assert small == salted and small


def test_joins_that_return_reference_rows_are_refused(spark):
    with pytest.raises(ValueError):
        join_reference(spark.range(1), spark.range(1), "id", ["id"], "full")
