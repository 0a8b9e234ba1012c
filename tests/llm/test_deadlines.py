"""Tests comparing range-partitioned slot assignment with the sequential schedule."""

import random

import pytest

from lapwright.llm.deadlines import assign_slots
from lapwright.llm.mixing import compute_pfair_cycle
from tests.builders import collect_sorted
from tests.llm.corpus import make_df


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_partitioned_slot_assignment_matches_sequential_schedule(spark, parts):
    rng = random.Random(parts)
    weights = [rng.randint(1, rng.choice([2, 9, 60, 700])) for _ in range(50)]
    period = sum(weights)
    blocks = [
        (
            f"{source:02}",
            block_index,
            block_index * period // weight,
            -(-(block_index + 1) * period // weight),
        )
        for source, weight in enumerate(weights)
        for block_index in range(weight)
    ]
    result_df = assign_slots(
        make_df(spark, blocks, "lane STRING, place LONG, release LONG, deadline LONG"),
        parts,
    )
    expected_rows = [
        (f"{source:02}", *assignment)
        for source, slots in enumerate(compute_pfair_cycle(weights))
        for assignment in enumerate(slots)
    ]
    assert collect_sorted(result_df) == expected_rows
