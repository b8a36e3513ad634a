import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelwright.llm.components import find_connected_components
from reelwright.llm.tiles import find_oversized_groups, assign_to_tiles
from reelwright.operators.frames import create_summary_df
from reelwright.runtime import Scratch
from tests.llm.support import min_id_per_component
from tests.support import collect_rows


@pytest.mark.parametrize("links_per_task", [40, 1_000])
def test_connected_components_are_independent_of_partitioning(spark, links_per_task):
    rng = random.Random(0)
    edges = [tuple(rng.sample(range(-100, 200), 2)) for _ in range(170)] + [(7, 7)]
    edges_df = create_summary_df(spark, edges, "id long, other long")
    with Scratch() as scratch:
        actual = sorted(
            collect_rows(find_connected_components(edges_df, scratch, links_per_task))
        )
    expected = min_id_per_component(range(-100, 200), edges)
    assert actual == [
        (node, min_id) for node, min_id in expected.items() if node != min_id
    ]


def test_each_cross_subgroup_pair_is_compared_in_exactly_one_small_tile(spark):
    subgroups = {1: [None] * 30 + [5] * 40 + [6] * 9, 2: [None] * 4, 3: [7] * 50}
    rows = [
        (group, member_id, 1, subgroup)
        for group in subgroups
        for member_id, subgroup in enumerate(subgroups[group])
    ]
    members_df = create_summary_df(
        spark, rows, "group long, id long, weight int, lump long"
    )
    tiles = defaultdict(list)
    for group, member_id, _, _, tile, side in collect_rows(
        assign_to_tiles(members_df, find_oversized_groups(members_df, 8))
    ):
        tiles[group, tile].append((member_id, side))

    pair_counts = Counter(
        (group, left, right)
        for (group, _), tile in tiles.items()
        for (left, left_side), (right, right_side) in combinations(sorted(tile), 2)
        if left_side + right_side == 0
    )
    assert pair_counts == Counter(
        (group, left, right)
        for group in subgroups
        for (left, left_subgroup), (right, right_subgroup) in combinations(
            enumerate(subgroups[group]), 2
        )
        if left_subgroup is None or left_subgroup != right_subgroup
    )
    assert max(map(len, tiles.values())) < 30
