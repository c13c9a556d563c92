import random
from itertools import product
from string import ascii_lowercase

import pytest

from catalogflow.operators.components import component_roots
from catalogflow.operators.similar_names import LONG_NAME_LENGTH, find_similar_pairs
from catalogflow.operators.small import create_local_df
from tests.support.compare import assert_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def add_typos(name, rng):
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "a", "B", "数", "\N{ROCKET}"])
            + name[pos + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("crowd_pairs", [10_000, 20])
def test_find_similar_pairs_matches_brute_force(spark, monkeypatch, crowd_pairs):
    monkeypatch.setattr("catalogflow.operators.similar_names.CROWD_PAIRS", crowd_pairs)
    rng = random.Random(3)
    old, new, expected = [], [], []
    for group, length in enumerate(
        [
            1,
            2,
            3,
            5,
            12,
            *range(LONG_NAME_LENGTH - 3, LONG_NAME_LENGTH + 5),
            *range(37, 45),
            100,
        ]
    ):
        base = "".join(rng.choices("abcdé\N{ROCKET}", k=length))
        left, right = (
            {add_typos(base, rng) for _ in range(25)} - {""} for _ in range(2)
        )
        old += [(group, name) for name in left]
        new += [(group, name) for name in right]
        distances = (
            (group, a, b, edit_distance(a.lower(), b.lower()))
            for a, b in product(left, right)
        )
        expected += [pair for pair in distances if pair[-1] <= 2]
    old = spark.createDataFrame(old, "g int, old_name string")
    new = spark.createDataFrame(new, "g int, new_name string")
    assert_rows(find_similar_pairs(old, new, ["g"]), expected)


def test_very_long_names_are_compared_without_truncation(spark):
    name = "".join(random.Random(1).choices("abcdef", k=5_000))
    old = spark.createDataFrame([(name,)], "old_name string")
    new = spark.createDataFrame([(f"x{name}x",), (f"{name}xxx",)], "new_name string")
    assert_rows(find_similar_pairs(old, new, []), [(name, f"x{name}x", 2)])


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(2)
    old, new = (
        ["p" * 32 + "".join(rng.choices(ascii_lowercase, k=16)) for _ in range(20_000)]
        for _ in range(2)
    )
    expected = [(old[0], f"x{old[0][:-1]}", 2), (old[1], old[1][:40] + old[1][41:], 1)]
    old = create_local_df(spark, zip(old), "old_name string")
    new = create_local_df(
        spark, zip(new + [pair[1] for pair in expected]), "new_name string"
    )
    assert_rows(find_similar_pairs(old, new, []), expected)


def build_graph(shape):
    rng = random.Random(5)
    nodes = rng.sample(range(300), 300)
    return {
        "ascending chain": list(zip(range(300), range(1, 300))),
        "shuffled chain": list(zip(nodes, nodes[1:])),
        "hub": [(299, node) for node in nodes],
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(170)],
        "loops only": [(1, 1)],
    }[shape]


@pytest.mark.parametrize(
    "shape", ["ascending chain", "shuffled chain", "hub", "sparse", "loops only"]
)
def test_component_roots_match_naive_union_find(spark, shape):
    edges, component_by_node = build_graph(shape), {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]
    assert_rows(component_roots(spark.createDataFrame(edges, "a int, b int")), expected)
