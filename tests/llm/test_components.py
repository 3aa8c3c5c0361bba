"""Connected components: the smallest node reached, with no more rounds than the graph needs."""

import pytest

from rwaflow.llm.tables import components
from rwaflow.session import materialize, staged_count


@pytest.mark.parametrize("edges", [[], [(5, 5)], [(i + 1, i) for i in range(70)], [(9, 2), (9, 4), (4, 7), (2, 9), (30, 20), (20, 31)], [(i, 3 * i % 101) for i in range(1, 101, 2)]])
def test_each_node_has_the_smallest_one_reached(spark, edges):
    least = {n: n for edge in edges if edge[0] != edge[1] for n in edge}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted(least.items())


def test_settled_groups_need_no_further_round(spark):
    edges = materialize(spark.createDataFrame([(i, i % 5) for i in range(5, 60)], "x long, y long"))
    before = staged_count(spark)
    assert components(edges, "x", "y").count() == 60
    assert staged_count(spark) == before + 1
