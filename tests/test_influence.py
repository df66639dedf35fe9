import numpy as np
import pytest

from loomkit.operators.influence import link_influence
from loomkit.plans.heroes import hero_adjacency, hero_influence


def solved(links, nodes):
    """The influence equations as a dense linear system."""
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    for v in nodes:
        to = {d for s, d in links if s == v}
        for d in to or nodes:
            passed[at[d], at[v]] = 1 / len(to or nodes)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_influence_solves_its_equations(spark):
    lines = ["1 2 3 3 ", "1 3", "2 1", "3 3 1", "4 ", "5 6", "", *(f"{i} 1 {i % 7}" for i in range(10, 60))]
    names = spark.createDataFrame([(1, "A"), (99, "B")], "hero_id long, name string")
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.hero_id: r for r in hero_influence(hero_adjacency(table), names).collect()}
    ids = [list(map(int, line.split())) for line in lines if line]
    want = solved({(x[0], d) for x in ids for d in x[1:]}, sorted({i for x in ids for i in x}))
    assert {i: r.influence for i, r in got.items()} == pytest.approx(want, rel=1e-4)
    assert got[1].name == "A" and got[2].name is None
    assert hero_influence(hero_adjacency(table.limit(0)), names).count() == 0


def test_influence_settles_soon_where_closed_groups_gather_it(spark):
    links = {(1, 2), (2, 1), (3, 4), (4, 3), (4, 4), *((i, i % 3 + 1) for i in range(10, 60)), *((i, i + 1) for i in range(10, 59))}
    nodes = sorted({i for link in links for i in link})
    table = spark.createDataFrame(sorted(links), "src long, dst long")
    got = link_influence(spark.createDataFrame([(i,) for i in nodes], "id long"), table, max_jobs=8).collect()
    assert {r.id: r.influence for r in got} == pytest.approx(solved(links, nodes), rel=1e-4)
