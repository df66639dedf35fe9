import glob
import os
import random

import pytest

from loomkit.operators import traversal
from loomkit.plans import heroes
from loomkit.session import fresh_dir, remove_dir

LINES = ["1 2 3", "2 1 4", "3 1 4", "4 2 3", "4 5", "5 4", "6"]


def _links(spark, lines):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no bigint, line string")


def _names(spark, rows):
    return spark.createDataFrame(rows, "hero_id bigint, name string")


def test_adjacency_parses_whitespace_runs(spark):
    links = _links(spark, ["4  2\t3 ", "7", "8 8 8 "])
    got = [tuple(r) for r in heroes.hero_adjacency(links).orderBy("line_no").collect()]
    assert got == [(1, 4, [2, 3]), (2, 7, []), (3, 8, [8, 8])]


def test_degrees_count_spaces_by_default(spark):
    got = dict(heroes.hero_degrees(_links(spark, LINES)).collect())
    assert got == {1: 2, 2: 2, 3: 2, 4: 3, 5: 1, 6: 0}
    trailing = dict(heroes.hero_degrees(_links(spark, [t + " " for t in LINES])).collect())
    assert trailing[4] == 5 and trailing[6] == 1
    assert dict(heroes.hero_degrees(_links(spark, ["4 2 3 ", "4 5"])).collect()) == {4: 4}
    real = dict(heroes.hero_degrees(_links(spark, [t + "  " for t in LINES]), count_empty_fields=False).collect())
    assert real == {1: 2, 2: 2, 3: 2, 4: 3, 5: 1, 6: 0}


def test_most_and_least_connected(spark):
    links = _links(spark, LINES)
    names = _names(spark, [(4, "FOUR "), (6, "SIX"), (9, "NINE")])
    degrees = heroes.hero_degrees(links)
    assert [tuple(r) for r in heroes.most_connected_hero(degrees, names).collect()] == [(4, "FOUR ", 3)]
    assert [tuple(r) for r in heroes.least_connected_heroes(degrees, names).collect()] == [(6, "SIX", 0)]
    unnamed = _names(spark, [(4, "FOUR")])
    assert heroes.least_connected_heroes(degrees, unnamed).count() == 0
    named = {r.hero_id: r.name for r in heroes.hero_degrees_named(degrees, names).collect()}
    assert named == {1: None, 2: None, 3: None, 4: "FOUR ", 5: None, 6: "SIX"}


def test_most_connected_without_name_row(spark):
    degrees = heroes.hero_degrees(_links(spark, LINES))
    assert [tuple(r) for r in heroes.most_connected_hero(degrees, _names(spark, [])).collect()] == [(4, None, 3)]


def test_merged_neighbors_and_edges(spark):
    adjacency = heroes.hero_adjacency(_links(spark, ["4 9 2", "4 2", "5", "2 4 4"]))
    merged = {r.hero_id: (r.neighbors, r.num_lines) for r in heroes.hero_neighbors_merged(adjacency).collect()}
    assert merged == {4: ([2, 2, 9], 2), 5: ([], 1), 2: ([4, 4], 1)}
    edges = sorted(tuple(r) for r in heroes.hero_edges(adjacency).collect())
    assert edges == [(2, 4), (4, 2), (4, 9)]


@pytest.mark.parametrize(
    "source,target,expected",
    [(1, 4, [(2, 2)]), (1, 5, [(3, 1)]), (1, 1, [(2, 2)]), (1, 6, []), (7, 1, [])],
)
def test_degrees_of_separation_hand_worked(spark, source, target, expected):
    adjacency = heroes.hero_adjacency(_links(spark, LINES))
    got = [tuple(r) for r in heroes.degrees_of_separation(spark, adjacency, source, target).collect()]
    assert got == expected


def python_search(lines, source, target, max_depth=10):
    adj = {}
    for line in lines:
        toks = [int(t) for t in line.split()]
        adj.setdefault(toks[0], []).extend(toks[1:])
    dist = {}
    if source in adj:
        dist[source] = 0
    frontier = [source] if source in adj else []
    visited = set(frontier)
    for r in range(1, max_depth + 1):
        if not frontier:
            break
        hits = sum(1 for v in frontier for n in adj.get(v, []) if n == target) if target is not None else 0
        if hits:
            return dist, (r, hits)
        nxt = []
        for v in frontier:
            for n in adj.get(v, []):
                if n not in visited:
                    visited.add(n)
                    nxt.append(n)
                    dist[n] = r
        frontier = nxt
    return dist, None


def random_lines(seed, vertices=30, extra=0):
    rnd = random.Random(seed)
    lines = []
    for v in range(vertices):
        for _ in range(rnd.choice([0, 1, 1, 2])):
            lines.append(" ".join(str(x) for x in [v] + [rnd.randrange(vertices + extra) for _ in range(rnd.randint(0, 3))]))
    return lines


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_search_matches_python_on_random_graphs(spark, seed):
    lines = random_lines(seed, extra=5)
    adjacency = heroes.hero_adjacency(_links(spark, lines))
    rnd = random.Random(seed)
    for _ in range(3):
        source, target = rnd.randrange(30), rnd.randrange(35)
        dist, hit = python_search(lines, source, target)
        got = [tuple(r) for r in heroes.degrees_of_separation(spark, adjacency, source, target).collect()]
        assert got == ([hit] if hit else [])
        full, _ = python_search(lines, source, None)
        levels = dict(heroes.hero_distances_from_source(spark, adjacency, source).collect())
        assert levels == full
    shallow, _ = python_search(lines, 0, None, max_depth=2)
    assert dict(heroes.hero_distances_from_source(spark, adjacency, 0, max_depth=2).collect()) == shallow


def test_search_without_broadcasting_the_frontier(spark, monkeypatch):
    from loomkit.operators import traversal

    monkeypatch.setattr(traversal, "FRONTIER_BROADCAST_ROWS", 0)
    lines = random_lines(4, extra=5)
    adjacency = heroes.hero_adjacency(_links(spark, lines))
    for source, target in [(0, 7), (3, 31), (5, 5)]:
        _, hit = python_search(lines, source, target)
        got = [tuple(r) for r in heroes.degrees_of_separation(spark, adjacency, source, target).collect()]
        assert got == ([hit] if hit else [])
        full, _ = python_search(lines, source, None)
        assert dict(heroes.hero_distances_from_source(spark, adjacency, source).collect()) == full


def test_groups_join_both_directions_and_keep_loners(spark):
    rows = [(1, "5 3 "), (2, "9"), (3, "7 5"), (4, "20 20 "), (5, "30 31"), (6, "")]
    links = spark.createDataFrame(rows, "line_no bigint, line string")
    found = {r.hero_id: (r.group_id, r.group_size) for r in heroes.hero_groups(heroes.hero_adjacency(links)).collect()}
    assert found == {3: (3, 3), 5: (3, 3), 7: (3, 3), 9: (9, 1), 20: (20, 1), 30: (30, 2), 31: (30, 2)}


def test_search_writes_one_file_per_bucket_and_leaves_none(spark, monkeypatch):
    made = []
    monkeypatch.setattr(traversal, "fresh_dir", lambda session, label: made.append(fresh_dir(session, label)) or made[-1])
    seen = []
    monkeypatch.setattr(traversal, "remove_dir", lambda session, folder: seen.append(len(glob.glob(local(folder) + "/part-*"))) or remove_dir(session, folder))
    edges = spark.range(3000).selectExpr("id % 50 AS src", "id * 7 % 60 AS dst", "1L AS mult").repartition(20)
    assert traversal.breadth_first(spark, edges, 0).levels.count() > 1
    assert 0 < seen[0] <= int(spark.conf.get("spark.sql.shuffle.partitions")) and not os.path.exists(local(made[0]))


def local(folder):
    return folder.removeprefix("file:")
