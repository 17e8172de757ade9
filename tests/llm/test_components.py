import random

from tillwatch.llm.components import connected_components


def reachable(edges):
    smallest = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def test_paths_stars_and_random_graphs(table):
    rnd = random.Random(5)
    edges = [(i, i + 1) for i in range(1, 120)]
    edges += [(1000, 1000 + i) for i in range(1, 300)]
    edges += [(2000 + rnd.randrange(150), 2000 + rnd.randrange(150)) for _ in range(90)]
    edges += edges[:20] + [(b, a) for a, b in edges[30:40]]
    edges = [e for e in edges if e[0] != e[1]]
    got = connected_components(table([*edges, (7, None), (9999, 9999)], "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in got} == reachable(edges)
    assert len(got) == len(reachable(edges))


def test_names_as_nodes_and_no_edges(table):
    got = connected_components(table([("b", "c"), ("a", "c"), ("x", "y")], "u string, v string")).collect()
    assert {tuple(r) for r in got} == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    assert connected_components(table([], "u string, v string")).collect() == []
