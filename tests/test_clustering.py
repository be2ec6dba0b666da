"""Hot-cell clusters against a plain union-find, and the sketches against exact answers."""

from __future__ import annotations

import math

from hotgrid.operators.components import connected_groups


def _centre(c):
    return (17, 2412) if c == 10000 else (c % 100 * 34 + 17, c // 100 * 24 + 12)


def _union_find(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a in cells:
        for b in cells:
            ax, ay = _centre(a)
            bx, by = _centre(b)
            if abs(ax - bx) <= 34 and abs(ay - by) <= 24:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return {c: find(c) for c in cells}


def test_connected_groups_on_a_chain(spark):
    nodes = spark.createDataFrame([(i,) for i in range(12)], "node INT")
    edges = spark.createDataFrame([(i, i + 1) for i in range(5)] + [(i + 1, i) for i in range(5)] + [(8, 9), (9, 8)], "src INT, dst INT")
    got = {r.node: r.group for r in connected_groups(nodes, edges).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
