"""Simplified maps against the rules they promise, checked vertex by vertex. The map is made up for the test."""

import random

from foglamp.operators.simplify import simplified_areas
from tests.test_patterns import _metres

TOLERANCE_M = 9000.0


def _crooked(a, b, draw, bends=4):
    """A way from a to b over a few bends, near the straight line."""
    steps = [(a[0] + (b[0] - a[0]) * k / (bends + 1), a[1] + (b[1] - a[1]) * k / (bends + 1)) for k in range(1, bends + 1)]
    return [a, *[(round(x + draw.uniform(-.07, .07), 6), round(y + draw.uniform(-.07, .07), 6)) for x, y in steps]]


def _made_up_map(draw):
    """A grid of 3 x 2 areas with crooked borders; area 1 has a hole that is area 7, which also has an island."""
    corner = lambda i, j: (i * .5, 50 + j * .5)
    ways = {}
    for i in range(4):
        for j in range(3):
            for to in ((i + 1, j), (i, j + 1)):
                ways[(i, j), to] = _crooked(corner(i, j), corner(*to), draw)

    def way(a, b):
        return ways[a, b] if (a, b) in ways else [corner(*a), *ways[b, a][:0:-1]]

    areas = {}
    for i in range(3):
        for j in range(2):
            turn = [(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1), (i, j)]
            areas[1 + i + 3 * j] = [[sum((way(a, b) for a, b in zip(turn, turn[1:])), [])]]
    hole = [(.2, 50.2), (.25, 50.19), (.3, 50.2), (.3, 50.3), (.2, 50.3)]
    areas[1][0].append(hole)
    areas[7] = [[hole[::-1]], [[(3.0, 50.0), (3.05, 50.0), (3.05, 50.05), (3.0, 50.05)]]]
    return areas


def _side(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _meet(e, f, touching):
    """Two edges cross; with touching, also when an end of one lies on the other."""
    (a, b), (c, d) = e, f
    s = [_side(a, b, c), _side(a, b, d), _side(c, d, a), _side(c, d, b)]
    if touching and not {a, b} & {c, d}:
        between = lambda p, q, r: min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])
        if any(v == 0 and between(*w) for v, w in zip(s, ((a, b, c), (a, b, d), (c, d, a), (c, d, b)))):
            return True
    return s[0] * s[1] < 0 and s[2] * s[3] < 0


def _inside(rings, p):
    odd = False
    for a, b in (e for r in rings for e in _edges(r)):
        if _side(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]):
            return False
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
            odd = not odd
    return odd


def _edges(ring):
    return list(zip(ring, ring[1:] + ring[:1]))


def _off(a, b, p):
    """Metres from p to the edge from a to b, by trying many points of it."""
    return min(_metres((a[0] + (b[0] - a[0]) * t / 400, a[1] + (b[1] - a[1]) * t / 400), p) for t in range(401))


def _replaced(original, ring):
    """For each edge of the simplified ring, the vertices left out there."""
    n = len(original)
    at = {p: k for k, p in enumerate(original)}
    return [(a, b, [original[(at[a] + k) % n] for k in range(1, (at[b] - at[a]) % n)]) for a, b in _edges(ring)]


def _sound(before, now, slack):
    """All rules hold for a map in which each area is a list of parts of open rings."""
    flat = {a: [r for part in parts for r in part] for a, parts in now.items()}
    for a, rings in flat.items():
        for k, ring in enumerate(rings):
            original = [r for part in before[a] for r in part][k]
            if len(set(ring)) < 3 or any(_off(p, q, v) > TOLERANCE_M * slack for p, q, out in _replaced(original, ring) for v in out):
                return False
            edges = _edges(ring)
            if any(_meet(e, f, True) for i, e in enumerate(edges) for f in edges[:i]):
                return False
    for a in flat:
        for b in flat:
            if a != b and (any(_inside(flat[a], p) for r in flat[b] for p in r) or a < b and any(
                    _meet(e, f, False) for r in flat[a] for e in _edges(r) for s in flat[b] for f in _edges(s))):
                return False
    return True


def test_simplified_map_keeps_borders_and_can_lose_no_more(spark):
    draw = random.Random(5)
    before = _made_up_map(draw)
    while not _sound(before, before, 1):
        before = _made_up_map(draw)
    closed = [(a, [[[{"lon": x, "lat": y} for x, y in r + r[:1]] for r in part] for part in parts]) for a, parts in before.items()]
    df = spark.createDataFrame(closed + [(8, None), (9, [])], "area_id int, boundary array<array<array<struct<lon:double,lat:double>>>>")
    rows = {r["area_id"]: r for r in simplified_areas(df, TOLERANCE_M).collect()}
    assert (rows[8]["boundary"], rows[9]["boundary"], rows[8]["vertices_before"], rows[9]["vertices_after"]) == (None, [], 0, 0)
    after = {a: [[[(p["lon"], p["lat"]) for p in r] for r in part] for part in rows[a]["boundary"]] for a in before}
    for a, parts in after.items():
        assert [len(p) for p in parts] == [len(p) for p in before[a]]
        assert all(r[0] == r[-1] for part in parts for r in part)
        assert rows[a]["vertices_after"] == sum(len(r) for part in parts for r in part)
        assert rows[a]["vertices_before"] == sum(len(r) + 1 for part in before[a] for r in part)
    after = {a: [[r[:-1] for r in part] for part in parts] for a, parts in after.items()}
    having = lambda shape: {p: {(a, i, k) for a, parts in shape.items() for i, part in enumerate(parts) for k, r in enumerate(part) if p in r}
                            for parts in before.values() for part in parts for r in part for p in r}
    was, now = having(before), having(after)
    assert all(now[p] in (set(), was[p]) for p in was)
    fixed = {p for p, rings in was.items() if len({a for a, *_ in rings}) > 2}
    assert fixed and all(now[p] for p in fixed)
    assert _sound(before, after, 1.001)
    left = [p for p in was if now[p]]
    assert len(left) < .8 * len(was)
    for p in left:
        if p not in fixed:
            fewer = {a: [[[q for q in r if q != p] for r in part] for part in parts] for a, parts in after.items()}
            assert not _sound(before, fewer, .999), p
