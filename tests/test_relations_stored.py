"""Zone touches and overlaps on the stored zones, cross-checked by dense grid sampling."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np

from taxilens.plans import reports
from tests.geometry_helpers import parse


def inside_mask(edges, xs, ys):
    """Even-odd rule for many points at once; points on edges may land either way."""
    inside = np.zeros(xs.shape, dtype=bool)
    for x1, y1, x2, y2 in edges:
        straddle = (y1 > ys) != (y2 > ys)
        cross = (x2 - x1) * (ys - y1) - (y2 - y1) * (xs - x1)
        inside ^= straddle & ((cross > 0) == (y2 > y1))
    return inside


def boundaries_meet(a, b) -> bool:
    """Exact segment intersection test in rational arithmetic."""
    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return (v > 0) - (v < 0)

    def on(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])

    fa = [tuple(map(Fraction, e)) for e in a]
    fb = [tuple(map(Fraction, e)) for e in b]
    for x1, y1, x2, y2 in fa:
        p, q = (x1, y1), (x2, y2)
        for u1, v1, u2, v2 in fb:
            if max(x1, x2) < min(u1, u2) or max(u1, u2) < min(x1, x2):
                continue
            if max(y1, y2) < min(v1, v2) or max(v1, v2) < min(y1, y2):
                continue
            r, s = (u1, v1), (u2, v2)
            o1, o2, o3, o4 = orient(p, q, r), orient(p, q, s), orient(r, s, p), orient(r, s, q)
            if o1 != o2 and o3 != o4:
                return True
            if (o1 == 0 and on(p, q, r)) or (o2 == 0 and on(p, q, s)) or (o3 == 0 and on(r, s, p)) \
                    or (o4 == 0 and on(r, s, q)):
                return True
    return False


def test_relations_agree_with_sampling(spark, sf01):
    shapes = {z: parse(f) for z, f in duckdb.sql(f"select zone_id, feature from '{sf01}/zones.parquet'").fetchall()}
    boxes = {z: (min(min(e[0], e[2]) for e in s["edges"]), min(min(e[1], e[3]) for e in s["edges"]),
                 max(max(e[0], e[2]) for e in s["edges"]), max(max(e[1], e[3]) for e in s["edges"]))
             for z, s in shapes.items()}
    touches = {(r["zone_a"], r["zone_b"]) for r in reports.zone_touches(spark, sf01).collect()}
    overlaps = {(r["zone_a"], r["zone_b"]) for r in reports.zone_overlaps(spark, sf01).collect()}
    assert not touches & overlaps
    for a, b in combinations(sorted(shapes), 2):
        ba, bb = boxes[a], boxes[b]
        if ba[0] > bb[2] or bb[0] > ba[2] or ba[1] > bb[3] or bb[1] > ba[3]:
            assert (a, b) not in touches and (a, b) not in overlaps
            continue
        w, s_, e, n = min(ba[0], bb[0]), min(ba[1], bb[1]), max(ba[2], bb[2]), max(ba[3], bb[3])
        xs, ys = np.meshgrid(np.linspace(w, e, 241)[1:-1] + 1.3e-7, np.linspace(s_, n, 241)[1:-1] + 0.7e-7)
        ia, ib = inside_mask(shapes[a]["edges"], xs, ys), inside_mask(shapes[b]["edges"], xs, ys)
        common, only_a, only_b = (ia & ib).any(), (ia & ~ib).any(), (ib & ~ia).any()
        meet = boundaries_meet(shapes[a]["edges"], shapes[b]["edges"])
        if (a, b) in overlaps:
            assert common and only_a and only_b, (a, b)
        elif common and only_a and only_b:
            raise AssertionError(f"missed overlap {(a, b)}")
        if (a, b) in touches:
            assert meet and not common, (a, b)
        elif meet and not common and (only_a or only_b):
            raise AssertionError(f"missed touch {(a, b)}")
