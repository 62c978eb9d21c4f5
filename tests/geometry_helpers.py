"""Plain-Python geometry used as an independent check of the Spark operators."""

from __future__ import annotations

import json

BOROUGHS = {"Manhattan": 1, "Brooklyn": 2, "Queens": 3, "Staten Island": 4, "Bronx": 5}


def feature(coords, geom_type="Polygon", borough="Manhattan", code=1, fid=None, name=None):
    doc = {"type": "Feature", "properties": {"borough": borough, "boroughCode": code, "name": name},
           "geometry": {"type": geom_type, "coordinates": coords}}
    if fid is not None:
        doc["id"] = fid
    return json.dumps(doc)


def box(w, s, e, n):
    return [[w, s], [e, s], [e, n], [w, n], [w, s]]


def parse(feature_text):
    doc = json.loads(feature_text)
    geom = doc["geometry"]
    parts = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
    edges = [(r[i][0], r[i][1], r[i + 1][0], r[i + 1][1]) for p in parts for r in p for i in range(len(r) - 1)]
    code = doc["properties"].get("boroughCode")
    if isinstance(code, str):
        code = int(code) if code.isdigit() else None
    elif isinstance(code, bool) or not isinstance(code, int):
        code = None

    def ring_area(r):
        return abs(sum(r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1] for i in range(len(r) - 1))) / 2

    area = sum(ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in parts)
    return {"edges": edges, "code": code, "area": area,
            "borough": BOROUGHS.get(doc["properties"].get("borough"), 6)}


def on_edge(edges, x, y):
    for x1, y1, x2, y2 in edges:
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def odd(edges, x, y):
    count = 0
    for x1, y1, x2, y2 in edges:
        if (y1 > y) != (y2 > y):
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if (cross > 0) == (y2 > y1):
                count += 1
    return count % 2 == 1


def strictly_inside(edges, x, y):
    return not on_edge(edges, x, y) and odd(edges, x, y)


def priority_order(zones):
    """zones: list of (zone_id, parsed) -> ids in first-match order."""
    return [z for z, _ in sorted(zones, key=lambda t: (t[1]["code"] is None, t[1]["code"] or 0,
                                                       -round(t[1]["area"], 12), t[0]))]
