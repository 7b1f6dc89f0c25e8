"""CSV hydrotables and map-service answers; their texts are made up for the tests, faults included."""

import datetime as dt
import json

from floodmesh.operators import forecast
from floodmesh.sources.extent_service import read_answers
from floodmesh.sources.hydrotables import read_hydrotables


def test_hydrotables(spark):
    head = "HydroID,feature_id,stage,discharge_cms"
    files = [
        ("h/00010001/a.csv", f"{head}\r\n1,2,0.5,1.5\r\n1,2,0.5,1.5\r\n\r\n1,2,1,\r\n1,2,x,1\r\n1.5,2,1,1\r\n1,2,1,n/a\r\n1,2,1\r\n1,2,NaN,3\r\n"),
        ("h/00010002/b.csv", 'remark,discharge_cms,"stage",HydroID,feature_id\n"old, ""low"" bridge",2e1,.25,7,8\n,3,1,"7",8\n"open,3,1,7,8\n'),
        ("h/00010003/c.csv", "HydroID,feature_id,stage\n1,2,3\n"),
        ("h/00010004/d.csv", head), ("h/00010005/e.csv", ""), ("h/00010006/f.csv", None),
    ]
    points, bad = read_hydrotables(spark.createDataFrame(files, "path string, content string"))
    assert sorted(map(tuple, points.collect()), key=str) == [
        ("00010001", 1, 2, 0.5, 1.5), ("00010001", 1, 2, 1.0, None), ("00010002", 7, 8, 0.25, 20.0), ("00010002", 7, 8, 1.0, 3.0),
    ]
    assert sorted((r.path[2:10], r.line) for r in bad.fillna("").collect()) == [
        ("00010001", "1,2,1"), ("00010001", "1,2,1,n/a"), ("00010001", "1,2,NaN,3"), ("00010001", "1,2,x,1"), ("00010001", "1.5,2,1,1"),
        ("00010002", '"open,3,1,7,8'), ("00010003", ""),
    ]


def feature(objectid, geometry, **more):
    return {"type": "Feature", "geometry": geometry, "properties": {"objectid": objectid, **more}}


def test_answers_of_the_map_service(spark):
    ring = [[1, 2], [3, 2.50], [3, 4, 9.9], [1, 2]]
    good = {"type": "FeatureCollection", "features": [
        feature(1, {"type": "Polygon", "coordinates": [ring, ring[:2]]}, name='Ä "x"', flow=7, none=None),
        feature(2, {"type": "MultiPolygon", "coordinates": [[ring], [ring]]}),
        feature(2, None), feature("3", None), feature(4.5, None), feature(5, {"type": "Point", "coordinates": [1, 2]}),
        feature(6, {"type": "Polygon", "coordinates": [[[1], [2]]]}), {"type": "Feature"},
    ]}
    body = json.dumps(good).replace('"flow": 7', '"flow": 7.10')
    t = dt.datetime(2026, 5, 14)
    rows = [(1, 200, body), (2, 500, body), (3, 200, body[:-1]), (4, 200, '{"error": 1}'), (5, 200, None), (0, 200, body.replace("7.10", "8"))]
    answers = spark.createDataFrame([(i, "analysis_extent", t, s, b) for i, s, b in rows], "response_id long, product string, snapshot_time timestamp, status int, body string")
    found, bad = read_answers(answers)
    found = {r.objectid: r for r in found.collect()}
    assert set(found) == {1, 2} and found[2].geometry is None
    assert found[1].properties == {"objectid": "1", "name": 'Ä "x"', "flow": "7.10", "none": None}
    assert found[1].geometry.kind == "Polygon"
    assert [[tuple(p) for p in r] for r in found[1].geometry.parts[0]] == [[(1.0, 2.0), (3.0, 2.5), (3.0, 4.0), (1.0, 2.0)], [(1.0, 2.0), (3.0, 2.5)]]
    rejected = sorted((r.response_id, -1 if r.feature is None else r.feature) for r in bad.collect())
    assert rejected == [*((0, k) for k in range(3, 8)), *((1, k) for k in range(3, 8)), (2, -1), (3, -1), (4, -1), (5, -1)]


def test_skill_of_longer_leads(spark):
    hour = lambda h: dt.datetime(2026, 5, 14, h)
    rows = [("a", hour(3), 1, 7, 10.0), ("a", hour(2), 2, 7, 13.0), ("a", hour(1), 3, 7, 6.0), ("a", hour(2), 2, 8, 1.0), ("a", hour(1), 2, 7, None), ("b", hour(3), 1, 7, 1.0)]
    flows = spark.createDataFrame(rows + [("a", hour(4), 1, 7, 20.0), ("a", hour(3), 2, 7, 19.0)], "huc string, run_time timestamp, lead_hour int, feature_id long, discharge double")
    got = {(r.huc, r.lead_hour): (r.n, r.bias, r.mae, round(r.rmse, 9)) for r in forecast.lead_skill(flows).collect()}
    assert got == {("a", 2): (2, 1.0, 2.0, round(5**0.5, 9)), ("a", 3): (1, -4.0, 4.0, 4.0)}
