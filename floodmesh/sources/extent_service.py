"""Flood-extent features from the stored GeoJSON answers of a map service."""

from __future__ import annotations

import json
import sys
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.sources.tables import GEOMETRY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG = 1 << 63
FEATURE = f"struct<reason:string,objectid:bigint,properties:map<string,string>,geometry:{GEOMETRY.simpleString()}>"


class Digits(str):
    """A number of a JSON text, as it is written there."""


def _not_json(name):
    raise ValueError(f"{name} is no JSON value")


def _text(value):
    if value is None or isinstance(value, str):
        return value if value is None else str(value)
    return json.dumps(value, ensure_ascii=False)


def _parts(geometry):
    """(kind, parts) of a Polygon or MultiPolygon; anything else raises."""
    kind, parts = geometry["type"], geometry["coordinates"]
    if kind not in ("Polygon", "MultiPolygon"):
        raise ValueError(kind)
    parts = [parts] if kind == "Polygon" else parts
    if not all(isinstance(v, list) and isinstance(v[0], Digits) and isinstance(v[1], Digits) for part in parts for ring in part for v in ring):
        raise ValueError("vertex")
    return kind, [[[(float(v[0]), float(v[1])) for v in ring] for ring in part] for part in parts]


def _feature(feature):
    """(reason, objectid, properties, geometry); the reason is None for a good feature."""
    properties = feature.get("properties") if isinstance(feature, dict) else None
    number = properties.get("objectid") if isinstance(properties, dict) else None
    if not isinstance(number, Digits) or Decimal(number) % 1 or not -LONG <= Decimal(number) < LONG:
        return "objectid isn't a whole number", None, None, None
    geometry = feature.get("geometry")
    try:
        geometry = None if geometry is None else _parts(geometry)
    except (KeyError, IndexError, TypeError, ValueError):
        return "geometry is neither null nor a polygon", int(Decimal(number)), None, None
    return None, int(Decimal(number)), {k: _text(v) for k, v in properties.items()}, geometry


def parse_answer(status, body):
    """(reason, features) of one answer; the reason is None if it is a whole feature collection."""
    if status != 200:
        return f"status {status}", []
    try:
        answer = json.loads(body or "", parse_int=Digits, parse_float=Digits, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return "body is no whole JSON text", []
    if not isinstance(answer, dict) or answer.get("type") != "FeatureCollection" or not isinstance(answer.get("features"), list):
        return "body is no feature collection", []
    return None, [_feature(f) for f in answer["features"]]


def read_answers(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features, rejected answers and features with a reason).

    ``answers``: response_id, product, snapshot_time, status, body. Features
    have the columns of the flood-extent table, one row per product, snapshot and
    objectid: the one from the highest response_id, and there the last. Rejected:
    response_id, feature (its place in the answer, NULL for a whole answer), reason.
    """
    parse = F.udf(parse_answer, f"struct<reason:string,features:array<{FEATURE}>>").asNondeterministic()
    parsed = answers.select("response_id", "product", "snapshot_time", parse("status", "body").alias("a"))
    whole = parsed.where("a.reason is not null").select("response_id", F.lit(None).cast("int").alias("feature"), F.col("a.reason").alias("reason"))
    each = parsed.select("response_id", "product", "snapshot_time", F.posexplode("a.features").alias("feature", "f"))
    single = each.where("f.reason is not null").select("response_id", "feature", F.col("f.reason").alias("reason"))
    last = F.max_by(F.struct("f.properties", "f.geometry"), F.struct("response_id", "feature"))
    good = each.where("f.reason is null").groupBy("product", "snapshot_time", F.col("f.objectid").alias("objectid")).agg(last.alias("f"))
    return good.select("product", "snapshot_time", "objectid", "f.properties", "f.geometry"), whole.unionByName(single)
