"""Well-known text as GeoJSON geometries, made by built-in text functions, whatever the number of vertices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
# Shapes of the text once each vertex is written as v and spaces are gone. Possessive repeats need no memory for each vertex.
_LIST = r"\(v(?:,v)*+\)"
_LISTS = rf"\({_LIST}(?:,{_LIST})*+\)"
_GEOMETRIES = {
    "Point": r"\(v\)",
    "LineString": _LIST,
    "Polygon": _LISTS,
    "MultiPoint": rf"(?:{_LIST}|\(\(v\)(?:,\(v\))*+\))",
    "MultiLineString": _LISTS,
    "MultiPolygon": rf"\({_LISTS}(?:,{_LISTS})*+\)",
}


def geometry_json(wkt: Column | str) -> Column:
    """The GeoJSON geometry of a two-dimensional well-known text; NULL for any other text.

    Vertices keep their order and their values. Collections of geometries and empty geometries are not supported and
    give NULL.
    """
    text = F.trim(F.col(wkt) if isinstance(wkt, str) else wkt)
    kind, body = F.lower(F.regexp_extract(text, r"^([A-Za-z]+)", 1)), F.regexp_replace(text, r"^[A-Za-z]+\s*", "")
    # The space before a vertex keeps two numbers from running together.
    outline = F.regexp_replace(F.regexp_replace(body, rf"(?<![\w.+-]){_NUMBER}\s+{_NUMBER}(?![\w.+-])", "v"), r"\s*([(),])\s*", "$1")
    # JSON numbers have no plus sign, no leading zeros, and digits on both sides of the point.
    plain = body
    for wrong, right in ((r"(?<![eE\d])\+", ""), (r"(?<![\d.])0+(?=\d)", ""), (r"(?<!\d)\.", "0."), (r"\.(?!\d)", "")):
        plain = F.regexp_replace(plain, wrong, right)
    vertices = F.regexp_replace(plain, r"([^\s(),]+)\s+([^\s(),]+)", "[$1,$2]")
    nested = F.regexp_replace(F.translate(vertices, "()", "[]"), r"\s+", "")
    result = F.lit(None).cast("string")
    for name, pattern in _GEOMETRIES.items():
        coordinates = nested
        if name == "Point":
            coordinates = F.regexp_extract(nested, r"^\[(.*)\]$", 1)
        elif name == "MultiPoint":
            coordinates = F.regexp_replace(F.regexp_replace(nested, r"\[\[\[", "[["), r"\]\]\]", "]]")
            coordinates = F.replace(coordinates, F.lit("]],[["), F.lit("],["))
        found = (kind == name.lower()) & outline.rlike(rf"^{pattern}$")
        result = F.when(found, F.concat(F.lit(f'{{"type":"{name}","coordinates":'), coordinates, F.lit("}"))).otherwise(result)
    return result


def vertices(coordinates: Column | str) -> Column:
    """All vertices in the text of a GeoJSON coordinates array, in order, as pairs of numbers."""
    text = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    pairs = F.regexp_extract_all(text, F.lit(r"\[([^\[\],]+,[^\[\],]+)\]"), F.lit(1))
    return F.transform(pairs, lambda p: F.transform(F.split(p, ","), lambda x: x.cast("double")))
