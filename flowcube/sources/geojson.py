"""Maps as GeoJSON files, one for each map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.sources import files

FILE = "map.geojson"


def write_maps(features: DataFrame, key: str, folder: str) -> None:
    """Write one FeatureCollection for each value of `key`, as `map.geojson` in a folder of that value.

    Each row of `features` is a feature. Its geometry is the GeoJSON text in `geometry`, or null; all other columns become
    properties, NULLs included. A map is written by one task and holds as many features as there are map shapes.
    """
    spark, properties = features.sparkSession, [c for c in features.columns if c != "geometry"]
    told = F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","properties":'), told, F.lit(',"geometry":'), F.coalesce("geometry", F.lit("null")), F.lit("}"))
    listed = F.array_join(F.sort_array(F.collect_list(feature)), ",\n")
    whole = F.concat(F.lit('{"type":"FeatureCollection","features":[\n'), listed, F.lit("\n]}"))
    features.groupBy(F.col(key).alias("of")).agg(whole.alias("value")).write.partitionBy("of").option("compression", "none").text(folder)
    for own in files.listing(spark, folder):
        for file in files.listing(spark, f"{folder}/{own.name}") if "=" in own.name else []:
            if file.name.startswith("part-"):
                files.rename(spark, f"{folder}/{own.name}/{file.name}", FILE)


def read_maps(spark: SparkSession, folder: str, properties: T.StructType) -> DataFrame:
    """The features of all maps in a folder: their properties, the type of their geometry, and its coordinates as text."""
    geometry = T.StructType().add("type", "string").add("coordinates", "string")
    feature = T.StructType().add("properties", properties).add("geometry", geometry)
    maps = spark.read.schema(T.StructType().add("features", T.ArrayType(feature))).json(folder, multiLine=True)
    one = maps.select(F.explode("features").alias("f"))
    return one.select("f.properties.*", F.col("f.geometry.type").alias("geometry_type"), F.col("f.geometry.coordinates").alias("coordinates"))
