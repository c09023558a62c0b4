"""Parse GeoJSON zone files. Each file holds one area's FeatureCollection, with one feature per zone."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    flatten,
    from_json,
    json_array_length,
    lit,
    map_concat,
    map_filter,
    posexplode,
    size,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
)

from gridcast.operators.columns import alias_columns, with_columns_evaluated_once

GEOJSON_SCHEMA = """
    features array<struct<
        id string,
        properties struct<
            zone_name string, population bigint, commercial_area_pct double, industrial_area_pct double>,
        geometry struct<type string, coordinates array<array<array<double>>>>>>,
    _unparsed string"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OBJECT_SCHEMA = "map<string, variant>"


def extract_zones(files_df: DataFrame) -> DataFrame:
    """Return one row per feature of each valid file, with the area's number of zones in ``zone_count``."""
    features_df = (
        _parse_geojson(files_df)
        .filter("is_valid")
        .select(
            "area_id",
            size("document.features").alias("zone_count"),
            posexplode("document.features").alias("zone_no", "feature"),
        )
    )
    rings = col("feature.geometry.coordinates")
    return features_df.select(
        "area_id",
        "zone_no",
        _resolve_zone_id(col("feature.id"), col("zone_no")).alias("zone_id"),
        "feature.properties.*",
        *alias_columns(
            geometry_type=col("feature.geometry.type"),
            coordinates=rings,
            ring_count=array_size(rings),
            point_count=array_size(flatten(array_compact(rings))),
        ),
        "zone_count",
    )


def find_malformed_files(files_df: DataFrame) -> DataFrame:
    """Return the files that are not valid JSON, using the area ID as the file ID."""
    invalid_df = _parse_geojson(files_df).filter("NOT is_valid")
    return invalid_df.selectExpr(
        "area_id AS file_id", "area_id AS site_id", "'invalid_json' AS reason"
    )


def enrich_geojson(
    geojson: Column,
    properties_fn: Callable[[Column], Mapping[str, Column]],
    **members: Column,
) -> Column:
    """Add top-level ``members`` and per-feature properties to valid GeoJSON and return it as single-line JSON.

    ``properties_fn`` receives each feature's zone ID. All other content is preserved.
    """

    def enrich_feature(feature: Column, index: Column) -> Column:
        zone_id = _resolve_zone_id(
            try_element_at(feature, lit("id")).try_cast("string"), index
        )
        existing = try_element_at(feature, lit("properties")).try_cast(
            _JSON_OBJECT_SCHEMA
        )
        updates = {
            name: value.cast("variant")
            for name, value in properties_fn(zone_id).items()
        }
        return _merge_json_members(
            feature,
            {"properties": to_variant_object(_merge_json_members(existing, updates))},
        )

    features = from_json(geojson, f"features array<{_JSON_OBJECT_SCHEMA}>")["features"]
    overrides = {name: value.cast("variant") for name, value in members.items()}
    overrides["features"] = to_variant_object(transform(features, enrich_feature))
    return to_json(
        _merge_json_members(from_json(geojson, _JSON_OBJECT_SCHEMA), overrides)
    )


def _parse_geojson(files_df: DataFrame) -> DataFrame:
    document = from_json(
        "geojson",
        GEOJSON_SCHEMA,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"},
    )
    # The parser stops after the first JSON value. Wrap the text in an array so trailing content fails to parse.
    is_single_value = json_array_length(concat(lit("["), "geojson", lit(",0]"))) == 2
    parsed_df = with_columns_evaluated_once(
        files_df, document=document, is_one_value=is_single_value
    )
    is_valid = "coalesce(is_one_value AND document IS NOT NULL AND document._unparsed IS NULL, false)"
    return parsed_df.withColumn("is_valid", expr(is_valid))


def _resolve_zone_id(feature_id: Column, index: Column) -> Column:
    return coalesce(feature_id, concat(lit("zone_"), index.cast("string")))


def _merge_json_members(members: Column, overrides: Mapping[str, Column]) -> Column:
    """Add or replace members of a JSON object, treating a null object as empty."""
    override_map = create_map(
        *(part for name, value in overrides.items() for part in (lit(name), value))
    )
    unchanged_members = map_filter(members, lambda name, _: ~name.isin(*overrides))
    return coalesce(map_concat(unchanged_members, override_map), override_map)
