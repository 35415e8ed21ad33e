"""Unpivot wide map rows, with one column per tag, into (tag, value) features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.functions.geometry import filter_valid_geometry
from ambit.functions.sql import aggregate, quoted, text
from ambit.operators.joins import vocabulary_filter

FEATURE_TYPE = ("geom_type", "geo_feature", "feature_type")

# A tag value qualifies as a feature type if it occurs in more than this many rows of its layer,
# unless it is the generic placeholder for an unspecified type.
MAX_RARE_COUNT = 30
GENERIC_TAG_VALUE = "yes"

# Column name to tag name, for columns where the two differ.
TAG_NAMES = {"natural_tag": "natural"}

_EMPTY_TAGS_SQL = (
    "CAST(array() AS array<struct<geo_feature: string, feature_type: string>>)"
)
_QUOTED_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_TAG_PAIR_PATTERN = rf"(?s)\G{_QUOTED_PATTERN}=>{_QUOTED_PATTERN}(?:,(?!\z)|\z)"


def is_frequent_and_specific(n_rows: str, max_rare_count: int = MAX_RARE_COUNT) -> str:
    return f"({n_rows} > {max_rare_count} AND feature_type != '{GENERIC_TAG_VALUE}')"


def tags_from_columns(columns: Sequence[str]) -> str:
    """Return SQL that collects the non-null tag column values into an array of (geo_feature, feature_type)."""
    tag_names = {quoted(tag): text(TAG_NAMES.get(tag, tag)) for tag in columns}
    tag_arrays = (
        f"if({column} IS NULL, array(), array(struct({name} AS geo_feature, {column} AS feature_type)))"
        for column, name in tag_names.items()
    )
    return f"concat({', '.join(tag_arrays)})" if tag_names else _EMPTY_TAGS_SQL


def parse_hstore_tags(hstore: str) -> str:
    """Return SQL that parses `"key"=>"value","key"=>"value"` text into an array of (geo_feature, feature_type).

    Text that does not fully match this format yields an empty array. Duplicate keys keep their first value.
    """
    unescaped = r"regexp_replace(raw, r'(?s)\\(.)', '$1')"
    keys, values = (
        f"transform(regexp_extract_all({hstore}, r'{_TAG_PAIR_PATTERN}', {n}), raw -> {unescaped})"
        for n in (1, 2)
    )
    first_value = "found.texts[int(array_position(found.names, name)) - 1]"
    tags = f"transform(array_distinct(found.names), name -> struct(name AS geo_feature, {first_value} AS feature_type))"
    pairs = f"transform(array(struct({keys} AS names, {values} AS texts)), found -> {tags})[0]"
    return f"if(regexp_replace({hstore}, r'{_TAG_PAIR_PATTERN}', '') = '', {pairs}, array())"


def count_tags(df: DataFrame, tags_expr: str) -> DataFrame:
    """Count `n_rows` per feature type without reading geometry. `tags_expr` is SQL for each row's tag array."""
    return aggregate(
        df.selectExpr("geom_type", f"inline({tags_expr})"),
        FEATURE_TYPE,
        n_rows="count(*)",
    )


def frequent_types(
    counts: DataFrame, max_rare_count: int = MAX_RARE_COUNT
) -> DataFrame:
    """Return the frequent, non-generic feature types from the output of `count_tags`."""
    return counts.filter(is_frequent_and_specific("n_rows", max_rare_count)).select(
        *FEATURE_TYPE
    )


def frequent_features(
    df: DataFrame, tags_expr: str, max_rare_count: int = MAX_RARE_COUNT
) -> DataFrame:
    """Return features whose type is frequent in `df`. Frequency counts include rows with invalid geometry."""
    return features_of_types(
        df, tags_expr, frequent_types(count_tags(df, tags_expr), max_rare_count)
    )


def features_of_types(
    df: DataFrame, tags_expr: str, feature_types: DataFrame
) -> DataFrame:
    return vocabulary_filter(feature_types)(tagged_shapes(df, tags_expr))


def tagged_shapes(df: DataFrame, tags_expr: str) -> DataFrame:
    """Decode geometries, drop invalid ones, and explode to one row per map row and tag.

    Each geometry is decoded once regardless of its tag count. Rows with no non-generic tag are dropped first.
    """
    tagged = df.selectExpr(
        "geom_type", "ogc_fid", "osm_id", "wkb_geometry", f"{tags_expr} AS tags"
    )
    valid = filter_valid_geometry(
        tagged.filter(f"exists(tags, tag -> tag.feature_type != '{GENERIC_TAG_VALUE}')")
    )
    return valid.selectExpr("*", "inline(tags)").drop("tags")
