"""Column expressions for locations, interest tags and ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    isnotnull,
    lit,
    lower,
    split,
    transform,
    trim,
    when,
    xxhash64,
)


def parse_location(location: Column | str) -> dict[str, Column]:
    """Split ``country-region-city`` into columns. Missing parts are null; extras are ignored."""
    parts = split(location, "-")
    return {"country": get(parts, 0), "region": get(parts, 1), "city": get(parts, 2)}


def parse_interest_tags(interests: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase tags (empty for null)."""
    tags = transform(split(lower(coalesce(interests, lit(""))), ","), lambda t: trim(t))
    return array_distinct(array_remove(tags, ""))


def sketch_key(id_col: str) -> Column:
    """Hash non-null ids for a distinct-count sketch, which would otherwise skip empty strings."""
    return when(isnotnull(id_col), xxhash64(id_col))
