"""Repair rejected files so that the standard parsers can read them."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

from adweave.feeds import Feed
from adweave.sources.parsers import first_line, parse_csv_lines, read_records

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"

_BEFORE_FIRST_OBJECT = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*(?=\{)")
_BEFORE_NEXT_OBJECT = re.compile(r"[ \t\r\n]*,[ \t\r\n]*(?=\{)")


def recover_records(rejected_df: DataFrame, feed: Feed) -> DataFrame:
    """Return ``file_id`` and the typed columns of every recoverable record in rejected files."""
    files_df = rejected_df.select("file_id", "content")
    if feed.file_format == "json":
        return read_records(
            files_df.withColumn("content", _extract_complete_json_objects("content")),
            feed,
        )
    lines_df = _align_csv_to_schema(files_df, feed)
    return parse_csv_lines(lines_df, feed).select("file_id", *feed.columns)


def _align_csv_to_schema(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Reorder CSV fields to match the feed schema.

    Each column maps to its first occurrence in the header. Missing columns are left empty.
    """
    header = split(first_line(), ",")
    indexed_df = files_df.withColumn(
        "places", array(*[array_position(header, name) for name in feed.file_columns])
    ).filter(array_max("places") > 0)
    lines_df = indexed_df.select(
        "file_id",
        "places",
        posexplode(split("content", r"\r?\n")).alias("number", "line"),
    ).filter((col("number") > 0) & (trim("line") != ""))

    def extract_field(position: Column) -> Column:
        text = coalesce(get("fields", position.cast("int") - 1), lit(""))
        # Escape unclosed quotes so they don't consume the following fields after reordering.
        is_malformed = text.startswith('"') & ~text.rlike(rf"\A{_QUOTED_FIELD}\z")
        quoted = format_string('"%s"', replace(text, lit('"'), lit('""')))
        return when(is_malformed, quoted).otherwise(text)

    fields = regexp_extract_all(concat(lit(","), "line"), lit(_FIELD_AFTER_COMMA), 1)
    line = array_join(transform("places", extract_field), ",")
    return lines_df.withColumn("fields", fields).select("file_id", line.alias("line"))


def _extract_complete_json_objects(content_col: str) -> Column:
    """Return a JSON array of the leading valid objects in ``content_col``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} isn't JSON")

    def repair_json(text: str) -> str:
        decoder = json.JSONDecoder(parse_constant=reject_constant, parse_int=str)
        end = 0
        while delimiter := (_BEFORE_NEXT_OBJECT if end else _BEFORE_FIRST_OBJECT).match(
            text, end
        ):
            try:
                _, end = decoder.raw_decode(text, delimiter.end())
            except (ValueError, RecursionError):
                break
        return f"{text[:end]}]" if end else "[]"

    @arrow_udf("string")
    def repair_json_udf(contents: pa.Array) -> pa.Array:
        return pa.array([repair_json(text.as_py()) for text in contents], pa.string())

    return repair_json_udf(content_col)
