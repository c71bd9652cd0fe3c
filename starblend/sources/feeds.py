"""Schemas and validation rules for the eight input feeds.

Parsing is a pure projection of `raw_line`, so the same rules apply to files, tables and streams. It adds the feed's
typed columns and a `status`, and never raises.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    map_contains_key,
    size,
    split,
    trim,
    when,
)

from starblend.functions import parsing
from starblend.functions.text import has_line_break

ACCEPTED = "accepted"
HEADER = "header"
UNKNOWN_FEED = "unknown_feed"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"
# Rejection reasons in order of precedence; the first that applies is reported.
REJECT_REASONS = (UNKNOWN_FEED, MALFORMED, MISSING_FIELD, BAD_VALUE)

_SCALAR_RULES: dict[str, Callable[[Column], Column]] = {
    "string": parsing.string_value,
    "double": parsing.number_value,
    "bigint": parsing.bigint_value,
    "int": parsing.int_value,
    "date": parsing.date_value,
}
_SLOT_COUNTS_TYPE = "array<struct<slot:string,n:bigint>>"


def is_rejected() -> Column:
    """Return a predicate matching parsed lines that should be quarantined."""
    return col("status").isin(*REJECT_REASONS)


def mark_headers(parsed_df: DataFrame, header: Column) -> DataFrame:
    """Flag every line that matches the header, since concatenated exports repeat it."""
    return parsed_df.withColumn(
        "status", when(col("raw_line") == header, HEADER).otherwise(col("status"))
    )


@dataclass(frozen=True)
class CsvFeed:
    """Lines of `user_id,business_id,stars`. Ids are verbatim, quotes mean nothing, and stars may be empty."""

    name: str
    file_name: str
    table: str

    has_header = True
    columns = ("user_id", "business_id", "stars")

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add `status` and the typed columns."""
        line = col("raw_line")
        fields = split(line, ",")
        stars = trim(get(fields, 2))
        status = (
            when(has_line_break(line) | (size(fields) != len(self.columns)), MALFORMED)
            .when((stars != "") & parsing.parse_decimal(stars).isNull(), BAD_VALUE)
            .otherwise(ACCEPTED)
        )
        values = (get(fields, 0), get(fields, 1), parsing.parse_decimal(stars))
        return lines.withColumns({"status": status, **dict(zip(self.columns, values))})


@dataclass(frozen=True)
class Field:
    """A top-level JSON field: its target column, data type, and JSON key if different from the column name."""

    column: str
    type: str
    json_name: str | None = None

    @property
    def key(self) -> str:
        """The field's key in the source JSON."""
        return self.json_name or self.column

    def typed(self, value: Column, line: Column) -> Column:
        """Parse the value as the field's data type, returning null if it is invalid."""
        return (
            parsing.parse_slot_counts(value, line, self.key)
            if self.type == _SLOT_COUNTS_TYPE
            else _SCALAR_RULES[self.type](value)
        )


@dataclass(frozen=True)
class JsonFeed:
    """A JSON Lines feed. All fields are required, and all except the first (the ID) are nullable."""

    name: str
    file_name: str
    table: str
    fields: tuple[Field, ...]

    has_header = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the typed columns."""
        return tuple(field.column for field in self.fields)

    def with_json_names(self, names: Mapping[str, str]) -> "JsonFeed":
        """Return a copy of the feed with the given columns mapped to different JSON keys."""
        if unknown_columns := set(names) - set(self.columns):
            raise ValueError(
                f"feed {self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        renamed_fields = (
            replace(field, json_name=names.get(field.column, field.json_name))
            for field in self.fields
        )
        return replace(self, fields=tuple(renamed_fields))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add `status` and the typed columns."""
        line = col("raw_line")
        members = col("members")
        has_missing_field = ~parsing.is_present(members[self.fields[0].key])
        has_bad_value = lit(False)
        for field in self.fields:
            has_missing_field |= ~map_contains_key(members, field.key)
            has_bad_value |= (
                parsing.is_present(members[field.key]) & col(field.column).isNull()
            )
        status = (
            when(has_line_break(line) | members.isNull(), MALFORMED)
            .when(has_missing_field, MISSING_FIELD)
            .when(has_bad_value, BAD_VALUE)
            .otherwise(ACCEPTED)
        )
        # `explode` acts as an optimizer barrier, so predicate pushdown can't duplicate the JSON parsing.
        return (
            lines.withColumn("members", explode(array(parsing.parse_json_object(line))))
            .withColumns(
                {
                    field.column: field.typed(members[field.key], line)
                    for field in self.fields
                }
            )
            .withColumn("status", status)
            .drop("members")
        )


Feed = CsvFeed | JsonFeed

_USER_ID = Field("user_id", "string")
_BUSINESS_ID = Field("business_id", "string")
_STARS = Field("stars", "double")
_REVIEW_COUNT = Field("review_count", "bigint")

RATINGS = CsvFeed("ratings", "ratings.csv", "ratings")
PAIRS = CsvFeed("pairs", "pairs.csv", "score_pairs")
USERS = JsonFeed(
    "user",
    "user.json",
    "user_profiles",
    (
        _USER_ID,
        Field("average_stars", "double"),
        _REVIEW_COUNT,
        Field("member_since", "date"),
    ),
)
BUSINESSES = JsonFeed(
    "business",
    "business.json",
    "business_profiles",
    (_BUSINESS_ID, _STARS, _REVIEW_COUNT, Field("is_open", "int")),
)
REVIEWS = JsonFeed(
    "review",
    "review.json",
    "reviews",
    (
        _BUSINESS_ID,
        _USER_ID,
        _STARS,
        Field("useful", "double"),
        Field("funny", "double"),
        Field("cool", "double"),
    ),
)
PHOTOS = JsonFeed(
    "photo", "photo.json", "photos", (_BUSINESS_ID, Field("photo_id", "string"))
)
CHECKINS = JsonFeed(
    "checkin",
    "checkin.json",
    "checkins",
    (_BUSINESS_ID, Field("slots", _SLOT_COUNTS_TYPE, "time")),
)
TIPS = JsonFeed(
    "tip",
    "tip.json",
    "tips",
    (_BUSINESS_ID, _USER_ID, Field("tip_date", "date", "date")),
)

JSON_FEEDS = (USERS, BUSINESSES, REVIEWS, PHOTOS, CHECKINS, TIPS)
FEEDS: dict[str, Feed] = {feed.name: feed for feed in (RATINGS, PAIRS, *JSON_FEEDS)}
