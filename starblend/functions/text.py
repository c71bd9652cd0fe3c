"""Column expressions for parsing check-in slots and category lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    lit,
    lower,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
    when,
)

# Weekday names used in check-in slots; the 1-based position is the day number.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
UNKNOWN_DAY = 0


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a newline or carriage return."""
    return text.contains("\n") | text.contains("\r")


def is_slot(slot: Column) -> Column:
    """Check whether a slot such as `Mon-20` has a day part and an hour part."""
    return size(split(slot, "-")) == 2


def parse_slot_day(slot: Column) -> Column:
    """Return the slot's day number: 1 to 7 for Monday to Sunday, or 0 for any other name."""
    return array_position(lit(list(WEEKDAYS)), substring_index(slot, "-", 1)).cast(
        "int"
    )


def parse_slot_hour(slot: Column) -> Column:
    """Return the slot's hour without a range check, or 0 if it isn't a plain number."""
    hour = substring_index(slot, "-", -1)
    return when(hour.rlike(r"\A[0-9]{1,9}\z"), hour.try_cast("int")).otherwise(0)


def parse_categories(categories: Column) -> Column:
    """Split a comma-separated list into sorted, distinct, lowercase names. Return null for null input."""
    names = transform(split(categories, ","), lambda name: lower(trim(name)))
    return sort_array(array_remove(array_distinct(names), ""))
