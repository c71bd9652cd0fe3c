"""A plain-Python, line-by-line reference implementation of raw line validation, used to verify the Spark readers."""

import json
import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _require(condition):
    if not condition:
        raise ValueError("rule broken")


def text(value):
    _require(isinstance(value, str))
    return value


def number(value):
    _require(type(value) in (int, float) or DECIMAL.fullmatch(text(value)))
    return float(value)


def integer(value, bits=64):
    _require(type(value) is int or re.fullmatch(r"-?[0-9]+", text(value)))
    _require(-(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1))
    return int(value)


def day(value):
    _require(re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text(value)))
    return date(*map(int, value.split("-")))


def counts(value):
    _require(isinstance(value, dict))
    return [
        {"slot": slot, "n": None if n is None else integer(n)}
        for slot, n in value.items()
    ]


JSON_RULES = {
    "user": {
        "user_id": text,
        "average_stars": number,
        "review_count": integer,
        "member_since": day,
    },
    "business": {
        "business_id": text,
        "stars": number,
        "review_count": integer,
        "is_open": lambda v: integer(v, 32),
    },
    "review": {
        "business_id": text,
        "user_id": text,
        **dict.fromkeys(("stars", "useful", "funny", "cool"), number),
    },
    "photo": {"business_id": text, "photo_id": text},
    "checkin": {"business_id": text, "time": counts},
    "tip": {"business_id": text, "user_id": text, "date": day},
}


def validate_csv_line(line):
    fields = line.split(",")
    if len(fields) != 3:
        return "malformed", None
    stars = fields[2].strip(" ")
    if stars and not DECIMAL.fullmatch(stars):
        return "bad_value", None
    return "accepted", (*fields[:2], float(stars) if stars else None)


def validate_json_line(line, rules):
    try:
        record = json.loads(line, parse_constant=lambda name: _require(False))
        _require(isinstance(record, dict))
    except ValueError:
        return "malformed", None
    if not rules.keys() <= record.keys() or record[next(iter(rules))] is None:
        return "missing_field", None
    try:
        return "accepted", tuple(
            None if record[name] is None else rule(record[name])
            for name, rule in rules.items()
        )
    except ValueError:
        return "bad_value", None


def validate_line(feed, line, header):
    is_csv = feed in ("ratings", "pairs")
    if not is_csv and feed not in JSON_RULES:
        return "unknown_feed", None
    if is_csv and line == header:
        return "header", None
    if "\n" in line or "\r" in line:
        return "malformed", None
    return (
        validate_csv_line(line)
        if is_csv
        else validate_json_line(line, JSON_RULES[feed])
    )


def read_raw_feeds(data_dir):
    """Return the raw lines grouped by feed and ordered by `seq`."""
    lines_by_feed = defaultdict(list)
    for row in (
        pq.read_table(f"{data_dir}/feed_lines.parquet").sort_by("seq").to_pylist()
    ):
        lines_by_feed[row["feed"]].append(row["raw_line"])
    return lines_by_feed


def validate_feed_lines(data_dir):
    """Return `(feed, line_no, line, status, values)` for every raw line in `data_dir`."""
    return [
        (feed, line_no, line, *validate_line(feed, line, lines[0]))
        for feed, lines in read_raw_feeds(data_dir).items()
        for line_no, line in enumerate(lines, 1)
    ]


def get_accepted_rows(data_dir, feed_name):
    return [
        (line_no, *values)
        for feed, line_no, _, _, values in validate_feed_lines(data_dir)
        if feed == feed_name and values
    ]
