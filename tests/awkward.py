"""Small test tables covering edge cases. All data, including the corrupted lines, is synthetic."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

# "～" sorts before "\U0001f600" by code point, but after it in UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "x,y",
    "two\nlines",
    '"quoted"',
    "～",
    "\U0001f600",
    "é",
]
USERS = EDGE_CASE_IDS + [f"u{i}" for i in range(30)]
ITEMS = EDGE_CASE_IDS + [f"b{i}" for i in range(45)]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 4 + [0.0, 6.0, -2.0, 2.5, 3.7, None, nan, inf, -inf]
CATEGORIES = [
    None,
    "",
    " , ,",
    "Cafés",
    "CAFÉS , tea",
    "tea,Cafés,tea",
    "Tea",
    "Bars, Tea",
    "Gyms",
    "\tTea",
]
SLOTS = [
    "Mon-9",
    "Mon-20",
    "Fri-20",
    "Fri-07",
    "Sun-24",
    "Hol-19",
    "mon-9",
    " Fri-20",
    "Sat-x",
    "Tue-",
    "-",
    "Wed",
]
SLOTS += ["Thu-8-30", "Tue-1234567890", "Tue-٣", "Tue-3\n", None]

CSV_LINES = [
    "user_id,business_id,stars",
    *(
        "u1,b1,5.0",
        "u1,b2, 4 ",
        "u2,b1,",
        "u2,b2,  ",
        ",,-0.5",
        '"u1","b1",3',
        "u1 ,b1,007",
        "u1,b1,1",
        "u3,b2,4",
    ),
    "user_id,business_id,stars",
    *(
        "USER_ID,BUSINESS_ID,STARS",
        "",
        "u1,b1",
        "u1,b1,4,",
        "u1;b1;4",
        '"u,1",b1,4',
        "u1,b1,NaN",
        "u1,b1,1e1",
    ),
    *(
        "u1,b1,4.",
        "u1,b1,.5",
        "u1,b1,+4",
        "u1,b1,\t4",
        "u1,b1,٤",
        "u1,b1,4\r",
        "u1\n,b1,4",
        "u1,b1,4\n",
    ),
    *("u1,b1,4 ", "u ,b\u0085,2", "﻿u1,b1,2", "u1,b1,4d"),
]
JSON_TEMPLATES = {
    "user": {
        "user_id": '"u1"',
        "average_stars": "4.1",
        "review_count": "12",
        "member_since": '"2023-02-01"',
    },
    "business": {
        "business_id": '"b1"',
        "stars": "3.5",
        "review_count": "40",
        "is_open": "1",
    },
    "review": {
        "business_id": '"b1"',
        "user_id": '"u1"',
        "stars": "5",
        "useful": "1",
        "funny": "0",
        "cool": "2",
    },
    "photo": {"business_id": '"b1"', "photo_id": '"p1"'},
    "checkin": {"business_id": '"b1"', "time": '{"Sun-9": 2, "Fri-20": 2}'},
    "tip": {"business_id": '"b1"', "user_id": '"u1"', "date": '"2024-01-01"'},
}
JSON_VALUES = [
    *(
        "null",
        "true",
        "0",
        "-0",
        "7",
        "4.0",
        "-4.5",
        "1e2",
        "1E+2",
        "1.5e-3",
        "01",
        "+1",
        ".5",
        "NaN",
        "Infinity",
    ),
    *(
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "0.1234567890123456789012345678901",
    ),
    *(
        "1" + "0" * 40,
        '""',
        '"7"',
        '"-007"',
        '" 7"',
        '"7\\n"',
        '"4.5"',
        '"4."',
        '"1e2"',
        '"+7"',
        '"NaN"',
        '"null"',
    ),
    *(
        '"9223372036854775808"',
        '"2016-1-5"',
        '"2016-02-30"',
        '"2016-02-29"',
        '"2016-01-05 10:00"',
        '"2016-01"',
    ),
    *(
        '"16-01-05"',
        '"0000-01-01"',
        '"1500-3-1"',
        '" u2 "',
        '"\\u00e9\\t\\"\\ud83d\\ude00"',
        '"a\tb"',
        "'u1'",
        '"\\x"',
    ),
    *(
        "[]",
        "[1]",
        "{}",
        '{"b": 1, "a": null, "c": "-3", "": 0}',
        '{"a": 1.0}',
        '{"a": "x"}',
        '{"a": {"b": 1}}',
    ),
    *(
        '{"a": true}',
        '{"a": 1e1}',
        '{"a": 9223372036854775808}',
        '{"\\u00e9": -0, "A": "007"}',
    ),
]


def _format_json_object(fields):
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields.items()) + "}"


def _generate_json_lines(template):
    valid = _format_json_object(template)
    yield from (
        valid,
        f" \t{valid} ",
        valid[:-1],
        f"[{valid}]",
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},{valid}",
    )
    yield from (
        f"{valid}]",
        f"{valid},1]",
        f"{valid},",
        valid[:-1] + ",}",
        f"{valid}\r",
        valid.replace(", ", ",\n"),
    )
    yield from (
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        f"﻿{valid}",
        f"{valid} // note",
        valid.replace('"', "'"),
    )
    yield _format_json_object(
        {"extra": _format_json_object(dict.fromkeys(template, "[1, null]")), **template}
    )
    for name in template:
        other_fields = {key: value for key, value in template.items() if key != name}
        yield _format_json_object(other_fields)
        yield _format_json_object({name.upper(): template[name], **other_fields})
        yield _format_json_object({**template, name.upper(): "[]"})
        yield from (
            _format_json_object({**other_fields, name: value}) for value in JSON_VALUES
        )


def feed_lines():
    """Generate `(seq, feed, raw_line)` rows, with `seq` spread across the full bigint range."""
    lines = [(feed, line) for feed in ("ratings", "pairs") for line in CSV_LINES]
    lines += [
        (feed, line)
        for feed, template in JSON_TEMPLATES.items()
        for line in _generate_json_lines(template)
    ]
    lines += [("Ratings", "u1,b1,4"), ("", ""), ("tip ", "{}")]
    rng = random.Random(3)
    seq_values = sorted(
        {
            rng.getrandbits(bits) - 2 ** (bits - 1)
            for bits in (12, 24, 44, 64)
            for _ in lines
        }
    )
    rows = [
        (seq, *line)
        for seq, line in zip(sorted(rng.sample(seq_values, len(lines))), lines)
    ]
    rng.shuffle(rows)
    return rows


def tables(seed=1):
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(ids):
        return ids[int(len(ids) * rng.random() ** 2)]

    def random_loaded_at():
        return datetime(2023, 12, 29) + timedelta(hours=12 * rng.randrange(12))

    def random_date():
        return pick(
            [None, date(2031, 5, 1)]
            + [date(2023, 12, 31) - timedelta(days=days) for days in (0, 7, 8, 45)]
        )

    def random_count():
        return pick([None, 0, 1, 2, 3, 10**12])

    def make_records(n, make_fields):
        return [
            (seq, *make_fields(), random_loaded_at())
            for seq in rng.sample(range(-1000, 1000), n)
        ]

    def random_slots():
        entries = [
            pick([None] + [{"slot": pick(SLOTS), "n": pick([None, 0, 1, 1, 2])}] * 9)
            for _ in range(8)
        ]
        return pick([None, [], entries[:1], entries, entries, entries])

    def random_business():
        city = pick([None, "", "Aa", "aa"] + ["Bee"] * 8)
        return (
            pick(ITEMS),
            city,
            pick(CATEGORIES),
            pick(STARS),
            random_count(),
            pick([1] * 8 + [0, 2, None]),
        )

    photos = [
        (pick_skewed(ITEMS), pick([None, "", "p1", "p2", "P1"]), random_loaded_at())
        for _ in range(50)
    ]
    tips = [
        (pick_skewed(ITEMS), pick([None, *USERS]), random_date(), random_loaded_at())
        for _ in range(120)
    ]
    return {
        "ratings": make_records(
            700, lambda: (pick_skewed(USERS), pick_skewed(ITEMS), pick(STARS))
        ),
        "score_pairs": make_records(
            300,
            lambda: (
                pick_skewed([*USERS, "new"] * 2),
                pick_skewed(["new", *ITEMS]),
                pick(STARS),
            ),
        ),
        "user_profiles": make_records(
            60, lambda: (pick(USERS), pick(STARS), random_count(), random_date())
        ),
        "business_profiles": make_records(120, random_business),
        "reviews": make_records(
            250,
            lambda: (
                pick([None, *USERS]),
                pick_skewed(ITEMS),
                pick(STARS),
                random_count(),
                random_count(),
                random_count(),
            ),
        ),
        "photos": photos + photos[:10],
        "checkins": make_records(70, lambda: (pick(ITEMS), random_slots())),
        "tips": tips + tips[:20],
        "feed_lines": feed_lines(),
    }
