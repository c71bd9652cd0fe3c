"""Tests for reading raw feed files."""

import gzip
from datetime import date

import pytest

from starblend.queries import files
from starblend.sources.delivery import Delivery, RejectedLineError
from starblend.sources.feeds import PAIRS, RATINGS, USERS
from starblend.sources.lines import read_lines
from tests.support import (
    assert_same_rows,
    session_setting,
    collect_tuples,
    write_tables,
)

READERS = {
    "ratings": files.read_ratings,
    "user": files.read_user_feed,
    "business": files.read_business_feed,
    "review": files.read_review_feed,
    "photo": files.read_photo_feed,
    "checkin": files.read_checkin_feed,
    "tip": files.read_tip_feed,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("one_part", ["true", "false"])
def test_leading_bom_is_preserved_regardless_of_partitioning(spark, tmp_path, one_part):
    ratings = ["user_id,business_id,stars", *(f"\ufeff{i},b,1" for i in range(400))]
    photos = ['\ufeff{"business_id": "b", "photo_id": "p"}'] * 40 + [
        '{"business_id": "b", "photo_id": "p"}'
    ]
    lines = [("ratings", line) for line in ratings] + [
        ("photo", line) for line in photos
    ]
    input_dir = write_tables(
        tmp_path, {"feed_lines": [(seq, *line) for seq, line in enumerate(lines)]}
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", one_part
    ):
        assert_same_rows(
            files.read_ratings(spark, input_dir),
            [(i + 2, f"\ufeff{i}", "b", 1.0) for i in range(400)],
        )
        assert collect_tuples(files.read_photo_feed(spark, input_dir)) == [
            (41, "b", "p")
        ]
        rejected = [
            ("photo", line_no, "malformed", photos[0]) for line_no in range(1, 41)
        ]
        assert_same_rows(files.feed_quarantine(spark, input_dir), rejected)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 301)]
    (tmp_path / "a file.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines[:100]).encode()
    )
    (tmp_path / "b.txt").write_bytes(b"")
    (tmp_path / "part-20000-x.txt.gz").write_bytes(
        gzip.compress("".join(f"{x}\n" for x in lines[100:200]).encode())
    )
    (tmp_path / "part-100000-x.txt").write_text(
        "".join(f"{line}\n" for line in lines[200:])
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "256"):
        lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(lines_df.select("line_no", "raw_line"), list(enumerate(lines, 1)))


def test_first_line_is_always_treated_as_header(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "u,b,1\nuser_id,business_id,stars\nu,b,1\nu,b,2"
    )
    (tmp_path / "pairs.csv").write_text("\nu,b,1\n\n")
    delivery = Delivery.read(
        spark, {feed: str(tmp_path / feed.file_name) for feed in (RATINGS, PAIRS)}
    )
    assert collect_tuples(delivery.accepted("ratings")) == [(4, "u", "b", 2.0)]
    assert collect_tuples(delivery.accepted("pairs")) == [(2, "u", "b", 1.0)]
    assert collect_tuples(delivery.rejected()) == [
        ("ratings", 2, "bad_value", "user_id,business_id,stars")
    ]


def test_strict_mode_reports_first_rejected_line(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("user_id,business_id,stars\nu,b,1\nu,b\nu,b,x\n")
    with pytest.raises(
        RejectedLineError, match="line 3 of feed ratings was rejected: malformed"
    ):
        Delivery.read(spark, {RATINGS: str(path)}, strict=True)


def test_rerun_overwrites_quarantine(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    quarantine_path = str(tmp_path / "quarantine")
    for bad_line in ("first", "second"):
        path.write_text(f"user_id,business_id,stars\n{bad_line}\n")
        Delivery.read(spark, {RATINGS: str(path)}, quarantine_path)
    assert collect_tuples(spark.read.parquet(quarantine_path)) == [
        ("ratings", 2, "malformed", "second")
    ]


def test_quarantine_does_not_overwrite_input_part_files(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("user_id,business_id,stars\nu,b,4\n")
    with pytest.raises(FileExistsError):
        Delivery.read(spark, {RATINGS: str(tmp_path)}, quarantine=str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["part-00000.csv"]


def test_json_field_names_can_be_remapped(spark, tmp_path):
    path = tmp_path / "people.json"
    path.write_text(
        '{"user_id": "u", "average_stars": 4, "review_count": 2, "joined": "2020-1-2"}\n'
    )
    delivery = Delivery.read(
        spark,
        {USERS.with_json_names({"member_since": "joined"}): str(path)},
        strict=True,
    )
    assert collect_tuples(delivery.accepted("user")) == [
        (1, "u", 4.0, 2, date(2020, 1, 2))
    ]
    with pytest.raises(ValueError, match="no column age"):
        USERS.with_json_names({"age": "years"})
