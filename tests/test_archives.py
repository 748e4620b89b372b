"""Tests for landing, auditing, reading and parsing raw archives."""

import gzip
import logging
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, struct

from forgelake.errors import FolderInUse, NoUsableArchive
from forgelake.jobs.ingest import split_lines, stage, get_usable_archives
from forgelake.jobs.requests import scrub_archives
from forgelake.operators.erasure import ErasureSubjects
from forgelake.operators.landing import LoadWindow
from forgelake.operators.parsing import get_accepted_events, parse_lines, with_actors
from forgelake.schema import EVENT_SCHEMA
from forgelake.sources import archives
from forgelake.sources.dataset import TABLE_SCHEMAS
from tests.builders import count_rows, make_df, make_string_df, write_archive
from tests.odd_dataset import EDGE_CASE_LINES

NINE = "2025-03-03-9.json.gz"
TEN = "2025-03-03-10.json.gz"
WINDOW = LoadWindow(datetime(2025, 3, 3, 14, 30, tzinfo=UTC), hours=4)


def make_lines_df(spark, lines: list[tuple[str, str]]):
    rows = [
        {"line_seq": seq, "file_name": name, "line": line}
        for seq, (name, line) in enumerate(lines)
    ]
    return make_df(spark, reversed(rows), TABLE_SCHEMAS["archive_lines"])


def collect_ordered_lines(lines_df) -> list[tuple[str, str]]:
    return [
        tuple(row)
        for row in lines_df.orderBy("line_seq").select("file_name", "line").collect()
    ]


def read_part_files(directory: Path) -> list[str]:
    return sorted(
        gzip.decompress(file.read_bytes()).decode()
        for file in directory.rglob("part-*.gz")
    )


def attempts(spark, sizes: list[tuple[str, int | None]]):
    rows = [{"file_name": name, "size_bytes": size} for name, size in sizes]
    return make_df(spark, rows, TABLE_SCHEMAS["archive_files"])


def test_round_trip_preserves_line_content_and_order(spark, tmp_path):
    lines = [
        (NINE, "b"),
        (NINE, ""),
        (NINE, " a\r\u2028é "),
        (TEN, "b"),
        (TEN, "b"),
        (TEN, "x" * 70_000),
    ]
    archives.append_lines(make_lines_df(spark, lines), str(tmp_path))
    assert collect_ordered_lines(archives.read_lines(spark, str(tmp_path))) == lines
    assert read_part_files(tmp_path) == [
        "b\n\n a\r\u2028é \n",
        f"b\nb\n{'x' * 70_000}\n",
    ]


def test_landing_and_copying_preserve_non_chronological_order(spark, tmp_path):
    lines = [(TEN, '{"id":"é"}'), (NINE, ""), (TEN, "\t\\"), (NINE, "last")]
    landed_df = make_lines_df(spark, lines)
    for directory in ("landed", "copied"):
        archives.append_lines(landed_df, str(tmp_path / directory))
        landed_df = archives.read_lines(spark, str(tmp_path / directory))
        assert collect_ordered_lines(landed_df) == lines
        assert read_part_files(tmp_path / directory) == [
            "\nlast\n",
            '{"id":"é"}\n\t\\\n',
        ]
    stage(landed_df, [NINE, TEN], str(tmp_path / "staged"))
    assert read_part_files(tmp_path / "staged") == ["\nlast\n", '{"id":"é"}\n\t\\\n']


def test_large_hourly_archive_is_staged_as_single_file(spark, path):
    lines_df = spark.range(1_100_000, numPartitions=8).select(
        lit(NINE), "id", lit("{}")
    )
    assert (
        stage(lines_df.toDF("file_name", "line_seq", "line"), [NINE], path).count()
        == 1_100_000
    )
    assert len(list(Path(path).rglob("part-*.gz"))) == 1


def test_archives_landed_out_of_order_are_readable_as_plain_json(spark, tmp_path):
    names = [NINE, "2025-03-03-09.json.gz", TEN, NINE]
    lines = [(name, f'{{"id":"{event_id}"}}') for event_id, name in enumerate(names)]
    archives.append_lines(make_lines_df(spark, lines), str(tmp_path))
    assert set(
        count_rows(spark.read.schema(EVENT_SCHEMA).json(str(tmp_path)), "id")
    ) == set("0123")
    assert collect_ordered_lines(archives.read_lines(spark, str(tmp_path))) == lines


def test_input_lines_cannot_spoof_internal_reader_markers(spark, tmp_path):
    # Synthetic adversarial input.
    expected = {
        '{"_feed_position":1,"line":"{\\"id\\":\\"forged\\"}","id":"1"}': (
            "accepted",
            "1",
        ),
        '{"id":"2","_end_of_line":"x"}': ("accepted", "2"),
        '{"id":"3"},{"_end_of_line":true}]}': ("not_json", None),
    }
    write_archive(tmp_path, NINE, expected)
    parsed_df = parse_lines(archives.read_lines(spark, str(tmp_path)))
    assert (
        dict(parsed_df.select("line", struct("status", "event.id")).collect())
        == expected
    )


def test_scrub_removes_only_subject_lines_including_malformed_ones(
    spark, tmp_path, scratch
):
    # Synthetic lines with deliberate type mismatches and truncation.
    subject_lines = [
        '{"actor":{"login":"ann"}}',
        '{"public":"yes","actor":{"login":"ann"}}',
        '{"actor":{"login":"ann",',
    ]
    other_lines = [
        '{"public":"yes","actor":{"login":"bo"}}',
        '{"org":{"login":"ann"}}',
        '{"actor":{"login":"bo",',
        "",
        "[]",
    ]
    unparseable_lines = ['{"actor":{"login":"an', "<html>"]
    lines_df = make_lines_df(
        spark,
        [(NINE, line) for line in subject_lines + other_lines + unparseable_lines],
    )
    requests_df = make_string_df(spark, "login", ["ann"])
    assert count_rows(
        ErasureSubjects(requests_df, scratch).row_counts(
            {"lines": with_actors(lines_df)}
        )
    ) == {("ann", 3): 1}
    for drop_unparseable, expected_lines in {
        False: other_lines + unparseable_lines,
        True: other_lines,
    }.items():
        output_dir = str(tmp_path / str(drop_unparseable))
        assert scrub_archives(lines_df, requests_df, output_dir, drop_unparseable) == 2
        assert collect_ordered_lines(archives.read_lines(spark, output_dir)) == [
            (NINE, line) for line in expected_lines
        ]


def test_reads_published_archives_in_place_and_skips_unselected_files(spark, tmp_path):
    write_archive(tmp_path, TEN, ["c"])
    write_archive(tmp_path, NINE, ["b", "a"])
    # Deliberately corrupt: reading it would fail.
    (tmp_path / "2025-03-03-11.json.gz").write_bytes(b"cut")
    assert collect_ordered_lines(
        archives.read_lines(spark, str(tmp_path), [NINE, TEN])
    ) == [(NINE, "b"), (NINE, "a"), (TEN, "c")]
    assert (
        dict(archives.list_archives(spark, str(tmp_path)).collect())[
            "2025-03-03-11.json.gz"
        ]
        == 3
    )


def test_staging_overwrites_previous_run(spark, path):
    lines_df = make_lines_df(spark, [(NINE, "old"), (TEN, "new")])
    stage(lines_df, [NINE], path)
    for _ in range(2):
        assert collect_ordered_lines(stage(lines_df, [TEN], path)) == [(TEN, "new")]


def test_staging_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "hours").mkdir()
    (tmp_path / "hours" / "notes.txt").write_text("keep me")
    with pytest.raises(FolderInUse):
        stage(make_lines_df(spark, [(NINE, "a")]), [NINE], str(tmp_path))
    assert (tmp_path / "hours" / "notes.txt").read_text() == "keep me"


def test_load_window_ends_three_hours_before_now():
    names = LoadWindow(datetime(2024, 1, 2, 5, 30, tzinfo=UTC)).file_names()
    assert (len(names), names[0], names[-1]) == (
        24,
        "2024-01-01-3.json.gz",
        "2024-01-02-2.json.gz",
    )


def test_audit_uses_largest_download_and_warns_on_each_gap(spark, caplog):
    attempts_df = attempts(
        spark,
        [
            (NINE, None),
            (NINE, 1024),
            (NINE, 3),
            (TEN, 1023),
            ("2025-03-03-08.json.gz", 5000),
        ],
    )
    with caplog.at_level(logging.WARNING, "forgelake"):
        assert get_usable_archives(attempts_df, WINDOW) == [NINE]
    assert caplog.messages == [
        "archive 2025-03-03-8.json.gz is missing and is left out",
        "archive 2025-03-03-10.json.gz is too small and is left out",
        "archive 2025-03-03-11.json.gz is missing and is left out",
    ]


def test_audit_fails_without_usable_archive(spark):
    with pytest.raises(NoUsableArchive):
        get_usable_archives(attempts(spark, [(TEN, 1023)]), WINDOW)


def test_assigns_one_parse_status_per_line(spark):
    expected = {
        line: status for status, lines in EDGE_CASE_LINES.items() for line in lines
    }
    assert (
        dict(
            parse_lines(make_string_df(spark, "line", expected))
            .select("line", "status")
            .collect()
        )
        == expected
    )


def test_accepted_events_conform_to_declared_schema(spark):
    line = '{"payload":{"commits":[1],"issue":{"title":"\\u00e9 \\"a\\"\\n"}},"id":42,"type":"","org":null,"repo":{}}'
    events_df = get_accepted_events(parse_lines(make_string_df(spark, "line", [line])))
    assert events_df.schema.toNullable() == EVENT_SCHEMA
    event = events_df.first()
    assert (event.id, event.type, event.payload.issue.title) == ("42", "", 'é "a"\n')
    assert (event.org, event.actor, event.repo) == (None, None, (None, None, None))


def test_split_lines_writes_events_and_quarantines_rejected_lines(spark, tmp_path):
    lines_df = make_lines_df(
        spark, [(NINE, '{"id":"1"}'), (NINE, " "), (NINE, "[]"), (NINE, "[]")]
    )
    rejected_df = split_lines(
        lines_df, str(tmp_path / "events"), str(tmp_path / "quarantine")
    )
    assert count_rows(rejected_df, "line_seq", "reason") == {
        (2, "not_object"): 1,
        (3, "not_object"): 1,
    }
    assert count_rows(spark.read.parquet(str(tmp_path / "events")), col("id")) == {
        "1": 1
    }
