"""Tests for reading and landing CSV files. All file contents, valid or corrupt, are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chicane.plans.column_selection import select_session_columns
from chicane.plans.file_processing import process_session_files
from chicane.plans.landing import LandingArea
from chicane.plans.manifests import stitch_manifests
from chicane.sources import csv_files
from chicane.sources.output_table import OutputTable
from chicane.sources.session_files import get_session_files, parse_typed_records
from chicane.sources.sheet_files import read_sheet_files
from chicane.sources.tables import RAW_FILES, SESSION_MANIFEST
from tests.support import (
    assert_row_contains,
    format_duration,
    create_input_df,
    hours_after_start,
    collect_single_row,
    values,
)


def make_raw_file(name, text, **overrides):
    return {"file_path": f"data/raw/{name}.csv", "file_text": text, **overrides}


@pytest.fixture
def raw(spark):
    return lambda *files: create_input_df(spark, RAW_FILES, files)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a", \\\té'), min_size=3, max_size=3), min_size=10))
def test_parser_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["x", "y", "z"], *records])
    files = csv_files.split_header_and_lines(
        create_input_df(spark, RAW_FILES, [make_raw_file("a", buffer.getvalue())])
    )
    assert values(csv_files.parse_records(files, []), "line_no", "fields") == list(
        enumerate(records, 1)
    )


@pytest.mark.parametrize("n_lines", [3, 6, 7])
def test_chunked_file_is_read_completely(raw, monkeypatch, n_lines):
    monkeypatch.setattr(csv_files, "MAX_LINES_PER_PIECE", 3)
    numbers = range(1, n_lines + 1)
    files = csv_files.split_header_and_lines(
        raw(make_raw_file("a", "\n".join(["n", *map(str, numbers)])))
    )
    records = values(csv_files.parse_records(files, []), "line_no", "fields")
    assert records == [(n, [str(n)]) for n in numbers]


def test_columns_are_resolved_by_header_name(raw):
    files = raw(
        make_raw_file(
            "2025_1_R/laps",
            "Driver,LapTime,Deleted,LapTime\nAAA,00:01:30,NA,00:00:01\n",
        ),
        make_raw_file(
            "2025_2_R/laps",
            '﻿\r\nLapTime,"DRIVERNUMBER",Extra\r\n\r\n00:01:31,7.0,x\r\n',
        ),
        make_raw_file(
            "2025_3_R/laps", 'Driver,abbreviation,laptime\nBBB,"None",00:01:32'
        ),
    )
    laps = parse_typed_records(get_session_files(files), "laps")
    assert values(
        laps, "round_no", "driver", "driver_number", "lap_time_us", "deleted"
    ) == [
        (1, "AAA", None, 90_000_000, False),
        (2, None, 7, 91_000_000, None),
        (3, None, None, None, None),
    ]


def test_position_and_time_columns_are_resolved_per_results_file(raw):
    full_csv = (
        "Abbreviation,Position,ClassifiedPosition,Time,RaceTime\nAAA,5,R,00:00:09,"
    )
    long_status = 'said ""stop"", ' * 5_000
    legacy_csv = f'Abbreviation,Position,Time,Status\nBBB,2,00:00:07,"{long_status}"'
    files = raw(
        make_raw_file("2025_1_R/results", full_csv),
        make_raw_file("2025_2_R/results", legacy_csv),
    )
    results = parse_typed_records(get_session_files(files, "results"), "results")
    assert values(results, "abbreviation", "finish_pos", "race_time_us", "status") == [
        ("AAA", None, None, None),
        ("BBB", 2.0, 7_000_000, long_status.replace('""', '"')),
    ]


def test_landing_catalogues_files_and_quarantines_invalid_input(spark, folder, raw):
    area = LandingArea(spark, folder.path)
    area.land(
        raw(
            make_raw_file("2025_1_R/laps", 'Driver,Stint\nA,1\nA,1\nA\nA,1,2\nA,"1\n'),
            make_raw_file("2025_1_R/weather", "AirTemp\n"),
            make_raw_file("2025_1_R/results", "<html>Service unavailable</html>"),
            make_raw_file("2025_1_Q/results", "\n\n"),
            make_raw_file("2025_1_Q/laps", None),
            make_raw_file("2025_01_R/laps", "Driver\nA"),
            make_raw_file("2025_1_R/laps_old", "Driver\nA"),
        )
    )
    assert values(area.catalogue(), "file_id", "outcome", "n_rows", "n_broken") == [
        (1, "landed", 2, 3),
        (2, "landed", 0, 0),
        (3, "rejected", 0, 0),
        (4, "unreadable", 0, 0),
        (5, "unreadable", 0, 0),
    ]
    assert values(area.tables["laps"].read(), "driver", "stint") == [("A", 1.0)] * 2
    assert values(area.broken_lines.read(), "line") == ["A", 'A,"1', "A,1,2"]
    assert values(area.refused_files.read(), "file_id") == [3, 4, 5]
    assert values(area.manifest(), "table_kind", "declared_rows") == [
        ("laps", 2),
        ("weather", 0),
    ]


def test_landing_keeps_only_latest_file_version(spark, folder, raw):
    def make_version(file_id, hour, text, name="2025_1_R/laps"):
        return make_raw_file(
            name, text, file_id=file_id, modified_at=hours_after_start(hour)
        )

    area = LandingArea(spark, folder.path)
    original = make_version(1, 5, "Driver\nA\nB")
    other = make_version(2, 5, "Driver\nZ", "2025_2_R/laps")
    area.land(raw(original, other))
    area.land(raw(other, make_version(3, 4, "Driver\nOUTDATED")))
    assert values(area.tables["laps"].read(), "driver") == ["A", "B", "Z"]
    area.land(raw(make_version(4, 5, "error page")))
    assert values(area.tables["laps"].read(), "driver") == ["Z"]
    assert values(area.catalogue(), "file_id", "outcome") == [
        (2, "landed"),
        (4, "rejected"),
    ]


def test_column_selection_preserves_raw_text_and_reports_missing_columns(folder, raw):
    files = raw(
        make_raw_file(
            "2025_1_R/results", "Time,FullName,Abbreviation\nNA,Some One, A "
        ),
        make_raw_file("2025_1_R/weather", "Gust,AirTemp\n1,2\n3"),
    )
    results, weather = (
        select_session_columns(files, folder.path).orderBy("file_id").collect()
    )
    assert results.kept_columns == ["Abbreviation", "RaceTime"]
    assert results.missing_columns[:2] == ["DriverNumber", "TeamId"]
    assert weather.kept_columns == ["Gust", "AirTemp"]
    assert (weather.missing_columns, weather.n_rows) == ([], 1)
    output_row = collect_single_row(OutputTable(folder / "results").read())
    assert_row_contains(output_row, Abbreviation=" A ", RaceTime="NA", Points=None)
    assert "FullName" not in output_row


def test_manifests_are_combined_and_invalid_files_reported(folder, raw):
    record = "a\\\\b\\c,x,ERROR,r,07,2025\n"
    text = "path,rows,table,session,round,year\n" + record * 2 + "cut,short"
    files = raw(
        make_raw_file("archive/deep/manifest", text),
        make_raw_file("2025_1_R/manifest", "year,round\n2025,1"),
        make_raw_file("2025_2_R/manifest", None),
    )
    combined = stitch_manifests(files, folder.path)
    assert combined.collect() == [(1, 1, 2025, 7, "r", "ERROR", None, "a/b/c")] * 2
    skipped = OutputTable(folder / "skipped_files").read()
    assert values(skipped, "file_id", "problem") == [
        (2, "incomplete header"),
        (3, "unreadable"),
    ]


def test_reads_sheets_in_both_header_styles(raw):
    csv_by_name = {
        "2025_1": "TEAM,team,POS,Q1,Q2\nshouted,plain,PL,1:20.5,79\nshouted,second,2,-,",
        "2025_2": "event_code,grid_pos,Abbreviation\n1999_9,3,NA",
        "2025_3": "nothing,known\n1,2",
        "2025_1_old": "POS\n1",
    }
    files = [
        {"file_path": f"data/inference/{name}.csv", "file_text": text}
        for name, text in csv_by_name.items()
    ]
    entries = read_sheet_files(raw(*files)).orderBy("event_code", "entry_id")
    actual = entries.select(
        "event_code", "team", "grid_pos", "abbreviation", "quali_best_s"
    )
    assert actual.collect() == [
        ("2025_1", "plain", None, "missing", 79.0),
        ("2025_1", "second", 2.0, "missing", None),
        ("2025_2", None, 3.0, None, None),
    ]


def test_scanned_folder_is_read_like_raw_files_table(spark, tmp_path):
    session_dir = tmp_path / "data" / "raw" / "2025_1_R"
    session_dir.mkdir(parents=True)
    (session_dir / "laps.csv").write_text("Driver\nA\n")
    (session_dir / "results.csv").write_bytes(b"\xff\xfe not UTF-8")
    files = get_session_files(csv_files.scan_folder(spark, str(tmp_path), series_id=9))
    assert values(files, "series_id", "table_kind", "outcome") == [
        (9, "laps", "landed"),
        (9, "results", "unreadable"),
    ]


def test_invalid_utf8_quarantines_only_affected_line(spark, folder, tmp_path):
    session_dir = tmp_path / "exports" / "data" / "raw" / "2025_1_R"
    session_dir.mkdir(parents=True)
    (session_dir / "laps.csv").write_bytes(
        b"Driver,Not\xe9\r\n" + "É,a\r\n".encode() + b"P\xe9rez,b\r\nB,c"
    )
    area = LandingArea(spark, (folder / "landed").path)
    area.land(csv_files.scan_folder(spark, str(tmp_path / "exports"), series_id=1))
    assert values(area.tables["laps"].read(), "driver") == ["B", "É"]
    assert values(area.broken_lines.read(), "line") == ["Pérez,b"]


def test_land_listed_resolves_relative_and_absolute_paths(spark, folder, tmp_path):
    (tmp_path / "1" / "odd [1]").mkdir(parents=True)
    (tmp_path / "1" / "odd [1]" / "a 100%.txt").write_text("Driver\nA\nB,broken")
    (tmp_path / "far.csv").write_text("Abbreviation\nA\nB")
    entries = [
        ("laps", "odd [1]\\\\a 100%.txt"),
        ("laps", "later.csv"),
        ("results", str(tmp_path / "far.csv")),
        ("weather", "gone.csv"),
        ("ERROR", "timed out"),
    ]
    rows = [{"table_kind": kind, "file_path": path} for kind, path in entries]
    manifest = create_input_df(
        spark, SESSION_MANIFEST, [*rows, {"table_kind": "laps", "round_no": 2}]
    )
    area = LandingArea(spark, (folder / "landed").path)

    report = area.land_listed(manifest, str(tmp_path))

    assert values(
        report, "round_no", "table_kind", "n_lines", "outcome", "n_rows", "n_broken"
    ) == [
        (1, "laps", 2, "landed", 1, 1),
        (1, "results", 1, "landed", 2, 0),
        (1, "weather", 1, "missing", 0, 0),
        (2, "laps", 1, "missing", 0, 0),
    ]
    assert values(area.timing().results, "abbreviation") == ["A", "B"]
    with pytest.raises(ValueError, match="file_path"):
        area.land_listed(manifest.drop("file_path"), str(tmp_path))


def test_processing_imputes_values_and_preserves_source_headers(folder, raw):
    files = raw(
        make_raw_file(
            "2025_1_R/results", "Abbreviation,DriverNumber,Time\nA,1,00:00:10\nB,2,"
        ),
        make_raw_file(
            "2025_1_R/laps",
            "DriverNumber,LapTime,Compound\n1,00:01:30,S\n1.0,NaT,H\n9,,H",
        ),
        make_raw_file("2025_1_R/weather", "Gust,AirTemp,AirTemp\n7,,21"),
    )
    for _ in range(2):
        report = process_session_files(files, folder.path)
    columns = [
        "column_name",
        "n_rows",
        "n_unnamed",
        "n_by_driver",
        "n_by_session",
        "filled_sum",
    ]
    assert values(report, *columns) == [
        ("LapTime", 3, 1, 1, 1, 270),
        ("RaceTime", 2, 0, 0, 1, 20),
    ]
    laps = OutputTable(folder / "filled" / "laps").read()
    assert values(laps, "Abbreviation", "Compound") == [
        (None, "H"),
        ("A", "H"),
        ("A", "S"),
    ]
    assert values(laps, "LapTime", "Stint") == [(format_duration(90), None)] * 3
    weather = collect_single_row(OutputTable(folder / "filled" / "weather").read())
    assert (weather["AirTemp"], weather["other_fields"]) == (
        "",
        [("Gust", "7"), ("AirTemp", "21")],
    )
