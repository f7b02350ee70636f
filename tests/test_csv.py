"""Parsing export lines: dialect, types, rejects and the header report."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tablefit.schema import EXPORT_HEADER
from tablefit.sources.csv_lines import header_report, parse_export_lines, read_listing_files

# Made-up export lines for the tests; values are invented.
GOOD = "7,Cozy room,85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0"


def _lines(spark, texts, file="export-a.csv"):
    rows = [(file, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def _parse(spark, texts):
    parsed = parse_export_lines(_lines(spark, texts))
    rows = {r["line_no"]: r for r in parsed.rows().collect()}
    rejects = {r["line_no"]: (r["reason"], r["column"]) for r in parsed.rejects().collect()}
    return rows, rejects


def test_plain_line_types_and_nulls(spark):
    rows, rejects = _parse(spark, [EXPORT_HEADER, GOOD])
    assert not rejects
    r = rows[2]
    assert r["id"] == "7" and r["name"] == "Cozy room" and r["price"] == 85.0
    assert r["square_feet"] is None
    assert r["number_of_reviews"] == 12 and isinstance(r["number_of_reviews"], int)


def test_quoted_fields_keep_commas_and_doubled_quotes(spark):
    line = '8,"a, ""b"", c",90.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,90.0,95.0,1.0'
    rows, rejects = _parse(spark, [line])
    assert not rejects
    assert rows[1]["name"] == 'a, "b", c'
    assert rows[1]["price"] == 90.0


def test_inner_quote_is_literal_and_nothing_is_trimmed(spark):
    line = '9, The "Blue" cottage ,90.0,1.0,1.0,Private room,,0.0,CA ,flexible,0.0,10.0,5.0,12,90.0,95.0,1.0'
    rows, _ = _parse(spark, [line])
    assert rows[1]["name"] == ' The "Blue" cottage '
    assert rows[1]["state"] == "CA "


def test_quoted_empty_text_is_empty_string(spark):
    line = '10,"",90.0,1.0,1.0,Private room,,0.0,,flexible,0.0,10.0,5.0,12,90.0,95.0,1.0'
    rows, _ = _parse(spark, [line])
    assert rows[1]["name"] == ""
    assert rows[1]["state"] is None


def test_crlf_header_blank_and_repeats(spark):
    texts = [EXPORT_HEADER + "\r", GOOD + "\r", GOOD + "\r", "\r", "", EXPORT_HEADER]
    rows, rejects = _parse(spark, texts)
    assert sorted(rows) == [2, 3]
    assert not rejects
    assert rows[2]["instant_bookable"] == 1.0


def test_infinity_and_nan(spark):
    line = "11,Studio,85.0,0.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,Infinity,NaN,0.0"
    rows, _ = _parse(spark, [line])
    assert rows[1]["price_per_bedroom"] == float("inf")
    assert rows[1]["review_scores_rating"] != rows[1]["review_scores_rating"]


def test_rejects_name_reason_and_first_bad_column(spark):
    texts = [
        "12,Shifted, name,85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0",
        '13,"open quote,85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0',
        "14,Cut short,85.0",
        "15,Dollar,$85.0,1.0,1.0,Private room,,t,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0",
        "16,Flag,85.0,1.0,1.0,Private room,,t,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0",
        "17,Half review,85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12.5,85.0,95.0,1.0",
        "18,No count,85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,n/a,85.0,95.0,1.0",
        "19,Huge count,85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,99999999999,85.0,95.0,1.0",
        "20,Padded, 85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0",
        "21,Padded2,85.0 ,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0",
    ]
    rows, rejects = _parse(spark, texts)
    assert not rows
    assert rejects[1] == ("field_count", None)
    assert rejects[2] == ("field_count", None)
    assert rejects[3] == ("field_count", None)
    assert rejects[4] == ("bad_value", "price")
    assert rejects[5] == ("bad_value", "host_is_superhost")
    assert rejects[6] == ("bad_value", "number_of_reviews")
    assert rejects[7] == ("bad_value", "number_of_reviews")
    assert rejects[8] == ("bad_value", "number_of_reviews")
    assert rejects[9] == ("bad_value", "price")
    assert rejects[10] == ("bad_value", "price")


def test_header_report(spark):
    a = _lines(spark, [EXPORT_HEADER + "\r", GOOD + "\r", "\r", EXPORT_HEADER + "\r"], "a.csv")
    b = _lines(spark, ["id,name", GOOD, GOOD + "\r"], "b.csv")
    report = {r["file"]: r for r in header_report(a.unionByName(b)).collect()}
    assert report["a.csv"]["header_ok"] and report["a.csv"]["crlf"]
    assert report["a.csv"]["lines"] == 4
    assert report["a.csv"]["header_repeats"] == 1 and report["a.csv"]["blank_lines"] == 1
    assert not report["b.csv"]["header_ok"] and not report["b.csv"]["crlf"]


def test_long_quoted_name_does_not_overflow_the_matcher(spark):
    name = '"' + ("Welcome, home! " * 400) + '"'
    line = f"22,{name},85.0,1.0,1.0,Private room,,0.0,CA,flexible,0.0,10.0,5.0,12,85.0,95.0,1.0"
    rows, rejects = _parse(spark, [line])
    assert not rejects
    assert rows[1]["name"].startswith("Welcome, home!")


def test_every_assessed_line_can_be_materialised(spark):
    # Short and long lines must not fail when all lines' fields are computed,
    # as when the parsed lines are cached for several reports.
    parsed = parse_export_lines(_lines(spark, [EXPORT_HEADER, GOOD, "14,Cut short,85.0", GOOD + ",extra,fields", ""]))
    assert len(parsed.assessed.collect()) == 5


def test_counts_beyond_their_type_and_quoted_empty_numbers(spark):
    line = '7,"x",85.0,"",1.0,Private room,"",0.0,CA,flexible,0.0,10.0,5.0,{},85.0,95.0,1.0'
    rows, rejects = _parse(spark, [line.format(12), line.format('""'), line.format('"12"'), line.format(2**31)])
    assert [rows[i]["number_of_reviews"] for i in (1, 2, 3)] == [12, None, 12]
    assert rows[1]["bedrooms"] is None and rows[1]["square_feet"] is None
    assert rejects == {4: ("bad_value", "number_of_reviews")}


def test_files_are_read_from_a_folder_or_one_by_one(spark, tmp_path):
    folder = tmp_path / "exports"
    (folder / "later").mkdir(parents=True)
    (folder / "a.csv").write_text(f"{EXPORT_HEADER}\r\n{GOOD}\r\n{GOOD}\r\n\r\n", newline="")
    (folder / "later" / "b.csv").write_text(f'{EXPORT_HEADER}\n8,"a, b",90.0{"," * 14}\nshort,1.0\n', newline="")
    together = sorted(map(repr, read_listing_files(spark, str(folder)).collect()))
    apart = [r for f in ("a.csv", "later/b.csv") for r in read_listing_files(spark, str(folder / f)).collect()]
    assert together == sorted(map(repr, apart)) and sorted(r["id"] for r in apart) == ["7", "7", "8"]


def test_a_path_without_files_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        read_listing_files(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="missing.csv"):
        read_listing_files(spark, str(tmp_path / "missing.csv"))
