import datetime as dt

from shelfcast.schemas import WORKBOOK_ROWS_SCHEMA
from shelfcast.sources.workbooks import ingest_workbooks, reconcile_totals, workbook_quarantine

T0 = dt.datetime(2020, 2, 1, 9, tzinfo=dt.timezone.utc)


def sheet(spark, files):
    rows = []
    for name, lines in files.items():
        for i, cells in enumerate(lines):
            rows.append((name, "Transaction Data", i, cells, T0))
    return spark.createDataFrame(rows, WORKBOOK_ROWS_SCHEMA)


# Invented delivery sheets for the test.
HEADER_A = [" WEEK_END_DATE ", "Store_Num", " UPC ", "Units", " VISITS ", "Hhs", " SPEND ", "Price", " BASE_PRICE ",
            "Feature", " DISPLAY ", "Tpr_Only"]
HEADER_B = ["upc", "NOTES", "units", "week_end_date", "store_num", "feature", "display", "tpr_only", "price"]


def test_header_matching_dates_and_blanks(spark):
    files = {
        "a.xlsx": [
            ["Weekly movement extract", None],
            HEADER_A,
            ["2019-11-02", "1424", "5129315355", "17", "16", "15", "28.73", "1.69", "1.69", "0", "0", "0"],
            ["43771", "1424", "77", "3", "n/a", "", "1.0", "2.", ".5", "1", "0", "0"],
            ["2019-11-02", "1424", "5129315355", "17", "16", "15", "28.73", "1.69", "1.69", "0", "0", "0"],
            ["TOTAL", "", "", "13596"],
            [],
            [None, " "],
        ],
        "b.xlsx": [
            ["title"],
            HEADER_B,
            ["88", "checked", "4", "43800", "7", "0", "1", "0"],  # ends early: price blank
            ["88", "", "-4", "43800", "7", "0", "1", "0"],
            ["88", "", "4", "43800", "7", "2", "1", "0"],
            ["", "", "4", "43800", "7", "0", "1", "0"],
        ],
    }
    df = sheet(spark, files)
    got = sorted(ingest_workbooks(df).collect(), key=lambda r: (r["source_file"], r["source_row"]))
    assert [(r["source_file"], r["source_row"]) for r in got] == [("a.xlsx", 2), ("a.xlsx", 3), ("a.xlsx", 4),
                                                                  ("b.xlsx", 2)]
    a3 = got[1]
    assert a3["week_end_date"] == dt.date(2019, 11, 2)  # serial day 43771
    assert a3["upc"] == 77 and a3["visits"] is None and a3["hhs"] is None
    assert (a3["spend"], a3["price"], a3["base_price"]) == (1.0, 2.0, 0.5)
    b2 = got[3]
    assert (b2["week_end_date"], b2["store_num"], b2["units"], b2["display"], b2["price"]) == (
        dt.date(2019, 12, 1), 7, 4, 1, None)
    assert b2["spend"] is None and b2["loaded_at"].replace(tzinfo=None) == T0.replace(tzinfo=None)
    bad = sorted((r["file_name"], r["row_number"], r["reason"]) for r in workbook_quarantine(df).collect())
    # A cell of spaces is not blank, so row 7 of a.xlsx is a row that cannot be read.
    assert bad == [("a.xlsx", 5, "bad_key"), ("a.xlsx", 7, "bad_key"), ("b.xlsx", 3, "bad_units"), ("b.xlsx", 4, "bad_flag"),
                   ("b.xlsx", 5, "bad_key")]


def test_rows_without_a_header_row_are_quarantined(spark):
    """Made-up sheet rows of a workbook that lost its header row."""
    rows = spark.createDataFrame(
        [("a.xlsx", "s", 0, ["title"]), ("a.xlsx", "s", 2, ["43470", "1"]), ("a.xlsx", "s", 3, [" "]), ("a.xlsx", "s", 4, ["", None])],
        "file_name string, sheet_name string, row_number int, cells array<string>",
    ).selectExpr("*", "timestamp'2020-01-01' AS received_at")
    found = workbook_quarantine(rows).collect()
    assert {tuple(r) for r in found} == {("a.xlsx", 2, "bad_key"), ("a.xlsx", 3, "bad_key")}


def test_totals_are_reconciled_whatever_the_layout(spark):
    """Made-up deliveries: two total lines, a number in a far column, no usable header, a total that cannot be read."""
    good = ["88", "", "4", "43800", "7", "0", "1", "0"]
    files = {
        "match.xlsx": [["t"], HEADER_B, good, good, [" total ", None, "", "", "8"]],
        "short.xlsx": [["t"], HEADER_B, ["TOTAL", "1"], good, ["x", "", "5", "43800", "7", "0", "1", "0"], ["TOTAL", "+9"]],
        "headless.xlsx": [["t"], ["?"], ["TOTAL", "3"]],
        "unread.xlsx": [["t"], HEADER_B, good, ["TOTAL", "4.0", "4"]],
        "title.xlsx": [["t"]],
    }
    got = {r["file_name"]: tuple(r)[1:] for r in reconcile_totals(sheet(spark, files)).collect()}
    assert got == {
        "match.xlsx": (2, 8, 0, 0, 8, 0, "match"),
        "short.xlsx": (1, 4, 1, 5, 9, -5, "mismatch"),
        "headless.xlsx": (0, 0, 0, 0, 3, -3, "mismatch"),
        "unread.xlsx": (1, 4, 0, 0, None, None, "no_total"),
        "title.xlsx": (0, 0, 0, 0, None, None, "no_total"),
    }
