"""The table of current listings: any order, grouping, repeat or stopped load gives the same rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablefit.schema import EXPORT_HEADER
from tablefit.session import new_run_dir
from tablefit.sources import merge


@pytest.fixture(scope="module")
def exports(spark):
    """Made-up export files of four days; listings change, vanish, repeat and lose values."""
    draw = random.Random(2)
    rows = []
    for day in range(6):
        file = f"export-2026-03-0{day + 1}-0.csv"
        lines = [EXPORT_HEADER]
        for _ in range(12):
            name = draw.choice(["Cosy room", "", '"a, b"'])
            lines.append(f"{draw.choice(['1', '2', '3', ' 3', 'A', 'a', ''])},{name},{draw.randint(50, 99)}.0,1.0,1.0,Private room,,0.0,CA,flexible,,,5.0,12,85.0,95.0,1.0")
        lines += ["1,cut short,80.0", "", "2,bad price,$80.0" + "," * 14]
        rows += [(file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string").cache()


def current(spark, exports, loads, fold_after=merge.FOLD_AFTER):
    table = merge.CurrentListings(new_run_dir(spark, "test-current"))
    for days in loads:
        merge.merge_exports(spark, exports.where(F.substring("file", 16, 2).cast("int").isin(days)), table, fold_after)
    return table, sorted(map(tuple, table.rows(spark).collect()), key=repr)


def test_any_order_grouping_and_repeat_gives_the_newest_rows(spark, exports):
    table, rows = current(spark, exports, [[1, 2, 3, 4, 5, 6]])
    newest = {}
    for r in merge.parse_export_lines(exports).rows().collect():
        if r["id"] is not None and (r["file"], r["line_no"]) > newest.get(r["id"], ("", 0))[:2]:
            newest[r["id"]] = tuple(r)
    assert rows == sorted(newest.values(), key=repr) and {" 3", "A", "a"} <= set(newest)
    assert current(spark, exports, [[6], [1, 4], [5], [2], [3]])[1] == rows
    assert not merge.merge_exports(spark, exports.where("file LIKE '%02-0.csv'"), table)
    assert len(table.layers(spark)) == 1


def test_layers_are_folded_without_a_change(spark, exports):
    table, rows = current(spark, exports, [[1], [2], [3], [4]], fold_after=3)
    assert len(table.layers(spark)) == 2
    assert rows == current(spark, exports, [[3, 1, 2, 4]])[1]


def test_a_stopped_load_leaves_the_table_and_can_run_again(spark, exports, monkeypatch):
    table, before = current(spark, exports, [[1, 2]])
    later = exports.where("file >= 'export-2026-03-03'")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # stops after the rows are written, before their record is
        patched.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            merge.merge_exports(spark, later, table)
    assert sorted(map(tuple, table.rows(spark).collect()), key=repr) == before
    assert merge.merge_exports(spark, later, table)
    assert sorted(map(tuple, table.rows(spark).collect()), key=repr) == current(spark, exports, [[1, 2, 3, 4, 5, 6]])[1]


def test_nothing_is_there_before_the_first_load(spark):
    assert merge.CurrentListings(new_run_dir(spark, "test-current")).rows(spark) is None
