"""Raw station text: every non-blank cell that does not parse is quarantined."""

from __future__ import annotations

import os

from aquifer import schemas
from aquifer.plans import raw
from aquifer.session import work_path
from tests.compare import assert_same_rows, duck, rows_of
from tests.conftest import data_root


def _bad_cells_sql() -> str:
    parts = []
    for c in schemas.RAW_CELLS:
        t = f"trim({c}, ' ')"
        if c == "YYYYMMDD":
            ok = f"(regexp_full_match({t}, '[0-9]{{8}}') AND try_strptime({t}, '%Y%m%d') IS NOT NULL)"
        else:
            ok = f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) IS NOT NULL)"
        parts.append(f"SELECT line_no, '{c}' AS column, {c} AS raw_text FROM hourly_raw WHERE {t} <> '' AND NOT {ok}")
    return "\nUNION ALL\n".join(parts)


def test_quarantined_cells(spark):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root(), folder)
        if not os.path.isdir(base):
            continue
        raw.raw_readings_ingest(spark, base).count()
        stored = spark.read.parquet(work_path(spark, base, "rejects", "hourly_cells"))
        assert_same_rows(rows_of(stored), duck(_bad_cells_sql(), base))


def test_damaged_lines_are_kept_apart(spark, scratch_dir):
    """The lines are made up: one is cut, one has a cell too many, one has an unreadable and one a blank cell."""
    good = ["  260", "20190105"] + ["    5"] * 23
    lines = [
        ["1", *good], ["2", *good[:-1]], ["3", *good, "0"], ["4", *good[:5], "  n/a", *good[6:]], ["5", *good[:5], "     ", *good[6:]], ["1", *good],
    ]
    with open(os.path.join(scratch_dir, "station.csv"), "w") as file:
        file.write("\n".join(",".join(line) for line in [["line_no", *schemas.RAW_CELLS], *lines]))
    loaded = raw.load_station_file(spark, os.path.join(scratch_dir, "station.csv"), f"{scratch_dir}/rejects")
    found = [(r.line_no, r.reason, r.STN, r.FF, r.Y) for r in loaded.orderBy("line_no").collect()]
    rejected = [(n, reason, None, None, None) for n, reason in ((2, "short"), (3, "long"), (4, "bad value"))]
    assert found == [(1, None, 260, 5, 5)] * 2 + rejected + [(5, None, 260, None, 5)]
    assert loaded.select("reason").where("reason = 'long'").count() == 1
    rejects = {r.line_no: (r.reason, r.text) for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()}
    assert rejects == {n: (reason, ",".join(lines[n - 1])) for n, reason in ((2, "short"), (3, "long"), (4, "bad value"))}


def test_a_station_file_is_parsed_once(spark, scratch_dir):
    """The lines are made up: sound, blank, without a line number, with a tab and with an impossible day."""
    good = ["  260", "20190105"] + ["    5"] * 23
    lines = [
        ["1", *good], ["2", *["     "] * 25], ["3", *[""] * 25], ["x", *good], ["", *good], ["6", "\t260", *good[1:]], ["7", good[0], "20190230", *good[2:]],
    ]
    with open(os.path.join(scratch_dir, "station.csv"), "w") as file:
        file.write("\n".join(",".join(line) for line in [["line_no", *schemas.RAW_CELLS], *lines]))
    loaded = raw.load_station_file(spark, os.path.join(scratch_dir, "station.csv"), f"{scratch_dir}/rejects")
    assert not any(name.endswith(".csv") for name in loaded.inputFiles())
    found = sorted(((r.line_no or 0, r.reason or "", r.STN, r.Y) for r in loaded.collect()), key=str)
    bad = [(n, "bad value", None, None) for n in (0, 0, 6, 7)]
    assert found == sorted([(1, "", 260, 5), (2, "", None, None), (3, "", None, None), *bad], key=str)
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == 4
