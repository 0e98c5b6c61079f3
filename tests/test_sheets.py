"""The CSV sheet reader keeps positions, blank lines and cells exactly."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile

import pandas as pd

from canvass.plans.roster import load_rosters
from canvass.sources import sheets
from canvass.sources.sheets import parse_sheet, read_sheets


def test_quotes_commas_line_breaks_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    # Made-up sheet exports.
    with open(os.path.join(folder, "form-a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('Timestamp,Email,"First, Name"\r\n')
        fh.write('06/01/2021 10:00:00,a@x.org,"Ann ""A"" Lee"\r\n')
        fh.write("\r\n")
        fh.write('06/01/2021 11:00:00,,"two\nlines"\r\n')
        fh.write('""\r\n')
        fh.write("x,y\r\n")
    with open(os.path.join(folder, "src-b.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("Email\r\nb@x.org\r\n")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a sheet\n")
    got = sorted((r.source_id, r.row_no, list(r.cells)) for r in read_sheets(spark, folder).collect())
    assert got == [
        ("form-a", 1, ["Timestamp", "Email", "First, Name"]),
        ("form-a", 2, ["06/01/2021 10:00:00", "a@x.org", 'Ann "A" Lee']),
        ("form-a", 3, []),
        ("form-a", 4, ["06/01/2021 11:00:00", "", "two\nlines"]),
        ("form-a", 5, [""]),
        ("form-a", 6, ["x", "y"]),
        ("src-b", 1, ["Email"]),
        ("src-b", 2, ["b@x.org"]),
    ]


def test_empty_folder_gives_empty_grid(spark):
    folder = tempfile.mkdtemp(prefix="sheets-empty-")
    assert read_sheets(spark, folder).count() == 0


def test_long_cells_and_a_leading_byte_order_mark_survive():
    sheet = io.BytesIO("\ufeffa,b\r\n".encode() + b"x" * 200_000)
    assert list(parse_sheet(sheet)) == [["\ufeffa", "b"], ["x" * 200_000]]


def test_long_sheets_leave_the_task_in_parts(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{k},\n" for k in range(10_000)))
    (batch,) = [pd.DataFrame({"path": [f"file:{tmp_path}/long.csv"], "source_id": ["long"]})]
    sizes = [len(part) for part in sheets._parse_files(iter([batch]))]
    assert sum(sizes) == 10_000 and max(sizes) <= sheets.ROWS_PER_BATCH
    rows = read_sheets(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [(r.row_no, r.cells[0]) for r in rows] == [(k + 1, str(k)) for k in range(10_000)]


def test_only_registered_rosters_are_read_and_typed_by_position(spark, tmp_path):
    # Made-up sheets: the registry has a header row, rosters have three leading rows.
    registry, rosters = tmp_path / "registry", tmp_path / "rosters"
    registry.mkdir()
    rosters.mkdir()
    (registry / "hubs.csv").write_text('hub,email,sheet\nNorth,n@x.org,key1\n"East\nEnd",e@x.org,key2\nGone,g@x.org,key9\n,,\n')
    top = '"Tips:\n- keep the header"\n\nFirst,Last\n'
    (rosters / "key1.csv").write_text(
        top + 'Ann, Lee ,a@x.org,,2021-05-01 10:00:00,3,1,2021-05-02,,12,-4,Active Member\n'
        + '"two\nlines","x, ""y""",,n/a,soon,many,2.5,05/02/2021,2021-13-01,9999999999999,,\n'
        + ',,,,,,,,,,,\n\nshort row\n')
    (rosters / "key2.csv").write_text(top + "Bo\n")
    (rosters / "other.csv").write_bytes(b"\xff\xfe not even text")
    got = sorted(map(tuple, load_rosters(spark, str(registry), str(rosters)).collect()), key=lambda r: r[:2])
    day = dt.date(2021, 5, 2)
    assert got == [
        ("East\nEnd", 4, "Bo", *[None] * 11),
        ("North", 4, "Ann", " Lee ", "a@x.org", None, "2021-05-01 10:00:00", 3, 1, day, None, 12, -4, "Active Member"),
        ("North", 5, "two\nlines", 'x, "y"', None, "n/a", "soon", None, None, None, None, None, None, None),
        ("North", 6, *[None] * 12),
        ("North", 7, *[None] * 12),
        ("North", 8, "short row", *[None] * 11),
    ]
