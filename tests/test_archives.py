"""Archive ingest, header layouts, landing and CSV round trips on hand-built inputs.

Every ZIP here is made up for the test, with the awkward cases the exports
contain: swapped columns, a missing column, CRLF line ends, quoted commas and
quotes, empty fields, malformed values, repeated and blank lines.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import time
import zipfile

import pytest
from ridewise.sources.archives import archive_rides, header_layouts
from ridewise.streaming.archive_stream import read_ingested, start_archive_ingest

OLD = "Duration,Start date,End date,Start station number,Start station,End station number,End station,Member type"
SWAPPED = ("Duration,Start date,End date,Start station,Start station number,End station,End station number,"
           "Bike number,Member type")


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    a2011 = _zip({
        "2011Q1.csv": OLD + "\n"
        + '600,2011-01-03 08:00:00,2011-01-03 08:10:00,31000,"Elm St, rear",31001,"The ""Hub""",Member\n'
        + "600,2011-01-03 08:00:00,2011-01-03 08:10:00,31000,Elm St,31001,Hub,Member\n"
        + "600,2011-01-03 08:00:00,2011-01-03 08:10:00,31000,Elm St,31001,Hub,Member\n"
        + "\n"
        + "x12,1/3/2011 8:00,2011-02-30 00:00:00,abc,,31001,Hub, casual \n"
        + "\n",
        "2011Q2.csv": OLD + "\n" + "90,2011-04-01 00:00:00,,31008,Old,32034,Gone,Unknown\n",
    })
    a2013 = _zip({
        "2013Q1.csv": SWAPPED + "\r\n"
        + "300,2013-01-01 10:00:00,2013-01-01 10:05:00,Elm St ,31000,Hub,31001,W00001,Member\r\n"
        + "\r\n",
    })
    rows = [("landing/rides/2011/a.zip", a2011), ("landing/rides/2013/b.zip", a2013)]
    return spark.createDataFrame(rows, "path string, content binary")


def test_rows_align_by_header_and_keep_text(archives):
    got = {(r.member, r.line_no): r for r in archive_rides(archives).collect()}
    assert len(got) == 6
    first = got[("2011Q1.csv", 1)]
    assert first.start_station_name == "Elm St, rear" and first.end_station_name == 'The "Hub"'
    assert first.bike_id is None and first.duration_s == 600 and first.year == 2011
    assert first.start_ts == dt.datetime(2011, 1, 3, 8, 0)
    repeated = [got[("2011Q1.csv", i)].asDict() for i in (2, 3)]
    assert {k: v for k, v in repeated[0].items() if k != "line_no"} == {
        k: v for k, v in repeated[1].items() if k != "line_no"
    }
    odd = got[("2011Q1.csv", 4)]
    assert odd.duration_s is None and odd.start_ts is None and odd.end_ts is None
    assert odd.start_station_id is None and odd.start_station_name is None
    assert odd.member_type == " casual " and odd.year is None
    swapped = got[("2013Q1.csv", 1)]
    assert swapped.start_station_id == 31000 and swapped.start_station_name == "Elm St "
    assert swapped.end_station_id == 31001 and swapped.bike_id == "W00001"
    assert got[("2011Q2.csv", 1)].end_ts is None


def test_header_layouts(archives):
    rows = sorted(header_layouts(archives).collect(), key=lambda r: (r.path, r.member))
    assert [(r.member, r.n_lines, r.layout_id) for r in rows] == [
        ("2011Q1.csv", 4, 1), ("2011Q2.csv", 1, 1), ("2013Q1.csv", 1, 2)
    ]
    assert rows[2].header == SWAPPED.split(",")


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2])
def test_every_compression_method_reads_the_same(spark, method):
    text = OLD + "\r\n" + "".join(
        f'{60 + i},2012-05-0{1 + i % 9} 10:00:00,,3100{i % 10},"St {i}, ""x""",31001,Hub,Member\r\n' for i in range(3000)
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=method) as zf:
        zf.writestr("big.csv", text)
        zf.writestr("empty.csv", "")
    df = spark.createDataFrame([("a.zip", buf.getvalue())], "path string, content binary")
    rows = sorted(archive_rides(df).collect(), key=lambda r: r.line_no)
    assert len(rows) == 3000 and rows[-1].duration_s == 60 + 2999
    assert rows[7].start_station_name == 'St 7, "x"' and rows[0].end_ts is None


def test_stream_lands_archives_of_any_age_once(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "rides", "checkpoint"))
    os.makedirs(landing)
    line = "600,2011-01-03 08:00:00,2011-01-03 08:10:00,31000,Elm St,{},Hub,Member\n"
    for name, age_days in (("new", 0), ("late", 400)):
        path = f"{landing}/{name}.zip"
        with open(path, "wb") as archive:
            archive.write(_zip({f"{name}.csv": OLD + "\n" + line.format(age_days)}))
        modified = time.time() - age_days * 86_400
        os.utime(path, (modified, modified))
        start_archive_ingest(spark, landing, table, checkpoint).awaitTermination()
    assert sorted(r.end_station_id for r in read_ingested(spark, table).collect()) == [0, 400]
