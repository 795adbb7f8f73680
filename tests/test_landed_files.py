"""Landed-file ingest: archive member choice, CSV rules, NULL tokens, layouts and failures.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest

from casework.schemas import LANDED_FILE_SCHEMA, NULL_TOKENS, RAW_COLUMNS, RAW_NAMES
from casework.sources.landed import files_without_rows, header_to_column, landed_report_rows
from casework.sources.tables import read_landed_files

HEADER = ("ID,UPA,EventDate,Employer,Address1,Address2,City,State,Zip,Latitude,Longitude,Primary NAICS,"
          "Hospitalized,Amputation,Final Narrative,Inspection,Nature,NatureTitle,Part of Body,Part of Body Title,"
          "Event,EventTitle,Source,SourceTitle,Secondary Source,Secondary Source Title,Loss of Eye,FederalState")


def line(**values) -> str:
    cells = []
    for name in [header_to_column(h) for h in HEADER.split(",")]:
        v = values.get(name, "")
        cells.append(v)
    return ",".join(cells)


def zipped(members: list[tuple[str, str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def landed(spark, files: list[tuple[str, bytes]]):
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, LANDED_FILE_SCHEMA)


def test_headers_map_to_column_names():
    assert [header_to_column(h) for h in HEADER.split(",")] == RAW_NAMES


def test_first_csv_member_in_archive_order(spark):
    a = HEADER + "\n" + line(id="1", employer="from a") + "\n"
    b = HEADER + "\n" + line(id="2", employer="from b") + "\n"
    files = [("x/one.zip", zipped([("notes.txt", "hello"), ("b.csv", b), ("a.csv", a)])),
             ("x/upper.zip", zipped([("DATA.CSV", b)])),
             ("x/plain.csv", a.encode())]
    df = landed(spark, files)
    rows = landed_report_rows(df).select("id", "employer", "source_path").collect()
    assert sorted((r.id, r.employer, r.source_path) for r in rows) == [(1, "from a", "x/plain.csv"),
                                                                     (2, "from b", "x/one.zip")]
    assert [r.path for r in files_without_rows(df, landed_report_rows(df)).collect()] == ["x/upper.zip"]


def test_quoting_tokens_types_and_layouts(spark):
    narrative = 'He said "stop", then\nleft'
    quoted = '"' + narrative.replace('"', '""') + '"'
    text = HEADER + "\r\n" + "\r\n".join([
        line(id="20150100001", event_date=" 1/5/2015 ", employer="Acme", final_narrative=quoted,
             part_of_body_title=" Thumb", event_title='"Fall "', amputation="1.0", nature="1400", zip="12345.0"),
        line(id="7", employer="NA", city="N/A", state="null", address2="nan", hospitalized="", inspection="-NaN"),
    ]) + "\r\n"
    reversed_header = ",".join(list(reversed(HEADER.split(","))) + ["Region"])
    reversed_line = ",".join(list(reversed(line(id="9", employer="Back", loss_of_eye="2.0").split(","))) + ["West"])
    files = [("d/crlf.csv", text.encode()), ("d/rev.csv", (reversed_header + "\n" + reversed_line + "\n").encode())]
    got = {r.id: r for r in landed_report_rows(landed(spark, files)).collect()}
    first = got[20150100001]
    assert first.final_narrative == narrative
    assert (first.event_date, first.part_of_body_title, first.event_title) == (" 1/5/2015 ", " Thumb", "Fall ")
    assert (first.amputation, first.nature, first.zip) == (1.0, 1400, 12345.0)
    second = got[7]
    assert (second.employer, second.city, second.state, second.address2, second.hospitalized,
            second.inspection) == (None, None, None, None, None, None)
    assert (got[9].employer, got[9].loss_of_eye) == ("Back", 2.0)


def test_every_null_token_reads_as_null(spark):
    text = HEADER + "\n" + "\n".join(line(id=str(i + 1), employer=tok if "," not in tok else f'"{tok}"')
                                     for i, tok in enumerate(sorted(NULL_TOKENS))) + "\n"
    rows = landed_report_rows(landed(spark, [("t.csv", text.encode())])).collect()
    assert len(rows) == len(NULL_TOKENS) and all(r.employer is None for r in rows)


@pytest.mark.parametrize("path,content", [
    ("bad.zip", b"this is not an archive"),
    ("short.csv", (HEADER + "\n1,2,3\n").encode()),
    ("type.csv", (HEADER + "\n" + line(id="x1") + "\n").encode()),
])
def test_malformed_files_fail_naming_the_path(spark, path, content):
    with pytest.raises(Exception, match=path.replace(".", r"\.")):
        landed_report_rows(landed(spark, [(path, content)])).collect()


def test_landed_table_matches_a_direct_parse(spark, sf_mid):
    """Every landed file, read independently with pandas on the driver, gives the same typed rows."""
    kinds = dict(RAW_COLUMNS)
    expected = []
    for f in read_landed_files(spark, sf_mid).collect():
        data = bytes(f.content)
        if f.path.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(data)) as z:
                member = next((m for m in z.infolist() if m.filename.endswith(".csv")), None)
                data = z.read(member) if member else None
        if data is None:
            continue
        frame = pd.read_csv(io.BytesIO(data), dtype=str, keep_default_na=False)
        frame.columns = [header_to_column(c) for c in frame.columns]
        for rec in frame.to_dict("records"):
            row = []
            for name in RAW_NAMES:
                text = rec.get(name)
                if text is None or text in NULL_TOKENS:
                    row.append(None)
                elif kinds[name] == "double":
                    row.append(float(text))
                elif kinds[name] == "bigint":
                    row.append(int(float(text)) if "." in text else int(text))
                else:
                    row.append(text)
            expected.append(tuple(row) + (f.path,))
    got = [tuple(r) for r in landed_report_rows(read_landed_files(spark, sf_mid)).collect()]
    assert len(got) == len(expected)
    assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)


def _sort_key(values: tuple) -> tuple:
    return tuple(("", "") if v is None else (type(v).__name__, str(v)) for v in values)


def test_files_on_storage_read_like_landed_rows(spark, tmp_path):
    folder = tmp_path / "landing" / "2024"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(HEADER + "\n" + line(id="1", employer="E1") + "\n")
    (folder / "b.zip").write_bytes(zipped([("x.csv", HEADER + "\n" + line(id="2", employer="E2") + "\n")]))
    from casework.sources.landed import read_report_files
    got = sorted((r.id, r.employer) for r in read_report_files(spark, str(tmp_path / "landing")).collect())
    assert got == [(1, "E1"), (2, "E2")]
