"""GPX decoding and ingest checked against an independent Python reader."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from pacewise.plans.ingest import decoded_gpx, reject_reasons
from pacewise.plans.recordings import (
    gpx_metadata,
    gpx_points,
    ingest_gpx_files,
    recording_rejects,
)
from pacewise.sources.recordings import list_recordings
from tests import gpx_reference
from tests.conftest import data_dir

ROOT = "file:/data/recordings"


def _files(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT path, content FROM read_parquet('{folder}/recording_files.parquet')").fetchall()


@pytest.fixture(scope="module")
def expected():
    return gpx_reference.ingest(_files(data_dir("sf0.01")))


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_ingest_matches_reference_reader(spark, expected):
    activities, _ = expected
    got = {r["source_file"]: r.asDict() for r in ingest_gpx_files(spark, data_dir()).collect()}
    assert set(got) == set(activities)
    for key, want in activities.items():
        for col, value in want.items():
            assert _same(got[key][col], value), (key, col, got[key][col], value)


def test_rejects_match_reference_reader(spark, expected):
    _, rejects = expected
    got = {r["source_file"]: r["reason"] for r in recording_rejects(spark, data_dir()).collect()}
    assert got == rejects


def test_points_and_metadata_match_reference_reader(spark):
    files = _files(data_dir("sf0.01"))
    want_points, want_meta = {}, {}
    for path, content in files:
        rel = path[len(ROOT) + 1:]
        if rel.count("/") != 1 or not rel.endswith(".gpx"):
            continue
        parsed = gpx_reference.parse(content)
        if parsed is None:
            continue
        name, sport, points, ntrk = parsed
        want_meta[rel] = (name or gpx_reference.stem(rel), sport or "Unknown", ntrk)
        for i, p in enumerate(points):
            want_points[(rel, i)] = p
    got_meta = {r[0]: tuple(r[1:]) for r in gpx_metadata(spark, data_dir()).collect()}
    assert got_meta == want_meta
    got = {(r["source_file"], r["point_seq"]): r.asDict() for r in gpx_points(spark, data_dir()).collect()}
    assert set(got) == set(want_points)
    for key, want in want_points.items():
        for col, value in want.items():
            assert got[key][col] == value, (key, col, got[key][col], value)


# Documents written for the edge cases below. The first one runs straight north along a meridian, so each distance is
# the radius times the difference in latitude.
NORTHWARD = b"""<?xml version='1.0'?>
<gpx xmlns="http://www.topografix.com/GPX/1/1" xmlns:ns3="urn:sensors" creator="by hand" version="1.1">
<!-- a comment -->
<metadata><name>Harbour loop</name><time>2023-03-05T06:00:00Z</time></metadata>
<trk><name>ignored</name><type>cycling</type><trkseg>
<trkpt lon="20" lat="10"><time>2023-03-05T06:30:00Z</time></trkpt>
<trkpt lon="20" lat="10.001"><ele>-2.5</ele><time>2023-03-05T06:30:40Z</time>
<extensions><ns3:TrackPointExtension><ns3:cad>62</ns3:cad><ns3:hr>131</ns3:hr></ns3:TrackPointExtension></extensions>
</trkpt>
<trkpt lon="20" lat="10.003"><time>2023-03-05T06:31:35Z</time></trkpt>
</trkseg></trk></gpx>
<!-- the end -->
"""
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

TWO_TRACKS = b"""<gpx><trk><trkseg></trkseg><trkseg>
  <trkpt lat="1.0" lon="1.0"><time>2024-06-01T09:00:00+02:00</time>
   <extensions><heartrate>150.5</heartrate><cadence>80</cadence><power>200</power></extensions></trkpt>
  <trkpt lat="1.0" lon="1.001"></trkpt>
 </trkseg></trk>
 <trk><type>Ride</type><trkseg><trkpt lat="1.0" lon="1.002"><time>2024-06-01T07:00:10Z</time>
   <extensions><hr>140</hr></extensions></trkpt></trkseg></trk></gpx>"""

NO_TIME_FIRST = b"""<gpx><trk><trkseg><trkpt lat="1" lon="1"/><trkpt lat="1" lon="2">
<time>2024-01-01T00:00:00Z</time></trkpt></trkseg></trk></gpx>"""

NO_VALID = b"""<gpx><trk><trkseg><trkpt lat="x" lon="1"><time>2024-01-01T00:00:00Z</time></trkpt>
</trkseg></trk></gpx>"""

EMPTY_TRACKS = b"""<gpx><metadata><name>empty</name></metadata></gpx>"""

TRUNCATED = NORTHWARD[:300]


def _listing(spark, docs):
    rows = [(f"{ROOT}/{name}", dt.datetime(2024, 1, 1), len(body), body) for name, body in docs]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    return list_recordings(files, ROOT)


def test_edge_documents(spark):
    docs = [
        ("7/north.gpx", NORTHWARD),
        ("7/two.gpx", TWO_TRACKS),
        ("7/notime.gpx", NO_TIME_FIRST),
        ("7/novalid.gpx", NO_VALID),
        ("7/empty.gpx", EMPTY_TRACKS),
        ("7/cut.gpx", TRUNCATED),
        ("7/text.gpx", NORTHWARD + b"left over <"),
        ("7/second.gpx", NORTHWARD + b"<gpx></gpx>"),
        ("7/blank.gpx", b""),
        ("7/zipped.gpx.gz", b"\x1f\x8b"),
        ("7/watch.fit", b"\x0e\x10"),
        ("7/archive/old.gpx", NORTHWARD),
        ("7/upper.GPX", NORTHWARD),
    ]
    listed = _listing(spark, docs)
    rejects = {r[0]: r[1] for r in reject_reasons(listed, decoded_gpx(listed)).collect()}
    assert rejects == {
        "7/notime.gpx": "first_point_without_time",
        "7/novalid.gpx": "no_valid_points",
        "7/empty.gpx": "no_points",
        "7/cut.gpx": "unparsable",
        "7/text.gpx": "unparsable",
        "7/second.gpx": "unparsable",
        "7/blank.gpx": "unparsable",
        "7/zipped.gpx.gz": "unsupported",
        "7/watch.fit": "no_decoder",
    }
    decoded = {r["source_file"]: r for r in decoded_gpx(listed).collect()}
    north = decoded["7/north.gpx"]
    assert (north["name"], north["sport_type"]) == ("Harbour loop", "cycling")
    assert [(p["heart_rate"], p["cadence"]) for p in north["points"]] == [(None, None), (131, 62), (None, None)]
    two = decoded["7/two.gpx"]
    assert (two["name"], two["sport_type"]) == ("two", "Unknown")
    assert [p["lon"] for p in two["points"]] == [1.0, 1.001, 1.002]
    assert [(p["heart_rate"], p["cadence"]) for p in two["points"]][0] == (None, 80)
    assert two["points"][0]["time"] == dt.datetime(2024, 6, 1, 7, 0, 0)


def test_listing_does_not_depend_on_other_files(spark):
    for docs in ([("7/a.gpx", b""), ("readme.txt", b"")], [("7/archive/a.gpx", b"")]):
        assert [r.source_file for r in _listing(spark, docs).collect()] == [n for n, _ in docs if n == "7/a.gpx"]


def test_document_metrics(spark):
    from pacewise.plans.ingest import ingest
    from pacewise.plans.recordings import new_store

    raw = ingest(new_store(spark, "test-north"), _listing(spark, [("7/north.gpx", NORTHWARD), ("7/two.gpx", TWO_TRACKS)]))
    acts = {r["source_file"]: r for r in raw.activities.collect()}
    m = acts["7/north.gpx"]
    assert m["duration_s"] == 95.0 and m["point_count"] == 3
    assert math.isclose(m["total_distance_m"], 0.003 * METRES_PER_DEGREE, abs_tol=1e-5)
    two = acts["7/two.gpx"]
    assert two["point_count"] == 2 and two["duration_s"] == 10.0
    cum = sorted((r["point_seq"], r["cumulative_distance_m"]) for r in raw.points.collect() if r["source_file"] == "7/north.gpx")
    assert [p for p, _ in cum] == [0, 1, 2]
    assert math.isclose(cum[1][1], 0.001 * METRES_PER_DEGREE, abs_tol=1e-5)
    assert raw.activities.select("activity_id").distinct().count() == 2


def test_ingest_upload_folder(spark, tmp_path):
    from pacewise.plans.recordings import ingest_upload_folder

    contents = [c for p, c in sorted(_files(data_dir("sf0.01")))[:2]]
    upload = tmp_path / "upload"
    (upload / "7" / "archive").mkdir(parents=True)
    (upload / "7" / "a.gpx").write_bytes(contents[0])
    (upload / "7" / "b.gpx").write_bytes(contents[1])
    (upload / "7" / "archive" / "c.gpx").write_bytes(contents[0])  # sub-folder: not listed
    (upload / "7" / "notes.txt").write_bytes(b"not a recording")
    (upload / "7" / "_partial.gpx").write_bytes(contents[0])  # hidden from Spark's file sources
    (upload / "7" / "cut.gpx").write_bytes(contents[1][:300])  # made-up truncated upload
    raw = ingest_upload_folder(spark, str(upload), str(tmp_path / "store"))
    assert sorted(r["source_file"] for r in raw.activities.collect()) == ["7/a.gpx", "7/b.gpx"]
    assert [tuple(r) for r in raw.rejects.collect()] == [("7/cut.gpx", "unparsable")]
    assert raw.points.filter("source_file = '7/a.gpx'").count() > 0
