"""A plain-Python GPX reader used only to check the Spark ingest file by file."""

from __future__ import annotations

import datetime as dt
import math
import re
import xml.etree.ElementTree as ET

INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(node, name):
    return [c for c in node if _local(c.tag) == name]


def _child_text(node, name):
    found = _children(node, name)
    return found[0].text if found else None


def _float(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


def _time(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _int(text):
    return int(text.strip()) if text is not None and INT_TEXT.match(text) else None


def _sensor(ext, tags):
    if ext is None:
        return None
    for tpe in _children(ext, "TrackPointExtension")[:1]:
        for tag in tags:
            v = _int(_child_text(tpe, tag))
            if v is not None:
                return v
    for tag in tags:
        v = _int(_child_text(ext, tag))
        if v is not None:
            return v
    return None


def parse(content: bytes):
    """(name, type, points) of a GPX document, or None when it is not well-formed."""
    try:
        root = ET.fromstring(content.decode("utf-8"))
    except (UnicodeDecodeError, ET.ParseError):
        return None
    meta = _children(root, "metadata")
    name = _child_text(meta[0], "name") if meta else None
    tracks = _children(root, "trk")
    sport = _child_text(tracks[0], "type") if tracks else None
    points = []
    for trk in tracks:
        for seg in _children(trk, "trkseg"):
            for p in _children(seg, "trkpt"):
                ext = _children(p, "extensions")
                ext = ext[0] if ext else None
                points.append(
                    dict(
                        lat=_float(p.get("lat")),
                        lon=_float(p.get("lon")),
                        elevation=_float(_child_text(p, "ele")),
                        time=_time(_child_text(p, "time")),
                        heart_rate=_sensor(ext, ("hr", "heartrate")),
                        cadence=_sensor(ext, ("cad", "cadence")),
                    )
                )
    return name, sport, points, len(tracks)


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2
    ) ** 2
    a = min(a, 1.0)
    return 2 * 6371000.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def stem(source_file: str) -> str:
    base = source_file.rsplit("/", 1)[-1]
    head, dot, _ = base.rpartition(".")
    return head if dot and head else base


def ingest(files, root="file:/data/recordings/"):
    """Expected (activities, rejects) of a listing of (path, content) pairs."""
    activities, rejects = {}, {}
    for path, content in files:
        if not path.startswith(root):
            continue
        rel = path[len(root):]
        if rel.count("/") != 1 or not rel.endswith((".gpx", ".fit", ".gz")):
            continue
        if rel.endswith(".gz") and not rel.endswith(".fit.gz"):
            rejects[rel] = "unsupported"
            continue
        if rel.endswith((".fit", ".fit.gz")):
            rejects[rel] = "no_decoder"
            continue
        parsed = parse(content)
        if parsed is None:
            rejects[rel] = "unparsable"
            continue
        name, sport, points, _ = parsed
        valid = [p for p in points if p["lat"] is not None and p["lon"] is not None and p["time"] is not None]
        if not points:
            rejects[rel] = "no_points"
        elif points[0]["time"] is None:
            rejects[rel] = "first_point_without_time"
        elif not valid:
            rejects[rel] = "no_valid_points"
        else:
            dist = sum(
                haversine(a["lat"], a["lon"], b["lat"], b["lon"]) for a, b in zip(valid, valid[1:])
            )
            activities[rel] = dict(
                source_file=rel,
                name=name if name else stem(rel),
                sport_type=sport if sport else "Unknown",
                start_time=valid[0]["time"],
                duration_s=(valid[-1]["time"] - valid[0]["time"]).total_seconds(),
                total_distance_m=dist,
                start_lat=valid[0]["lat"],
                start_lon=valid[0]["lon"],
                point_count=len(valid),
            )
    return activities, rejects
