"""Board ingest over stored tables against a plain-Python recomputation."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest

from delaycast.plans import ingest_jobs
from delaycast.sources import departures
from delaycast.sources.tables import read_table


def _board_rows(responses):
    out = {}
    for s, req, body in {(r.station_8d, r.request_ts, r.body) for r in responses}:
        try:
            root = ET.fromstring(body.encode())
        except ET.ParseError:
            continue
        if not re.fullmatch(r"\d{8}", s.strip()):
            continue
        seen = set()
        for tr in root.findall("train"):
            text = (tr.find("date").text or "").strip()
            m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})", text)
            try:
                ts = dt.datetime(int(m[3]), int(m[2]), int(m[1]), int(m[4]), int(m[5])) if m else None
            except ValueError:
                ts = None
            if ts is None:
                continue
            day = (ts - dt.timedelta(hours=3)).date()
            num = tr.find("num").text if tr.find("num") is not None else None
            dtn = f"{day:%Y%m%d}_{num}"
            if dtn in seen:
                continue
            seen.add(dtn)

            def txt(k):
                e = tr.find(k)
                v = e.text if e is not None else None
                return None if v is not None and v.strip().lower() == "nan" else v

            row = dict(station_id=s.strip()[:7], day_train_num=dtn, station_8d=s.strip(), train_num=num,
                       service_date=day, expected_sec=int((ts - dt.datetime.combine(day, dt.time())).total_seconds()),
                       expected_ts=ts, request_ts=req, data_freshness=int((ts - req).total_seconds()),
                       mission=txt("miss"), terminus=txt("term"), status=txt("etat"))
            out.setdefault((row["station_id"], dtn), []).append(row)
    return out


def _order(r):
    return tuple((v is not None, v) for v in (r["request_ts"], r["expected_ts"], r["station_8d"], r["train_num"],
                                              r["service_date"], r["expected_sec"], r["data_freshness"],
                                              r["mission"], r["terminus"], r["status"]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_board_ingest_matches_plain_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    existing = {(r.station_id, r.day_train_num): r.asDict()
                for r in departures.latest_per_key(departures.typed_log(read_table(spark, root, "departure_log"))).collect()}
    merged = {k: [v] for k, v in existing.items()}
    for k, rows in _board_rows(read_table(spark, root, "board_responses").collect()).items():
        merged.setdefault(k, []).extend(rows)
    want = {k: max(rows, key=_order) for k, rows in merged.items()}
    got = {(r.station_id, r.day_train_num): r.asDict() for r in ingest_jobs.board_ingest(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == {c: want[k][c] for c in departures.DEPARTURE_COLUMNS}, k
