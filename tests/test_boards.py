"""Board parsing against a plain XML parser, and upsert idempotence and order independence."""

import datetime as dt
import tempfile
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from delaycast.plans.ingest_jobs import ingest_boards, read_departures

T0 = dt.datetime(2024, 1, 6, 1, 30)


def _train(date, num, miss="ALFA", term="87000029", mode="R", etat=None):
    parts = [f'<date mode="{mode}">{date}</date>', f"<num>{num}</num>"]
    if miss is not None:
        parts.append(f"<miss>{miss}</miss>")
    parts.append(f"<term>{term}</term>")
    if etat is not None:
        parts.append(f"<etat>{etat}</etat>")
    return "<train>" + "".join(parts) + "</train>"


def _body(gare, *trains):
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<passages gare="{gare}">' + "".join(trains) + "</passages>"


# Made-up board responses, including broken and odd ones.
RESPONSES = [
    ("87000011", T0, _body("87000011", _train("06/01/2024 01:32", "012345"), _train("06/01/2024 01:40", "012346", miss=None))),
    ("87000011", T0, _body("87000011", _train("06/01/2024 01:32", "012345"), _train("06/01/2024 01:40", "012346", miss=None))),
    ("87000029", T0, _body("87000029", _train("06/01/2024 05:10", "022222", etat="Retardé"))),
    ("87000037", T0, _body("87000037")),
    ("87000045", T0, '<?xml version="1.0" encoding="UTF-8"?>\n<passages gare="8700'),
    ("87000052", T0, _body("87000052", _train("06/01/2024 25:61", "033333"), _train("06/01/2024 06:00", "044444"))),
    ("8700006", T0, _body("8700006", _train("06/01/2024 07:00", "055555"))),
    ("87000078", T0, _body("87000078", _train("06/01/2024 08:00", "066666"), _train("06/01/2024 08:05", "066666"))),
]


def _frame(spark, rows):
    return spark.createDataFrame([(s, t, t, b) for s, t, b in rows],
                                 "station_8d string, request_ts timestamp_ntz, landed_ts timestamp_ntz, body string")


def _brute_force(rows):
    out = []
    for s, t, body in dict.fromkeys(rows):
        try:
            root = ET.fromstring(body.encode())
        except ET.ParseError:
            continue
        for i, tr in enumerate(root.findall("train")):
            d = tr.find("date")
            out.append((s, t, root.get("gare"), i, d.text, d.get("mode"),
                        *[(tr.find(k).text if tr.find(k) is not None else None) for k in ("num", "miss", "term", "etat")]))
    return sorted(out, key=str)


def test_ingest_is_idempotent_and_order_free(spark):
    later = [("87000011", T0 + dt.timedelta(minutes=5), _body("87000011", _train("06/01/2024 01:36", "012345")))]
    a = tempfile.mkdtemp(prefix="ingest-a-")
    ingest_boards(spark, _frame(spark, RESPONSES), a)
    ingest_boards(spark, _frame(spark, later), a)
    ingest_boards(spark, _frame(spark, later), a)
    b = tempfile.mkdtemp(prefix="ingest-b-")
    ingest_boards(spark, _frame(spark, later), b)
    ingest_boards(spark, _frame(spark, RESPONSES), b)
    ta = sorted(tuple(r) for r in read_departures(spark, a).collect())
    tb = sorted(tuple(r) for r in read_departures(spark, b).collect())
    assert ta == tb
    row = read_departures(spark, a).where(F.col("day_train_num") == "20240105_012345").collect()[0]
    assert row.expected_ts == dt.datetime(2024, 1, 6, 1, 36)
    log = spark.read.parquet(a + "/board_log")
    assert log.count() == log.dropDuplicates().count() == len(_brute_force(RESPONSES)) + 1


def test_two_responses_of_one_instant(spark):
    """Of two forecasts polled in one second the later one counts, whichever comes first; both are logged."""
    rows = [("87000011", T0, _body("87000011", _train(f"06/01/2024 10:{m}", "012345"), _train("06/01/2024 11:00", "012345"))) for m in ("00", "05")]
    for order in (rows, rows[::-1]):
        base = tempfile.mkdtemp(prefix="ingest-")
        for r in order:
            ingest_boards(spark, _frame(spark, [r]), base)
        assert [r.expected_ts for r in read_departures(spark, base).collect()] == [dt.datetime(2024, 1, 6, 10, 5)]
        assert spark.read.parquet(base + "/board_log").count() == 4


def _well_formed(body):
    try:
        ET.fromstring(body.encode())
        return True
    except ET.ParseError:
        return False
