"""Tasks hold a part of their rows at a time, whatever they are given."""

import tracemalloc
import zipfile

import pyarrow as pa

from delaycast.sources.archives import _make_unpacker


def test_archives_are_read_record_by_record(tmp_path):
    # a made-up feed
    path = tmp_path / "20240101.zip"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("stops.txt", "﻿stop_id,stop_name\n" + "".join(f'{i},"a\r\nb, {i}"\n' for i in range(5)))
        zf.writestr("trips.txt", "trip_id,route_id\n7\n")
        zf.writestr("notes.md", "no table")
    landed = pa.RecordBatch.from_pydict({"path": [f"file:{path}"], "content": [path.read_bytes()]})
    batches = list(_make_unpacker(2)([landed]))
    assert [b.num_rows for b in batches] == [2, 2, 1, 1]
    rows = [r for b in batches for r in b.to_pylist()]
    assert [(r["feed"], r["table_name"], r["row_number"]) for r in rows] == [("20240101", "stops", i) for i in range(5)] + [("20240101", "trips", 0)]
    assert [dict(r["fields"]) for r in rows[4:]] == [{"stop_id": "4", "stop_name": "a\r\nb, 4"}, {"trip_id": "7", "route_id": ""}]
