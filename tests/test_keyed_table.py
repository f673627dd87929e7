"""The keyed table of a stream: merges, replays and reads as of a batch."""

from __future__ import annotations

import os

from tessera.streaming import keyed_table as K
from tessera.streaming.core import stream_parquet

ROWS = [("a", 1, "x"), ("b", 2, None), (None, 3, "n"), ("a", 4, None), ("b", 0, "old"), ("c", 6, "y"), ("a", 7, "z")]


def _newest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[1] > best[r[0]][1]:
            best[r[0]] = r
    return sorted(best.values(), key=repr)


def _got(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_table_as_of_every_batch(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    for i, r in enumerate(ROWS):  # one file, so one batch, for each row
        spark.createDataFrame([r], "k string, n long, v string").coalesce(1).write.mode("append").parquet(src)
        for f in os.listdir(src):
            if f.endswith(".parquet") and os.path.getmtime(f"{src}/{f}") > 1_600_000_100:
                os.utime(f"{src}/{f}", (1_600_000_000 + i, 1_600_000_000 + i))
    table = K.KeyedTable(out, spark.read.parquet(src).schema, ("k",), "n", merge_every=3)
    K.upsert(stream_parquet(spark, src, max_files=1), table, ckpt)
    assert table.last_batch(spark) == len(ROWS) - 1
    for b in range(-1, len(ROWS)):
        assert _got(table.read(spark, b)) == _newest(ROWS[: b + 1])

    # a read opens the last base and the changes of its own epoch only
    files = table.read(spark).inputFiles()
    assert files and all("epoch=2" in f for f in files)

    # the last batch is delivered again, as after a failure before its commit
    for f in (f"{len(ROWS) - 1}", f".{len(ROWS) - 1}.crc"):
        os.remove(f"{ckpt}/commits/{f}")
    K.upsert(stream_parquet(spark, src, max_files=1), table, ckpt)
    assert table.last_batch(spark) == len(ROWS) - 1
    assert _got(table.read(spark)) == _newest(ROWS)
