"""File sources and sinks: round trips on small inputs built here."""

from __future__ import annotations

import os
import tempfile

from tessera.plans import records as P
from tessera.sources import text as TX

from conftest import assert_same_rows, duck, tables_dir


def _new_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tessera-files-"), "out")


def test_sequence_file_round_trip(spark):
    d = tables_dir("odd")
    assert_same_rows(P.sequence_file_roundtrip(spark, d), duck(d), P.SEQUENCE_FILE_ROUNDTRIP_SQL)


def test_read_delimited_and_key_value(spark):
    src = _new_dir()
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("13500000000\tx\t12\t3.5\t\t\n1\t2\n\n")
    got = TX.read_delimited(spark, src, "\t", "phone string, n int, v double", [0, 2, 3]).collect()
    assert sorted(tuple(r) for r in got) == sorted([("13500000000", 12, 3.5), ("1", None, None), ("", None, None)])
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("k1@|@v1@|@x\nnosep\n@|@lead\n")
    kv = sorted(tuple(r) for r in TX.read_key_value(spark, src, "@|@").collect())
    assert kv == [("", "lead"), ("k1", "v1@|@x"), ("nosep", "")]

