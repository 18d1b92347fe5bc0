"""Records with line breaks in quotes, however the files are cut.  File contents are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from staffscope.sources.records import fingerprints, parsed_records, stored_lines


def file_with(path, seed, rows=400):
    random.seed(seed)
    pieces = ["a", "ñ", " ", "\n", "\n\n", ",", '"', '""', "\r\n", "NA", "x" * 300]
    table = [["".join(random.choices(pieces, k=random.randrange(4))) for _ in range(3)] for _ in range(rows)]
    table = [[str(n), *own] for n, own in enumerate(table)]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\r\n" if seed % 2 else "\n").writerows([["id", "a", "b", "c"], *table])
    return table


@pytest.mark.parametrize("split", ["200", "3000", "134217728"])
def test_records_equal_a_plain_reader(spark, tmp_path, split):
    tables = [file_with(tmp_path / f"{seed}.csv", seed) for seed in (1, 2)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = parsed_records(stored_lines(spark, str(tmp_path)), ["id", "a", "b", "c"]).collect()
        marks = {r.file[-5:]: r.fingerprint for r in fingerprints(stored_lines(spark, str(tmp_path))).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, table in zip(("1.csv", "2.csv"), tables, strict=True):
        got = [[v or "" for v in r[2:]] for r in sorted(rows, key=lambda r: r.number) if r.file.endswith(name)]
        assert [[v.replace("\r\n", "\n") for v in r] for r in got] == [[v.replace("\r\n", "\n") for v in r] for r in table]
    seen = test_records_equal_a_plain_reader.__dict__.setdefault("marks", marks)
    assert marks == seen and len(set(marks.values())) == 2


def test_fingerprints_tell_contents_apart(spark, tmp_path):
    texts = {"a": "h\n1\n2\n", "copy": "h\n1\n2\n", "order": "h\n2\n1\n", "more": "h\n1\n2\n2\n", "ends": "h\r\n1\n2\n", "blank": "h\n1\n2\n\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    marks = {r.file.rsplit("/", 1)[1]: r.fingerprint for r in fingerprints(stored_lines(spark, str(tmp_path))).collect()}
    assert marks.pop("copy") == marks["a"] and len(set(marks.values())) == len(texts) - 1


def test_lines_are_not_stored_again(spark, tmp_path):
    random.seed(3)
    text = "a,b\n" + "".join(f'{n},"{random.randbytes(40).hex()}\n{random.randbytes(40).hex()}"\n' for n in range(5000))
    (tmp_path / "a.csv").write_text(text)
    rows = parsed_records(stored_lines(spark, str(tmp_path / "a.csv"), f"{tmp_path}/known"), ["a", "b"])
    assert rows.count() == 5000
    assert sum(f.stat().st_size for f in (tmp_path / "known").iterdir()) < len(text) / 20


def test_files_without_line_breaks_in_quotes_are_read_once(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('a,b\r\n1,"x, ""y"""\r\n\r\n2,\r\n')
    (tmp_path / "broken.csv").write_text('a,b\n1,"x\ny"\n')
    plain, broken = (parsed_records(stored_lines(spark, f"{tmp_path}/{name}.csv"), ["a", "b"]) for name in ("plain", "broken"))
    assert [(r.number, r.a, r.b) for r in plain.orderBy("number").collect()] == [(1, "1", 'x, "y"'), (3, "2", None)]
    assert [(r.number, r.a, r.b) for r in broken.collect()] == [(1, "1", "x\ny")]
    assert plain._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1
