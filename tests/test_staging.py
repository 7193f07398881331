"""Raw files without a reliable description, on small files made up for the test."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.sql import types as T

from starforge.sources.files import read_json_tree
from starforge.sources.staging import load_delimited, load_new_lines, read_delimited, stage_json, type_report


def test_drifting_json_keeps_every_value(spark, tmp_path):
    (tmp_path / "v2").mkdir()
    old = [{"id": 1, "name": " a\n", "at": 1.5}, {"id": 2, "name": "", "at": 12}, {"id": 12345678901234567890}]
    new = [{"id": "3", "at": "never", "device": "Ünit 5", "more": {"x": [1]}}, {"id": 4.5, "name": 7}, {"id": " 5"}, {}]
    (tmp_path / "old.json").write_text("\n".join(map(json.dumps, old)) + "\n\n{broken\n[1]\n")
    (tmp_path / "v2" / "new.json").write_text("\n".join(map(json.dumps, new)))
    (tmp_path / "v2" / "notes.txt").write_text("{}")
    schema = T.StructType.fromDDL("id bigint, name string, at double, gone date")
    staged = stage_json(spark, str(tmp_path), schema)
    assert staged.columns == ["id", "name", "at", "gone", "device", "more", "misfits"]
    assert sorted(map(str, map(tuple, staged.collect()))) == sorted(map(str, [
        (1, " a\n", 1.5, None, None, None, []), (2, "", 12.0, None, None, None, []),
        (None, None, None, None, None, None, ["id=12345678901234567890"]), (None, None, None, None, None, None, ["{broken"]),
        (None, None, None, None, None, None, ["[1]"]), (3, None, None, None, "Ünit 5", '{"x":[1]}', ["at=never"]),
        (None, "7", None, None, None, None, ["id=4.5"]), (None, None, None, None, None, None, ["id= 5"]),
        (None, None, None, None, None, None, [])]))


VALUES = {
    "bigint": ["1", "-20", "+3", ""], "double": ["1", "2.5", "1e3", "99999999999999999999"], "date": ["2020-02-29", ""],
    "timestamp": ["2020-02-28", "2020-02-28 10:11:12.5", "2020-02-28T10:11"], "string": ["2020-02-30"], "void": ["", ""],
}


@pytest.mark.parametrize("kind", VALUES)
def test_a_column_has_the_first_type_that_all_its_values_fit(spark, tmp_path, kind):
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "a.csv").write_text("n;c\n" + "".join(f"{i};{v}\n" for i, v in enumerate(VALUES[kind])))
    found = {r.column_name: r for r in type_report(read_delimited(spark, str(tmp_path))).collect()}
    assert found["c"].folder_type == found["c"].column_type == kind and found["c"].folder == "one" and found["c"].agrees
    assert found["n"].column_type == "bigint"


def test_deliveries_that_disagree_are_named_and_all_load(spark, tmp_path):
    for folder, text in {"jan": "a;b;c\n1;2020-01-01;x\n", "feb": "a;b;c\n2.5;2020-02-01 08:00:00;\n", "mar": "a;b;c\n;7;\n"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.csv").write_text(text)
    rows = read_delimited(spark, str(tmp_path))
    report = type_report(rows)
    assert {(r.column_name, r.folder): (r.folder_type, r.column_type, r.agrees) for r in report.collect()} == {
        ("a", "jan"): ("bigint", "double", False), ("a", "feb"): ("double", "double", True), ("a", "mar"): ("void", "double", True),
        ("b", "jan"): ("date", "string", False), ("b", "feb"): ("timestamp", "string", False), ("b", "mar"): ("bigint", "string", False),
        ("c", "jan"): ("string", "string", True), ("c", "feb"): ("void", "string", True), ("c", "mar"): ("void", "string", True)}
    loaded = load_delimited(rows, report)
    assert loaded.schema["a"].dataType == T.DoubleType()
    assert sorted((r.folder, r.a, r.b, r.c) for r in loaded.collect()) == [
        ("feb", 2.5, "2020-02-01 08:00:00", None), ("jan", 1.0, "2020-01-01", "x"), ("mar", None, "7", None)]


def test_other_headers_are_refused(spark, tmp_path):
    for i, header in enumerate(["a;b", "b;a"]):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "part.csv").write_text(f"{header}\n1;2\n")
    with pytest.raises(Exception, match="header"):
        read_delimited(spark, str(tmp_path)).collect()


def test_only_files_not_yet_loaded_are_added(spark, tmp_path):
    for name, text in {"a.log.gz": " one\r\n\ntwo", "b.log.gz": "three\nthree\n", "c.log.gz": ""}.items():
        with gzip.open(tmp_path / name, "wb") as file:
            file.write(text.encode())
    paths = [str(tmp_path / n) for n in ("a.log.gz", "b.log.gz", "c.log.gz")]
    first = [(" one\r", "a.log.gz", 1), ("", "a.log.gz", 1), ("two", "a.log.gz", 1)]
    table = str(tmp_path / "table")
    assert sorted(map(tuple, load_new_lines(spark, paths[:1], table, 1).collect())) == sorted(first)
    both = sorted([*first, ("three", "b.log.gz", 2), ("three", "b.log.gz", 2)])
    for load in (2, 3):
        assert sorted(map(tuple, load_new_lines(spark, paths, table, load).collect())) == both


def test_gzip_json_files_are_staged_like_plain_ones(spark, tmp_path):
    rows = spark.range(20).selectExpr("id", "concat('made up ', id) AS name")
    rows.where("id < 10").write.json(str(tmp_path / "log" / "plain"))
    rows.where("id >= 10").write.json(str(tmp_path / "log" / "packed"), compression="gzip")
    got = stage_json(spark, str(tmp_path / "log"), rows.schema).drop("misfits")
    assert sorted(got.collect()) == sorted(rows.collect())
    assert sorted(read_json_tree(spark, str(tmp_path / "log"), rows.schema).collect()) == sorted(rows.collect())
