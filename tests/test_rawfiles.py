"""Tab-separated raw files: texts survive, broken lines are quarantined, both forms load alike."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.types import StructType

from rankloom.plans import importing, profiling
from rankloom.sources.rawfiles import read_lines, unwritable, write_lines
from tests.conftest import scale_dir

COLUMNS = "user_id bigint, items string, note string"


@pytest.mark.parametrize("header", [True, False])
def test_texts_come_back_unchanged(spark, scratch_dir, header):
    texts = [" de", "at ", "", '"quoted"', "a,b", "\\", "\x00", "é", "'", "#", "NULL"]
    rows = [(i, t, "") for i, t in enumerate(texts)] + [(None, "x", "y")]
    lost = [(98, "a\tb", ""), (99, "a", "line\nbreak"), (97, "a\r", "")]
    df = spark.createDataFrame(rows + lost, COLUMNS).repartition(3)
    assert df.where(unwritable(df.schema)).count() == len(lost)
    write_lines(df, f"{scratch_dir}/t", header)
    back = read_lines(spark, f"{scratch_dir}/t", df.schema, header)
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r) for r in back.select("user_id", "items", "note").collect()), key=key) == sorted(rows, key=key)
    assert back.where("problem IS NOT NULL").count() == 0


def test_broken_lines_say_why(spark, scratch_dir):
    # Lines made up to be broken.
    os.makedirs(f"{scratch_dir}/t")
    with open(f"{scratch_dir}/t/a.tsv", "w", encoding="utf-8") as file:
        file.write("user_id\titems\tnote\n1\ta\tb\nx\ta\tb\n1\ta\n\n2\ta\tb\tc\n\t\t\n")
    schema = StructType.fromDDL(COLUMNS)
    rows = read_lines(spark, f"{scratch_dir}/t", schema).select("user_id", "problem").collect()
    assert [tuple(r) for r in rows] == [(1, None), (None, "unparsable:user_id"), (1, "fields:2"), (None, "fields:1"),
                                        (2, "fields:4"), (None, None)]
    assert read_lines(spark, f"{scratch_dir}/t", schema, header=False).count() == len(rows) + 1


def test_both_forms_load_like_the_tables(spark, scratch_dir):
    d = scale_dir("0.001")
    for header in (True, False):
        raw = f"{scratch_dir}/{header}"
        for name in importing.RAW_TABLES:
            write_lines(spark.read.parquet(f"{d}/{name}.parquet"), f"{raw}/{name}", header)
        found = {r.table: r for r in importing.import_tables(spark, raw, header, f"{raw}/out").collect()}
        for name, table in importing.RAW_TABLES.items():
            source = spark.read.parquet(f"{d}/{name}.parquet")
            loaded = spark.read.parquet(f"{raw}/out/{name}")
            assert loaded.exceptAll(table.typed(source)).count() == 0 == table.typed(source).exceptAll(loaded).count(), name
            assert (found[name].lines, found[name].loaded) == (source.count(), loaded.count())
        interactions = found["interactions"]
        assert interactions.quarantined == interactions.lines - interactions.loaded > 0


def test_repeated_bad_lines_count_each(spark, scratch_dir):
    source = {n: spark.createDataFrame([], t.columns) for n, t in importing.RAW_TABLES.items()}
    lists = [("a", 1, "5 x"), ("a", 1, "5 x"), ("a", 2, "5 0.5"), ("b", 1, "nine 1")]
    source["scored_submissions"] = spark.createDataFrame(lists, importing.RAW_TABLES["scored_submissions"].columns)
    for name, df in source.items():
        write_lines(df, f"{scratch_dir}/{name}")
    found = {r.table: r for r in importing.import_tables(spark, scratch_dir, out_dir=f"{scratch_dir}/out").collect()}
    assert tuple(found["scored_submissions"]) == ("scored_submissions", 4, 1, 3)
    assert all(tuple(r)[1:] == (0, 0, 0) for n, r in found.items() if n != "scored_submissions")
    reasons = spark.read.parquet(f"{scratch_dir}/out/quarantine/scored_submissions").collect()
    assert {(r.reason, json.loads(r.raw)["run"]) for r in reasons} == {("bad_token", "a"), ("bad_token", "b")}


def test_sample_report_is_the_report_of_the_exports(spark, scratch_dir):
    d = scale_dir("0.01")
    row = importing.sample_dataset_report(spark, d, scratch_dir).first()
    assert row.test_items_in_postings == row.distinct_test_items > 0
    whole = profiling.dataset_report(spark, d).first()
    assert 0 < row.members < whole.members and 0 < row.interactions < whole.interactions
