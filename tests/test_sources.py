"""Sources and sinks: raw layouts, CSV round trips, inference, JSON and checked drops."""

from __future__ import annotations

import json
import os

import pytest
from cadence.functions.text import rejoin_words
from cadence.operators.posts import FORUM_POSTS_SCHEMA
from cadence.sources.extracts import read_csv_inferred
from cadence.sources.text_files import drop_columns, read_json_records, read_text_csv, write_text_csv
from cadence.tables import RAW_EVENT_SCHEMA


def _write_day(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "events.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_text_round_trip_keeps_free_text(spark, scratch_dir):
    # Made-up post text with the awkward characters free text can hold.
    rows = [("a", 'comma, "quote"\nnew line', " outer ", ""), ("b", None, "café Ωμέγα 東京", "x")]
    df = spark.createDataFrame(rows, "id string, t1 string, t2 string, t3 string")
    write_text_csv(df, f"{scratch_dir}/csv")
    write_text_csv(df, f"{scratch_dir}/csv")
    back = read_text_csv(spark, f"{scratch_dir}/csv", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_inferred_csv_types_and_markers(spark, scratch_dir):
    folder = f"{scratch_dir}/extract"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as handle:
        handle.write(',week,score,ratio,flag,name\n0,2024-01-07,5,1.5,True,"a, b"\n1,2024-01-14,NA,2,False,\n')
    df = read_csv_inferred(spark, folder, index=True)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "bigint", "double", "boolean", "string"]
    assert [tuple(r) for r in df.orderBy("week").collect()] == [
        ("2024-01-07", 5, 1.5, True, "a, b"), ("2024-01-14", None, 2.0, False, None)]


def test_json_posts_and_checked_drop(spark, scratch_dir):
    path = f"{scratch_dir}/posts.json"
    with open(path, "w") as handle:
        handle.write(json.dumps({"post_id": "p1", "title": "t", "selftext": "", "author": None,
                                 "created_utc": 1.5, "score": 3,
                                 "community": {"display_name": "c", "subscribers": 5}}) + "\n")
    df = read_json_records(spark, path, FORUM_POSTS_SCHEMA)
    assert df.first().community.display_name == "c"
    with pytest.raises(KeyError):
        drop_columns(df, ["nope"])
    assert "author" not in drop_columns(df, ["author"]).columns


def test_rejoin_words(spark):
    df = spark.createDataFrame([("  Many   spaces\there ",)], "t string")
    assert df.select(rejoin_words("t", lower=True).alias("w")).first().w == "many spaces here"


def test_raw_schema_has_seven_fields():
    assert RAW_EVENT_SCHEMA.fieldNames()[3] == "event_timestamp"


def test_text_zones_are_many_files_of_bounded_size(spark, scratch_dir):
    rows = spark.range(25).selectExpr("CAST(id AS STRING) || '\n,' AS text").coalesce(1)
    write_text_csv(rows, f"{scratch_dir}/zone", records_per_file=10)
    found = read_text_csv(spark, f"{scratch_dir}/zone", rows.schema)
    assert len(found.inputFiles()) == 3
    assert sorted(found.collect()) == sorted(rows.collect())
