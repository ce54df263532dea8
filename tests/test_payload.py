"""Decoding payloads and landed lines: the typing rules field by field."""

import json

from pyspark.sql import functions as F

from yardline.sources.landing import decode_lines
from yardline.sources.messages import decode_records
from yardline.functions.text import timestamp_of_millis
from yardline.functions.payload import is_json_object, parse_record, typed_fields

BASE = {
    "game_id": "g1", "play_id": "play_1", "play_status": "ACTIVO", "player_id": "07_Belson",
    "player_name": "Ann Belson", "position": "WR", "team": "AAA", "x_coord": 10.5, "y_coord": 20,
    "speed_mph": 12.3, "acceleration_m_s2": 1.234, "heart_rate_bpm": 150, "stamina_pct": 80.0,
    "timestamp": 1700000000000,
}


def _record(value, offset):
    return (None if value is None else value.encode("utf-8"), "t", 0, offset)


def _decode(spark, values):
    df = spark.createDataFrame([_record(v, i) for i, v in enumerate(values)],
                               "value binary, topic string, partition int, offset bigint")
    df = df.withColumn("timestamp", F.current_timestamp()).withColumn("key", F.lit(None).cast("binary"))
    return {r["offset"]: r for r in decode_records(df).collect()}


def _with(**changes):
    body = dict(BASE)
    body.update(changes)
    return json.dumps(body)


def test_clean_payload_decodes_every_field(spark):
    row = _decode(spark, [json.dumps(BASE)])[0]
    assert row["game_id"] == "g1" and row["y_coord"] == 20.0 and row["heart_rate_bpm"] == 150
    assert row["timestamp"] == 1700000000000 and row["acceleration_m_s2"] == 1.234


def test_values_that_do_not_fit_become_null_and_others_survive(spark):
    rows = _decode(spark, [
        _with(speed_mph="fast"),
        _with(heart_rate_bpm="151"),
        _with(heart_rate_bpm=151.0),
        _with(heart_rate_bpm=1e2),
        _with(speed_mph="NaN"),
        _with(player_id=7),
    ])
    assert rows[0]["speed_mph"] is None and rows[0]["heart_rate_bpm"] == 150
    assert rows[1]["heart_rate_bpm"] is None and rows[1]["speed_mph"] == 12.3
    assert rows[2]["heart_rate_bpm"] is None
    assert rows[3]["heart_rate_bpm"] is None
    assert rows[4]["speed_mph"] is None  # quoted word, not a number
    assert rows[5]["player_id"] is None and rows[5]["game_id"] == "g1"


def test_bare_nan_is_a_number(spark):
    text = json.dumps(BASE).replace('"speed_mph": 12.3', '"speed_mph": NaN')
    row = _decode(spark, [text])[0]
    assert row["speed_mph"] != row["speed_mph"]


def test_undecodable_payloads_give_all_nulls(spark):
    rows = _decode(spark, [None, "", '{"game_id": "g1", "play', "[1, 2]", '"text"', json.dumps(BASE) + " junk"])
    for r in rows.values():
        assert all(r[c] is None for c in BASE), r


def test_escapes_are_decoded_and_text_is_kept_as_is(spark):
    row = _decode(spark, [_with(player_name="Ivo Oskörléy", position=" wr")])[0]
    assert row["player_name"] == "Ivo Oskörléy" and row["position"] == " wr"


def test_rescued_data_keeps_off_schema_and_mistyped_fields(spark):
    # Lines made up for the test: an extra field, a mistyped speed, a broken line.
    good = json.dumps({**BASE, "status": "ok", "test": False, "fw_version": "1.2", "speed_mph": "fast"})
    lines = spark.createDataFrame(
        [("f1", good), ("f1", "   "), ("f1", '{"game_id": "g'), ("f2", json.dumps({**BASE, "test": "yes"}))],
        "source_file string, line string",
    ).withColumn("arrived_at", F.current_timestamp())
    out = decode_lines(lines).collect()
    assert len(out) == 3  # the blank line gives no row
    first = [r for r in out if r["source_file"] == "f1" and r["corrupt_line"] is None][0]
    assert json.loads(first["_rescued_data"]) == {"fw_version": "1.2", "speed_mph": "fast"}
    assert first["speed_mph"] is None and first["status"] == "ok" and first["test"] is False
    broken = [r for r in out if r["corrupt_line"] is not None][0]
    assert broken["corrupt_line"] == '{"game_id": "g' and broken["_rescued_data"] is None
    second = [r for r in out if r["source_file"] == "f2"][0]
    assert json.loads(second["_rescued_data"]) == {"test": "yes"} and second["test"] is None


def test_clean_line_rescues_nothing(spark):
    lines = spark.createDataFrame([("f", json.dumps(BASE))], "source_file string, line string").withColumn(
        "arrived_at", F.current_timestamp())
    assert decode_lines(lines).first()["_rescued_data"] is None


def test_repeated_keys_keep_the_last_value(spark):
    # A made-up line repeating two keys.
    lines = spark.createDataFrame([("f", '{"game_id": "a", "game_id": "b", "fw": 1, "fw": 2}')],
                                  "source_file string, line string").withColumn("arrived_at", F.current_timestamp())
    row = decode_lines(lines).first()
    assert row["game_id"] == "b" and json.loads(row["_rescued_data"]) == {"fw": 2}


def test_only_one_complete_object_is_a_payload(spark):
    """Made-up broken payloads: each must count as no JSON object, with every field null."""
    broken = ["{'game_id':'g1'}", '{"game_id":"g1"}{"game_id":"g2"}', '{"game_id":"g1"} x }', '{"game_id":"g1"}] x }', '{"game_id":"g1"}, "r":{}']
    sound = ['{"game_id":"g1","diag":{"a":[1,{"b":2}]}}', ' {"game_id":"g1","note":"} x"} ']
    fields = [("game_id", "string")]
    rows = spark.createDataFrame([(t,) for t in broken + sound], "t string")
    parsed = rows.select("t", parse_record(F.col("t"), fields).alias("p"), is_json_object(F.col("t")).alias("ok"))
    out = parsed.select("ok", *typed_fields(F.col("p"), F.col("t"), fields)).collect()
    assert [r["ok"] for r in out] == [False] * len(broken) + [True] * len(sound)
    assert [r["game_id"] for r in out] == [None] * len(broken) + ["g1"] * len(sound)


def test_bare_nan_is_no_text_and_far_times_are_null(spark):
    fields = [("game_id", "string")]
    row = spark.createDataFrame([('{"game_id":NaN}', 1_790_000_000_000_000_000)], "t string, ms bigint")
    out = row.select(*typed_fields(parse_record(F.col("t"), fields), F.col("t"), fields), timestamp_of_millis(F.col("ms")).alias("time")).first()
    assert out["game_id"] is None and out["time"] is None


def test_inner_objects_do_not_decide_a_fields_type(spark):
    texts = [
        '{"game_id":123,"x":{"game_id":"b"}}', '{"game_id":"123","x":{"game_id":5}}',
        '{"x_coord":NaN,"x":{"x_coord":"a"}}', '{"x_coord":"NaN","x":{"x_coord":1}}',
    ]
    messages = _decode(spark, texts)
    lines = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)], "line string, source_file string")
    files = {int(r["source_file"]): r for r in decode_lines(lines.withColumn("arrived_at", F.current_timestamp())).collect()}
    for rows in (messages, files):
        assert [rows[i]["game_id"] for i in range(2)] == [None, "123"]
        assert str(rows[2]["x_coord"]) == "nan" and rows[3]["x_coord"] is None
