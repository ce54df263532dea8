"""Tables that follow a stream: the board and the backfill don't depend on how rows arrive, and sheets survive CSV."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from yardline import jobs
from yardline.plans.analytics import player_board
from yardline.plans.facts import fact_separation
from yardline.plans.silver import silver_from_messages, silver_merged
from yardline.sources import read_sheet_csv, write_sheet_csv
from yardline.sources.landing import decode_lines
from yardline.sources.messages import decode_records
from yardline.streaming import merging


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_board_is_the_same_however_records_arrive(spark, small, scratch):
    records = spark.read.parquet(f"{small}/tracking_messages.parquet")
    feed = scratch + "/feed"
    parts = [records.where("crc32(value) % 2 = 1 OR value IS NULL"), records.where("crc32(value) % 2 = 0")]
    for part in parts:  # later records come first, and the stream stops in between
        part.orderBy(F.desc("timestamp")).coalesce(1).write.mode("append").parquet(feed)
        merging.keep_player_board(spark.readStream.schema(records.schema).parquet(feed), scratch + "/board").awaitTermination()
    board = merging.read_player_board(spark, scratch + "/board")
    assert _rows(board) == _rows(player_board(silver_from_messages(decode_records(records))))


def test_backfill_equals_merging_both_routes_at_once(spark, small, scratch):
    bronze = jobs.bronze_messages(spark, small).where("crc32(concat_ws(' ', play_id, player_id)) % 3 > 0")  # leave gaps to fill
    lines = spark.read.parquet(f"{small}/landing_lines.parquet")
    feed, root = scratch + "/landing", scratch + "/tables"
    for part in (1, 0):
        lines.where(f"crc32(line) % 2 = {part}").coalesce(1).write.mode("append").parquet(feed)
        merging.backfill_from_files(spark.readStream.schema(lines.schema).parquet(feed), bronze, root).awaitTermination()
    expected = silver_merged(bronze, decode_lines(lines))
    tracking = merging.read_backfilled(spark, root)
    assert _rows(tracking) == _rows(expected.select(*tracking.columns)) and tracking.where("route = 'files'").count()
    fact = _rows(merging.read_backfilled_fact(spark, root))
    assert fact == _rows(fact_separation(expected.drop("route")))
    # The same files under a new checkpoint change nothing.
    again = spark.readStream.schema(lines.schema).parquet(feed)
    merging._start(again, scratch + "/_other", lambda batch, _: merging.SampleCopies(spark, root + "/copies").merge(merging.file_copies(decode_lines(batch))), True).awaitTermination()
    assert _rows(merging.silver_from_copies(merging.SampleCopies(spark, root + "/copies").rows())) == _rows(expected)


ODD_CELLS = [None, "", " ", "  padded\t", '"', '""', 'a,"b",c', "\\", "\\N", "\\\\N", "N", "line\nbreak", "line\r\nbreak", "\r", "\n", "007", "é ñ 日本", "#x", "null", "'", ";"]


@pytest.mark.parametrize("width", [1, 3])
def test_every_cell_survives_csv(spark, scratch, width):
    cells = ODD_CELLS * 2
    rows = [tuple(cells[(i + j * 5) % len(cells)] for j in range(width)) for i in range(len(cells))]
    names = ["a b", "b", "c,d"][:width]
    sheet = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    write_sheet_csv(sheet.limit(10), scratch + "/one")
    write_sheet_csv(sheet, scratch + "/csv")
    assert _rows(read_sheet_csv(spark, scratch + "/csv", names)) == Counter(rows)


def test_cells_follow_their_files_header(spark, scratch):
    write_sheet_csv(spark.createDataFrame([("1", "2")], "a string, b string"), scratch + "/s/x=1")
    write_sheet_csv(spark.createDataFrame([("2", "1")], "b string, a string"), scratch + "/s/x=2")
    found = read_sheet_csv(spark, scratch + "/s/*", ["a", "b", "missing"])
    assert _rows(found) == Counter({("1", "2", None): 2})
