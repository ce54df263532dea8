"""The command-line entry runs a product and writes it."""

import os

from yardline import __main__ as cli
from yardline import jobs


def test_cli_writes_a_product(spark, small, scratch):
    out = os.path.join(scratch, "leaderboard")
    cli.main(["matchup_leaderboard", small, "--out", out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, jobs.matchup_leaderboard(spark, small).collect()))
    assert "fact_separation" in cli.PRODUCTS and "play_scores" in cli.PRODUCTS
