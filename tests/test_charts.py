"""Positions over weeks with a gap, and shares of a month, on small logs made for the test."""

import re
from datetime import date, datetime

import pytest

from tessera.plans.charts import artist_royalties, weekly_chart
from tessera.sources.tables import read_table

LISTENS = "listen_id long, user_id long, song_id long, listen_time timestamp"


def test_chart_follows_songs_over_weeks(spark):
    weeks = {date(2024, 1, 1): [1, 1, 2, 2, 3], date(2024, 1, 8): [3, 3, 2], date(2024, 1, 22): [1, 3, 3, 9, None]}
    plays = [(100 * day.day + i, 1, song, datetime(day.year, day.month, day.day + 6 * (i % 2), 23, 59))
             for day, played in weeks.items() for i, song in enumerate(played)]
    listens = spark.createDataFrame(plays + plays[:3] + [(1, 1, 3, None)], LISTENS)
    songs = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Two")], "song_id long, title string")
    got = sorted(map(tuple, weekly_chart(listens, songs, k=2).collect()))
    first, second, fourth = weeks
    assert got == [(first, 1, 1, "One", 2, None, 1, 1), (first, 2, 2, "Two", 2, None, 2, 1),
                   (second, 1, 3, "Two", 2, None, 1, 1), (second, 2, 2, "Two", 1, 2, 2, 2),
                   (fourth, 1, 3, "Two", 2, None, 1, 2), (fourth, 2, 1, "One", 1, None, 1, 2)]
    assert weekly_chart(listens.limit(0), songs).count() == 0


def test_royalties_by_plays_and_by_listeners(spark):
    at = datetime(2024, 5, 31, 23, 59)
    plays = [(1, 1, 10, at), (2, 1, 10, at), (3, 1, 10, at), (4, 2, 20, at), (5, 2, 30, at), (6, 3, None, at)]
    listens = spark.createDataFrame(plays + plays[:2], LISTENS)
    credits = spark.createDataFrame([(10, 7), (10, 7), (20, 7), (20, 8)], "song_id long, artist_id long")
    got = sorted(map(tuple, artist_royalties(listens, credits).collect()))
    assert got == [(date(2024, 5, 1), 7, 4, 0.875, 0.75), (date(2024, 5, 1), 8, 1, 0.125, 0.25)]


def test_every_month_is_shared_out(spark, sf_dir):
    shares = artist_royalties(read_table(spark, sf_dir, "listens"), read_table(spark, sf_dir, "song_artists"))
    for r in shares.groupBy("month").sum("by_plays", "by_listeners").collect():
        assert r[1:] == (pytest.approx(1), pytest.approx(1))


def test_no_window_holds_all_artists_of_a_month(spark):
    listens = spark.createDataFrame([(1, 1, 10, datetime(2024, 5, 31))], LISTENS)
    shares = artist_royalties(listens, spark.createDataFrame([(10, 7)], "song_id long, artist_id long"))
    plan = shares._jdf.queryExecution().toString()
    assert "Window" in plan and not re.search(r"Window \[.*\], \[month#\d+\]\n", plan)
