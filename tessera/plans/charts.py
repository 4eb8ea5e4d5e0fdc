"""Weekly song charts and monthly royalties.

Both first reduce the play log to counts per period and song, so the hit that everybody
plays crosses later joins and windows as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_heavy_apart
from tessera.plans.music import distinct_plays
from tessera.session import stored


def weekly_chart(listens: DataFrame, songs: DataFrame, k: int = 100) -> DataFrame:
    """week, position, song_id, title, plays, last_position, peak, weeks: the ``k`` most played songs of each week.

    Weeks begin on Monday and are named by that day; of equally played songs the smaller id
    comes first. ``last_position`` is null for songs that were not in the chart of the week
    before. ``peak`` and ``weeks`` (number of charts) count up to the row's own week.
    """
    plays = distinct_plays(listens.select("listen_id", "song_id", "listen_time")).where("listen_time IS NOT NULL")
    counted = (plays.groupBy(F.trunc("listen_time", "week").alias("week"), "song_id")
               .agg(F.count(F.lit(1)).alias("plays")).join(songs.select("song_id"), "song_id", "left_semi"))
    best = Window.partitionBy("week").orderBy(F.desc("plays"), "song_id")
    chart = counted.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    history = Window.partitionBy("song_id").orderBy("week")
    before = F.lag(F.struct("week", "position")).over(history)
    return (chart.withColumn("_before", before).withColumn("peak", F.min("position").over(history))
            .withColumn("weeks", F.count(F.lit(1)).over(history))
            .join(songs.select("song_id", "title"), "song_id")
            .select("week", "position", "song_id", "title", "plays",
                    F.when(F.col("_before.week") == F.date_sub("week", 7), F.col("_before.position"))
                    .alias("last_position"), "peak", "weeks"))


def artist_royalties(listens: DataFrame, song_artists: DataFrame) -> DataFrame:
    """month, artist_id, plays, by_plays, by_listeners: each artist's part of the month's royalties.

    A play is shared equally by the artists credited on its song; plays of songs without a
    credit take no part. In ``by_plays`` every play of the month weighs the same. In
    ``by_listeners`` every listener does, their weight spread over their plays of the month.
    """
    credits = song_artists.select("song_id", "artist_id").distinct()
    credited = credits.groupBy("song_id").agg(F.count(F.lit(1)).alias("artists"))
    plays = distinct_plays(listens.select("listen_id", "user_id", "song_id", "listen_time"))
    # Stored, since the hits are joined apart: all their listeners would meet in one task.
    heard = stored(plays.where("listen_time IS NOT NULL AND song_id IS NOT NULL")
                   .groupBy(F.trunc("listen_time", "month").alias("month"), "user_id", "song_id")
                   .agg(F.count(F.lit(1)).alias("plays")), "heard")
    heard = join_heavy_apart(heard, credited.select("song_id"), "song_id")
    of_listener = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "user_id"))
    per_song = (heard.withColumn("weight", of_listener).groupBy("month", "song_id")
                .agg(F.sum("plays").alias("plays"), F.sum("weight").alias("weight")))
    parts = (per_song.join(credited, "song_id").join(credits, "song_id").groupBy("month", "artist_id")
             .agg(F.sum("plays").alias("plays"), F.sum(F.col("plays") / F.col("artists")).alias("_plays"),
                  F.sum(F.col("weight") / F.col("artists")).alias("_weight")))
    months = parts.groupBy("month").agg(F.sum("_plays").alias("_all_plays"), F.sum("_weight").alias("_all_weight"))
    return parts.join(F.broadcast(months), "month").select(
        "month", "artist_id", "plays", (F.col("_plays") / F.col("_all_plays")).alias("by_plays"),
        (F.col("_weight") / F.col("_all_weight")).alias("by_listeners"))


WEEKLY_CHART_SQL = """
WITH p AS (SELECT DISTINCT listen_id, song_id, listen_time FROM listens WHERE listen_time IS NOT NULL),
n AS (SELECT CAST(date_trunc('week', listen_time) AS DATE) AS week, song_id, title, count(*) AS plays
      FROM p JOIN songs USING (song_id) GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS position FROM n
      QUALIFY position <= 100)
SELECT c.week, c.position, c.song_id, c.title, c.plays, any_value(l.position) AS last_position,
       min(e.position) AS peak, count(*) AS weeks
FROM c JOIN c e ON e.song_id = c.song_id AND e.week <= c.week
LEFT JOIN c l ON l.song_id = c.song_id AND l.week = c.week - 7
GROUP BY ALL
"""

ARTIST_ROYALTIES_SQL = """
WITH a AS (SELECT DISTINCT song_id, artist_id FROM song_artists),
p AS (SELECT DISTINCT listen_id, user_id, song_id, CAST(date_trunc('month', listen_time) AS DATE) AS month
      FROM listens WHERE listen_time IS NOT NULL AND song_id IN (SELECT song_id FROM a)),
w AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month) AS of_month,
             1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS of_listener FROM p),
u AS (SELECT month, count(DISTINCT user_id) AS listeners FROM p GROUP BY month),
s AS (SELECT song_id, count(*) AS artists FROM a GROUP BY song_id)
SELECT month, artist_id, count(*) AS plays, sum(of_month / artists) AS by_plays,
       sum(of_listener / listeners / artists) AS by_listeners
FROM w JOIN u USING (month) JOIN s USING (song_id) JOIN a USING (song_id) GROUP BY month, artist_id
"""
