"""Analytics of the music catalogue and its play log.

A play is one ``listen_id``; re-delivered plays repeat the whole row and count
once. The log is the largest table and one song holds a large share of it, so
every job first reduces plays to per-song (or per-song-and-month) counts, which
partial aggregation handles map-side, and only then joins the catalogue. The
hot song therefore never crosses a join as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_plays(listens: DataFrame) -> DataFrame:
    """One row per listen_id: re-delivered plays repeat the whole row."""
    return listens.distinct()


def plays_per_song(listens: DataFrame, timed_only: bool = True) -> DataFrame:
    """song_id, plays for every non-null song_id of the log.

    With ``timed_only`` a play counts only when its listen_time is known; songs
    whose plays all lack a time keep a row with 0.
    """
    plays = distinct_plays(listens.select("listen_id", "song_id", "listen_time")).where(F.col("song_id").isNotNull())
    counted = F.count_if(F.col("listen_time").isNotNull()) if timed_only else F.count(F.lit(1))
    return plays.groupBy("song_id").agg(counted.cast("bigint").alias("plays"))


def song_play_percent_rank(listens: DataFrame) -> DataFrame:
    """song_id, plays, pr = (rank - 1) / (n - 1), ties sharing a value.

    The rank comes from the histogram of play counts: the number of distinct
    counts c satisfies c(c+1)/2 <= total plays, so the histogram is small and
    its running sum is broadcast back, instead of ranking every song in one
    unpartitioned window.
    """
    per_song = plays_per_song(listens)
    hist = per_song.groupBy("plays").agg(F.count(F.lit(1)).alias("songs"))
    higher = Window.orderBy(F.col("plays").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranks = hist.select(
        "plays",
        F.coalesce(F.sum("songs").over(higher), F.lit(0)).alias("_above"),
        F.sum("songs").over(everything).alias("_n"))
    pr = F.when(F.col("_n") > 1, F.col("_above") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return (per_song.join(F.broadcast(ranks.select("plays", pr.alias("pr"))), "plays")
            .select("song_id", "plays", "pr"))


def top_percentile_artist(listens: DataFrame, song_artists: DataFrame, artists: DataFrame,
                          threshold: float = 0.2, k: int = 1) -> DataFrame:
    """Artist names credited on the most songs in the top ``threshold`` by plays."""
    top = song_play_percent_rank(listens).where(F.col("pr") <= threshold).select("song_id")
    credits = song_artists.select("song_id", "artist_id").distinct().join(top, "song_id", "left_semi")
    named = credits.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
    return (named.groupBy("artist").agg(F.countDistinct("song_id").alias("top_songs"))
            .orderBy(F.col("top_songs").desc(), F.col("artist").asc()).limit(k))


def _album_artist(songs: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """song_id, album (title), artist (name of the album's main artist)."""
    return (songs.select("song_id", "album_id").where(F.col("album_id").isNotNull())
            .join(albums.select("album_id", F.col("title").alias("album"), "artist_id"), "album_id")
            .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("song_id", "album", "artist"))


def top_album_in_genre(listens: DataFrame, songs: DataFrame, albums: DataFrame, artists: DataFrame,
                       song_genres: DataFrame, genre: str = "Rock", k: int = 1) -> DataFrame:
    """Album title and main artist with the most timed plays of songs in ``genre``."""
    in_genre = song_genres.where(F.col("genre_name") == genre).select("song_id").distinct()
    plays = plays_per_song(listens).join(in_genre, "song_id", "left_semi")
    placed = plays.join(_album_artist(songs, albums, artists), "song_id")
    return (placed.groupBy("album", "artist").agg(F.sum("plays").cast("bigint").alias("listens"))
            .orderBy(F.col("listens").desc(), F.col("album").asc(), F.col("artist").asc()).limit(k))


def top_collab_album(song_artists: DataFrame, songs: DataFrame, albums: DataFrame, artists: DataFrame,
                     k: int = 1) -> DataFrame:
    """Album title and main artist with the most songs credited to several artists."""
    collabs = (song_artists.select("song_id", "artist_id").distinct()
               .groupBy("song_id").agg(F.count(F.lit(1)).alias("_credits"))
               .where(F.col("_credits") > 1).select("song_id"))
    placed = collabs.join(_album_artist(songs, albums, artists), "song_id")
    return (placed.groupBy("album", "artist").agg(F.countDistinct("song_id").alias("collab_count"))
            .orderBy(F.col("collab_count").desc(), F.col("album").asc(), F.col("artist").asc()).limit(k))


def monthly_listens(listens: DataFrame) -> DataFrame:
    """year_month (yyyy-MM, null for untimed plays), total_listens with a known song."""
    plays = distinct_plays(listens.select("listen_id", "song_id", "listen_time"))
    return (plays.groupBy(F.date_format("listen_time", "yyyy-MM").alias("year_month"))
            .agg(F.count("song_id").alias("total_listens")))


def genre_region_listens(listens: DataFrame, songs: DataFrame, song_genres: DataFrame) -> DataFrame:
    """genre, region, total_listens: a play counts once per distinct genre of its song."""
    per_song_region = (distinct_plays(listens.select("listen_id", "song_id", "region"))
                       .where(F.col("song_id").isNotNull())
                       .groupBy("song_id", "region").agg(F.count(F.lit(1)).alias("_plays"))
                       .join(songs.select("song_id"), "song_id", "left_semi"))
    genres = song_genres.select("song_id", F.col("genre_name").alias("genre")).distinct()
    return (per_song_region.join(genres, "song_id")
            .groupBy("genre", "region").agg(F.sum("_plays").cast("bigint").alias("total_listens")))


def impute_mean(songs: DataFrame, column: str = "duration_ms") -> DataFrame:
    """song_id and ``column`` as double, nulls replaced by the mean of the non-null values.

    The mean is a scalar subquery: Spark computes it once and substitutes the
    value, so no join is planned.
    """
    mean = songs.agg(F.avg(F.col(column).cast("double"))).scalar()
    return songs.select("song_id", F.coalesce(F.col(column).cast("double"), mean).alias(column))


def pearson(x: str, y: str) -> tuple[F.Column, F.Column]:
    """n and Pearson's r over rows where both are non-null; r is null for n < 2 or a
    constant variable (computed from stable central moments, never dividing by zero)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    n = F.count(xs)
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return n.alias("n"), F.when(n >= 2, r).alias("r")


def duration_play_correlation(songs: DataFrame, listens: DataFrame) -> DataFrame:
    """n (songs with a duration) and r between duration_ms and distinct plays per song."""
    plays = plays_per_song(listens, timed_only=False)
    per_song = (songs.select("song_id", "duration_ms").where(F.col("duration_ms").isNotNull())
                .join(plays, "song_id", "left")
                .select("duration_ms", F.coalesce("plays", F.lit(0)).alias("plays")))
    return per_song.agg(*pearson("duration_ms", "plays"))


def artist_monthly_series(listens: DataFrame, songs: DataFrame, albums: DataFrame) -> DataFrame:
    """series_id (main artist), ds (month start), y (timed plays)."""
    per_song_month = (distinct_plays(listens.select("listen_id", "song_id", "listen_time"))
                      .where(F.col("listen_time").isNotNull() & F.col("song_id").isNotNull())
                      .groupBy("song_id", F.trunc(F.to_date("listen_time"), "month").alias("ds"))
                      .agg(F.count(F.lit(1)).alias("_plays")))
    owner = (songs.select("song_id", "album_id").where(F.col("album_id").isNotNull())
             .join(albums.select("album_id", "artist_id"), "album_id"))
    return (per_song_month.join(owner, "song_id")
            .groupBy(F.col("artist_id").alias("series_id"), "ds")
            .agg(F.sum("_plays").cast("bigint").alias("y")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

DEDUP_LISTENS_SQL = """
SELECT DISTINCT listen_id, user_id, song_id, listen_time, region FROM listens
"""

MONTHLY_LISTENS_SQL = """
WITH p AS (SELECT DISTINCT listen_id, song_id, listen_time FROM listens)
SELECT strftime(listen_time, '%Y-%m') AS year_month, count(song_id) AS total_listens
FROM p GROUP BY 1
"""

GENRE_REGION_LISTENS_SQL = """
WITH p AS (SELECT DISTINCT listen_id, song_id, region FROM listens WHERE song_id IS NOT NULL),
g AS (SELECT DISTINCT song_id, genre_name FROM song_genres)
SELECT g.genre_name AS genre, p.region, count(*) AS total_listens
FROM p JOIN g USING (song_id)
WHERE p.song_id IN (SELECT song_id FROM songs)
GROUP BY 1, 2
"""

SONG_PLAY_PERCENT_RANK_SQL = """
WITH p AS (SELECT DISTINCT listen_id, song_id, listen_time FROM listens WHERE song_id IS NOT NULL),
s AS (SELECT song_id, count(listen_time) AS plays FROM p GROUP BY song_id)
SELECT song_id, plays,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY plays DESC) - 1) / (count(*) OVER () - 1) END AS pr
FROM s
"""

TOP_PERCENTILE_ARTIST_SQL = """
WITH p AS (SELECT DISTINCT listen_id, song_id, listen_time FROM listens WHERE song_id IS NOT NULL),
s AS (SELECT song_id, count(listen_time) AS plays FROM p GROUP BY song_id),
r AS (SELECT song_id, CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY plays DESC) - 1) / (count(*) OVER () - 1) END AS pr FROM s),
c AS (SELECT DISTINCT sa.song_id, a.name FROM song_artists sa JOIN artists a USING (artist_id)
      WHERE sa.song_id IN (SELECT song_id FROM r WHERE pr <= 0.2))
SELECT name AS artist, count(DISTINCT song_id) AS top_songs FROM c
GROUP BY name ORDER BY top_songs DESC, artist LIMIT 1
"""

TOP_ALBUM_IN_GENRE_SQL = """
WITH p AS (SELECT DISTINCT listen_id, song_id FROM listens
           WHERE listen_time IS NOT NULL AND song_id IN
             (SELECT song_id FROM song_genres WHERE genre_name = 'Rock'))
SELECT al.title AS album, ar.name AS artist, count(*) AS listens
FROM p JOIN songs s USING (song_id) JOIN albums al ON al.album_id = s.album_id
JOIN artists ar ON ar.artist_id = al.artist_id
GROUP BY 1, 2 ORDER BY listens DESC, album, artist LIMIT 1
"""

TOP_COLLAB_ALBUM_SQL = """
WITH c AS (SELECT song_id FROM song_artists GROUP BY song_id HAVING count(DISTINCT artist_id) > 1)
SELECT al.title AS album, ar.name AS artist, count(DISTINCT c.song_id) AS collab_count
FROM c JOIN songs s USING (song_id) JOIN albums al ON al.album_id = s.album_id
JOIN artists ar ON ar.artist_id = al.artist_id
GROUP BY 1, 2 ORDER BY collab_count DESC, album, artist LIMIT 1
"""

IMPUTE_MEAN_SQL = """
SELECT song_id, coalesce(CAST(duration_ms AS DOUBLE), (SELECT avg(duration_ms) FROM songs)) AS duration_ms
FROM songs
"""

DURATION_PLAY_CORRELATION_SQL = """
WITH p AS (SELECT song_id, count(DISTINCT listen_id) AS plays FROM listens
           WHERE song_id IS NOT NULL GROUP BY song_id),
x AS (SELECT CAST(s.duration_ms AS DOUBLE) AS d, CAST(coalesce(p.plays, 0) AS DOUBLE) AS n
      FROM songs s LEFT JOIN p USING (song_id) WHERE s.duration_ms IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_pop(d) = 0 OR stddev_pop(n) = 0 THEN NULL
            ELSE covar_pop(d, n) / (stddev_pop(d) * stddev_pop(n)) END AS r
FROM x
"""

ARTIST_MONTHLY_SERIES_SQL = """
WITH p AS (SELECT DISTINCT listen_id, song_id, listen_time FROM listens
           WHERE listen_time IS NOT NULL AND song_id IS NOT NULL)
SELECT al.artist_id AS series_id, CAST(date_trunc('month', p.listen_time) AS DATE) AS ds, count(*) AS y
FROM p JOIN songs s USING (song_id) JOIN albums al ON al.album_id = s.album_id
GROUP BY 1, 2
"""
