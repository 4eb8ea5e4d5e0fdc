"""Artists whose audiences overlap, and recommendations drawn from them.

Two artists are compared only if some listener knows both. The pairs of a large log are
far more than its rows, so they are never shuffled: artists are dealt to blocks, every
listener's list of artists goes once to each block with an artist of theirs, and a block
counts all common listeners of its artists and keeps the best partners. An artist with
very many listeners is counted in several parts, whose counts are added up.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import join_heavy_apart
from tessera.operators.keys import with_dense_key
from tessera.session import stored

FEW_LISTENERS = 500_000  # in the audiences of a block's artists together, about
LISTENERS_AT_ONCE = 20_000
USER_LINKS = 250_000  # links of the listeners who get their recommendations in one task, about


def artist_listeners(listens: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Distinct ``user_id, artist_id``: who has played a song credited to whom."""
    heard = stored(listens.select("user_id", "song_id").where(F.col("song_id").isNotNull()).distinct(), "heard-songs")
    credits = song_artists.select("song_id", "artist_id").distinct()
    return join_heavy_apart(heard, credits, "song_id").select("user_id", "artist_id").distinct()


def _common_listeners(lists: np.ndarray, starts: np.ndarray, listeners: np.ndarray, artists: int) -> np.ndarray:
    """How many of these listeners know each artist; listener ``i`` knows ``lists[starts[i]:starts[i + 1]]``."""
    shared = np.zeros(artists, dtype=np.int64)
    for at in range(0, len(listeners), LISTENERS_AT_ONCE):
        some = listeners[at:at + LISTENERS_AT_ONCE]
        known = starts[some + 1] - starts[some]
        ends = np.cumsum(known)
        shared += np.bincount(lists[np.repeat(starts[some] - ends + known, known) + np.arange(ends[-1])],
                              minlength=artists)
    return shared


def _count_block(key: tuple, rows: pa.Table, k: int, blocks: int, few: int, artists: int) -> pa.Table:
    """artist, related, shared of one block: the ``k`` best partners of its artists, or all of a single artist."""
    single, part = (x.as_py() for x in key)
    numbered = rows.filter(pc.is_valid(rows["sizes"]))
    sizes = np.zeros(artists, dtype=np.int64)
    for numbers, counts in zip(numbered["artists"], numbered["sizes"]):
        sizes[numbers.values.to_numpy()] = counts.values.to_numpy()
    column = rows.filter(pc.is_null(rows["sizes"]))["artists"].combine_chunks()
    lists = column.flatten().to_numpy()
    starts = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int64)
    if single is None:
        places = np.flatnonzero((lists % blocks == part) & (sizes[lists] <= few))
    else:
        places = np.flatnonzero(lists == single)
    places = places[np.argsort(lists[places], kind="stable")]
    own, first = np.unique(lists[places], return_index=True)
    found = []
    for artist, mine in zip(own, np.split(np.searchsorted(starts, places, side="right") - 1, first[1:])):
        shared = _common_listeners(lists, starts, mine, artists)
        shared[artist] = 0
        related = np.flatnonzero(shared)
        if single is None and len(related) > k:
            similarity = shared[related] / (sizes[artist] + sizes[related] - shared[related])
            near = similarity >= np.partition(similarity, -k)[-k]
            related = related[near][np.lexsort((related[near], -similarity[near]))[:k]]
        found.append((np.full(len(related), artist), related, shared[related]))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("artist", "related", "shared"), columns)))


def related_artists(listeners: DataFrame, k: int = 10, few: int = FEW_LISTENERS) -> DataFrame:
    """artist_id, rank, related_id, shared, similarity: the ``k`` artists with the most similar audience.

    ``listeners`` has ``user_id, artist_id`` once each. Similarity is the number of common
    listeners divided by that of all listeners of either artist. Artists without a common
    listener are not related; ties go to the smaller related_id. Artists with more than
    ``few`` listeners are counted in parts.
    """
    sizes = stored(with_dense_key(listeners.groupBy("artist_id").agg(F.count(F.lit(1)).alias("size")), ["artist_id"],
                                  "number", start=0).withColumn("number", F.col("number").cast("int")), "audiences")
    few = max(few, 1)
    artists, links = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = 1 + links // few

    parts = F.ceil(F.col("size") / few)
    block = F.when(F.col("size") > few, F.struct(
        F.col("number").alias("single"), F.pmod(F.xxhash64("user_id"), parts).cast("int").alias("part"))).otherwise(
        F.struct(F.lit(None).cast("int").alias("single"), (F.col("number") % blocks).cast("int").alias("part")))
    lists = (listeners.join(sizes, "artist_id").groupBy("user_id")
             .agg(F.collect_list("number").alias("artists"), F.collect_set(block).alias("blocks"))
             .select(F.explode("blocks").alias("block"), "artists", F.lit(None).cast("array<bigint>").alias("sizes")))
    # Every block also needs the size of each artist's audience.
    numbered = (sizes.groupBy(F.floor(F.col("number") / 10_000)).agg(F.collect_list(F.struct("number", "size")).alias("x"))
                .select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"), "x")
                .select(F.struct(F.lit(None).cast("int").alias("single"), F.col("part").cast("int").alias("part"))
                        .alias("block"), F.col("x.number").alias("artists"), F.col("x.size").alias("sizes")))
    count = partial(_count_block, k=k, blocks=blocks, few=few, artists=artists)
    counted = (lists.unionByName(numbered).select("block.*", "artists", "sizes").groupBy("single", "part")
               .applyInArrow(lambda key, rows: count(key, rows), "artist bigint, related bigint, shared bigint")
               .groupBy("artist", "related").agg(F.sum("shared").alias("shared")))

    own = sizes.select(F.col("number").alias("artist"), "artist_id", "size")
    other = sizes.select(F.col("number").alias("related"), F.col("artist_id").alias("related_id"),
                         F.col("size").alias("related_size"))
    similarity = F.col("shared") / (F.col("size") + F.col("related_size") - F.col("shared"))
    best_first = Window.partitionBy("artist_id").orderBy(F.col("similarity").desc(), "related_id")
    return (counted.join(own, "artist").join(other, "related").withColumn("similarity", similarity)
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("artist_id", "rank", "related_id", "shared", "similarity"))


def artist_recommendations(listeners: DataFrame, related: DataFrame, k: int = 10,
                           user_links: int = USER_LINKS) -> DataFrame:
    """user_id, rank, artist_id, score, reasons: the ``k`` best artists that a listener has never played.

    An artist scores the similarities to it of the artists the listener knows, and has as
    many reasons. Ties go to the smaller artist_id. Only the links of listeners are shuffled:
    each listener's hints are made, added up and ranked where their links lie. ``related``
    has a few rows for each artist and is broadcast.
    """
    hints = related.groupBy("artist_id").agg(F.collect_list(F.struct(
        F.col("related_id").alias("artist_id"), "similarity")).alias("hints"))
    tasks = 1 + listeners.count() // user_links
    # An artist the listener knows is a hint without similarity, which rules the artist out.
    itself = F.array(F.struct("artist_id", F.lit(None).cast("double").alias("similarity")))
    scored = (listeners.repartition(tasks, "user_id").join(F.broadcast(hints), "artist_id", "left")
              .select("user_id", F.explode(F.concat(itself, F.coalesce("hints", F.array()))).alias("hint"))
              .select("user_id", "hint.*").groupBy("user_id", "artist_id")
              .agg(F.round(F.sum("similarity"), 9).alias("score"), F.count("similarity").alias("reasons"),
                   F.count(F.lit(1)).alias("rows")).where(F.col("rows") == F.col("reasons")))
    best_first = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "artist_id")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("user_id", "rank", "artist_id", "score", "reasons"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_RELATED = """
WITH links AS (SELECT DISTINCT l.user_id, c.artist_id FROM listens l JOIN song_artists c ON l.song_id = c.song_id),
sizes AS (SELECT artist_id, count(*) AS n FROM links GROUP BY artist_id),
pairs AS (SELECT a.artist_id, b.artist_id AS related_id, count(*) AS shared
          FROM links a JOIN links b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL),
scored AS (SELECT p.*, shared / (a.n + b.n - shared) AS similarity
           FROM pairs p JOIN sizes a ON a.artist_id = p.artist_id JOIN sizes b ON b.artist_id = p.related_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_id) AS rank
           FROM scored),
related AS (SELECT artist_id, CAST(rank AS INT) AS rank, related_id, shared, similarity FROM ranked WHERE rank <= 10)
"""

RELATED_ARTISTS_SQL = _RELATED + "SELECT * FROM related"

ARTIST_RECOMMENDATIONS_SQL = _RELATED + """,
hints AS (SELECT l.user_id, r.related_id AS artist_id, round(sum(r.similarity), 9) AS score, count(*) AS reasons
          FROM links l JOIN related r USING (artist_id) GROUP BY ALL),
chosen AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS place
           FROM hints ANTI JOIN links USING (user_id, artist_id))
SELECT user_id, CAST(place AS INT) AS rank, artist_id, score, reasons FROM chosen WHERE place <= 10
"""
