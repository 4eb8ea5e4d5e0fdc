"""Stretches of text that repeat themselves back to back, and the text without the repeats.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal)
that holds at least ``min_exponent`` periods and that no neighbouring word extends.
Every such run covers a place of the grid ``0, g, 2g, ...`` with ``g = (min_exponent - 1) q``
whose word recurs ``q`` words later. The grids of all periods have a harmonic sum of
places, few of which pass that test; the exact extent of those is read off a grammar of
the text (:mod:`tessera.llm.recompression`) to both sides.

Texts are searched whole, many at a time, inside the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.recompression import common_extension, recompress
from tessera.llm.words import text_bytes

TOGETHER = 1 << 22  # bytes of text searched at a time; a longer text is searched alone
AT_ONCE = 1 << 18  # grid places whose extent is read at a time


def _grid(words: np.ndarray, longest: int, min_exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places whose word recurs one period later, with that period, for all periods in ascending order."""
    places, periods, held = [], [], 0
    for q in range(1, longest // min_exponent + 1):
        step = (min_exponent - 1) * q
        found = np.flatnonzero(words[:-q:step] == words[q::step]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), q))
            held += len(found)
        if held >= AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], min_exponent: int = 4, min_words: int = 6) -> np.ndarray:
    """All runs of the texts (arrays of word numbers): rows of text, start, length, period in that order.

    A run is kept if it has at least ``min_words`` words.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.concatenate(([0], np.cumsum(sizes + 1))) + 1
    # A symbol that occurs once stands before, between and after the texts.
    own = max((int(t.max(initial=-1)) for t in texts), default=-1) + 1
    words = np.empty(begins[-1], np.int64)
    words[begins - 1] = own + np.arange(len(begins))
    words[np.delete(np.arange(len(words)), begins - 1)] = np.concatenate(texts or [words[:0]])
    grammar = recompress(words, until=len(begins))
    mirror, found = grammar.mirrored(), [np.empty((0, 3), np.int64)]
    for place, q in _grid(words, int(sizes.max(initial=0)), min_exponent):
        before = common_extension(mirror, len(words) - place, len(words) - place - q) if len(place) else place
        once = before < (min_exponent - 1) * q  # else an earlier place of the grid finds the same run
        place, q, before = place[once], q[once], before[once]
        length = before + q + common_extension(grammar, place, place + q)
        long = length >= np.maximum(min_words, min_exponent * q)
        found.append(np.stack([place - before, length, q], axis=1)[long])
    runs = np.concatenate(found)
    # Multiples of a period find the same stretch; the smallest period comes first.
    _, smallest = np.unique(runs[:, 0] * len(words) + runs[:, 1], return_index=True)
    runs = runs[smallest]
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - begins[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that repeat the first period of a run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, runs[:, 1] + runs[:, 2], -1)
        words = compress(words, (np.cumsum(change[:-1]) == 0).tolist())
    return b" ".join(words)


def _search(ids: pa.Array, texts: list[bytes], min_exponent: int, min_words: int) -> pa.RecordBatch:
    split = [t.split() for t in texts]
    cuts = np.cumsum([len(s) for s in split])
    numbers = pa.array(chain.from_iterable(split), pa.large_binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(np.split(numbers, cuts[:-1]), min_exponent, min_words)
    ends = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
    collapsed = [_collapse(s, runs[a:b]) for s, a, b in zip(split, ends[:-1], ends[1:])]
    fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
    return pa.record_batch([ids.cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                            pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, min_exponent: int = 4, min_words: int = 6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``runs`` and the text ``collapsed``.

    ``runs`` has start (word number from 0), length and smallest period of every run, by
    start, then period. ``collapsed`` keeps the first period of each run, its words joined
    by one space. Null and empty texts have no run and collapse to an empty text. Rows
    without an id and repeated rows are searched like any other; an empty table gives an
    empty one. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            part = np.cumsum([len(t) for t in texts]) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    yield _search(batch.column(0).slice(a, b - a), texts[a:b], min_exponent, min_words)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
