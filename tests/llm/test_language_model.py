"""The network's slopes and probabilities, and document scores against direct counting."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import recurrent
from tessera.llm.language_model import (
    build_vocabulary,
    fit_network,
    held_out_scores,
    read_words,
    score_documents,
    word_counts,
)


def test_slopes_equal_differences():
    draw = np.random.default_rng(0)
    net = {k: v.astype(float) for k, v in recurrent.new_network().items()}
    read, target = draw.integers(0, 1024, (6, 3)), draw.integers(0, 1024, (6, 3))
    read[2, 1] = recurrent.END
    state = draw.normal(size=(24, 3))
    slopes = recurrent.window_slopes(net, read, target, state)[1]
    for name, slope in slopes.items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        values = []
        for move in (1e-3, -2e-3):
            net[name][at] += move
            values.append(recurrent.window_slopes(net, read, target, state)[0])
        net[name][at] += 1e-3
        assert abs((values[0] - values[1]) / 2e-3 - slope[at]) < 1e-3 * max(1, abs(slope[at]))


def test_probabilities_do_not_depend_on_batching_and_sum_to_one():
    draw, net = np.random.default_rng(1), recurrent.new_network()
    texts = [np.append(draw.integers(1, 1024, n), 0) for n in (0, 5, 200, 1, 70, 64, 63)]
    together = np.concatenate(texts)
    starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
    got = recurrent.log_probabilities(net, together, starts, streams=3)
    alone = np.concatenate([recurrent.log_probabilities(net, t, np.array([0]), window=7) for t in texts])
    assert np.allclose(got, alone, atol=1e-4)
    last = np.concatenate([np.append(texts[1][:3], s) for s in range(1024)])
    ends = recurrent.log_probabilities(net, last, np.arange(0, len(last), 4))[3::4]
    assert abs(np.exp(ends.astype(float)).sum() - 1) < 1e-3


def test_counts_and_base_score(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "Ärger ärger THE the", *(" ".join(
        draw.choice(["The", "of", "é", f"w{draw.randrange(900)}"]) for _ in range(draw.randrange(200)))
        for _ in range(60))]
    rows = [(t, i, 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:4], "text string, doc_id long, score double")
    got = score_documents(docs, F.col("doc_id") < 40, frequent_words=100).collect()
    assert len(got) == len(rows) + 1
    lower = "".join(chr(c + 32 * (65 <= c <= 90)) for c in range(128))

    def tokens(text):
        return (text or "").translate(lower).encode().split() + [b"<end>"]

    counts = Counter(w for t, i, _ in rows + rows[3:4] if i < 40 for w in tokens(t))
    total = sum(counts.values())
    for r in got:
        words = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base) and r.score < 0
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_every_part_of_a_text_changes_the_weights(spark):
    words = (["a"] * 40 + ["b"] * 20 + ["a"] * 40 + ["c"] * 20 + ["a"] * 8) * 256  # 256 streams of 128 words
    docs = spark.createDataFrame([(1, " ".join(words[:-1]))], "doc_id long, text string")
    vocabulary = build_vocabulary(word_counts(docs))
    after = recurrent.unpack(fit_network(read_words(docs, vocabulary), first_passes=0))["embed"]
    moved = np.abs(after - recurrent.new_network()["embed"]).max(axis=1)
    assert all(moved[vocabulary.symbol[vocabulary.index[w]]] > 1e-4 for w in (b"a", b"b", b"c"))


@pytest.fixture(scope="module")
def scores(spark, sf_dir):
    return held_out_scores(spark, sf_dir).toPandas()


def test_beats_word_counts_on_unseen_documents(scores):
    unseen = scores[scores.held_out]
    assert len(unseen) > 50 and unseen.score.sum() > 0.97 * unseen.base_score.sum()
    assert (unseen.score > unseen.base_score).mean() > 0.8
