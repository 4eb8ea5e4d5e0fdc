"""Related artists against a comparison of all pairs, on audiences of very different sizes made for the test."""

import random

from tessera.plans.audience import artist_recommendations, related_artists


def plain_related(fans, k=10):
    out = []
    for a in fans:
        scored = [(-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b]]
        out += [(a, i + 1, b, len(fans[a] & fans[b]), -s) for i, (s, b) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_related_artists_equal_all_pairs(spark):
    draw = random.Random(5)
    fans = {1: set(range(600)), 2: set(range(0, 600, 2)), 90: {9999}}  # one artist whom everybody plays
    for a in range(3, 80):
        taste = draw.randrange(0, 550, 50)
        fans[a] = {draw.randrange(taste, taste + 50) for _ in range(draw.choice([1, 2, 10, 60, 200]))}
        fans[a] |= {draw.choice([7, 8])} if a % 2 else set()  # two listeners who know half of all artists
    links = spark.createDataFrame([(u, a) for a, users in fans.items() for u in users], "user_id long, artist_id long")
    want = plain_related(fans)
    for few in (0, 6, 1000):
        got = related_artists(links, few=few)
        assert sorted(map(tuple, got.collect())) == want

    known = {u: {a for a in fans if u in fans[a]} for u in {u for users in fans.values() for u in users}}
    expected = []
    for u, artists in known.items():
        score = {}
        for a, _, b, _, s in want:
            if a in artists and b not in artists:
                score.setdefault(b, []).append(s)
        best = sorted((-round(sum(s), 9), b, len(s)) for b, s in score.items())[:10]
        expected += [(u, i + 1, b, -s, n) for i, (s, b, n) in enumerate(best)]
    rows = artist_recommendations(links, related_artists(links)).collect()
    assert sorted((r.user_id, r.rank, r.artist_id, round(r.score, 9), r.reasons) for r in rows) == sorted(expected)


def joins_of_listeners(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [line for line in plan if "Join" in line and "user_id" in line]


def test_pairs_of_artists_are_not_shuffled(spark):
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)], "user_id long, artist_id long")
    related = related_artists(links)
    assert not joins_of_listeners(related)
    assert not joins_of_listeners(artist_recommendations(links, related))
