"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash

from tessera.llm.near_duplicates import fingerprint_links, keep_one_per_group, near_duplicate_groups, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows):
    prints = {i: plain_simhash(t) for i, t in rows}
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def test_fingerprint_of_long_and_short_texts():
    draw = random.Random(1)
    for n in (0, 1, 2, 3, 4, 254, 257, 258, 900):
        text = " ".join(draw.choice(["Abc", "dé", "x y", "of"]) + str(draw.randrange(50)) for _ in range(n))
        assert simhash(text.encode()) == plain_simhash(text)


def test_groups_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "é è one")]
    for i in range(10, 70, 3):
        words = [str(draw.randrange(10 ** 6)) for _ in range(draw.choice([5, 80, 400]))]
        rows.append((i, " ".join(words)))
        rows.append((i + 1, "\n".join(words).upper()))
        words[draw.randrange(len(words))] = "changed"
        rows.append((i + 2, " ".join(words)))
    docs = spark.createDataFrame([(t, i, "kept") for i, t in rows], "text string, doc_id long, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    want = brute_groups(rows)
    assert got == want
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_links_lose_no_pair(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(150)}
    for v in list(values):
        for flips in (1, 2, 3):
            values.add(v ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.u, r.v) for r in fingerprint_links(df).collect()}
    mask = (1 << 64) - 1
    want = {(a, b) for a in signed for b in signed if a < b and ((a & mask) ^ (b & mask)).bit_count() <= 2}
    assert got == want


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "other words here now")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id is None, r.component_id) for r in near_duplicate_groups(docs).collect()
                 if r.component_id is not None)
    assert got == [(False, 1), (False, 1), (True, 1)]
    kept = keep_one_per_group(docs).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d"), (None, "other words here now")]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "other words here now"), (2, "other words here now"), (3, None)],
                                 "doc_id long, text string")
    kept = keep_one_per_group(docs).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d"), (1, "other words here now"), (3, None)]
