"""Packed sequences give the documents back, and lengths pack close to the lower bound."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import packed_sequences, packing_layout, plan_sequences
from tessera.llm.tokens import TextEncoder
from tessera.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "a", "two words", " leading", "trailing ", "double  space", "line\nbreak", "line \n break",
         "x y z  w", "it's we'll 'S", "<|endoftext|> inside <|endoftext|>", "日本語 текст ñ é 🙂", "\n\n\n",
         "tab\tand\r\nreturn", "a" * 3000, "word " * 2500]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer(spark, sf_dir, reference):
    texts = [r.text for r in read_table(spark, sf_dir, "documents").select("text").collect()][::7] + TEXTS
    encode = TextEncoder(FOLDER, remembered=50).encode
    for text in texts:
        want = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == want, text


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_once(seed):
    draw = random.Random(seed)
    size = [16, 64, 1024][seed % 3]
    counts = Counter(draw.randint(1, size) if draw.random() < .7 else 1 for _ in range(draw.choice([3, 200, 5000])))
    filled, used = defaultdict(list), Counter()
    for length, first, copies, sequences, sequence, at in plan_sequences(counts, size):
        assert first == used[length]
        used[length] += copies * sequences
        for s in range(sequences):
            filled[sequence + s] += [(at + i * length, length) for i in range(copies)]
    assert used == counts
    for parts in filled.values():
        end = 0
        for at, length in sorted(parts):
            assert at == end
            end += length
        assert end <= size
    total = sum(n * k for n, k in counts.items())
    assert len(filled) <= max(-(-total // size) * 1.02 + 2, sum(k for n, k in counts.items() if 2 * n > size))


def test_sequences_round_trip(spark, reference):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "a"), (None, "no id"), (3, "other text")]
    docs = spark.createDataFrame([(t, 1, i) for i, t in rows], "text string, length int, doc_id long")
    layout = packing_layout(docs, FOLDER).collect()
    want = Counter()
    for doc, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        want[(doc, len(ids), zlib.crc32(np.array(ids[:len(ids) % 1024 or 1024], "<u4").tobytes()))] += 1
    got = Counter((r.doc_id, sum(x.length for x in layout if x.doc_id == r.doc_id), r.ids_crc32)
                  for r in layout if r.piece == 0 and r.doc_id != 3)
    assert got == Counter({k: n for k, n in want.items() if k[0] != 3})
    sequences = {r.sequence_id: r.ids for r in packed_sequences(docs, FOLDER).collect()}
    assert sum(map(len, sequences.values())) == sum(k[1] * n for k, n in want.items())
    assert max(map(len, sequences.values())) <= 1024
    for r in layout:
        part = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
    assert packing_layout(docs.limit(0), FOLDER).count() == 0
