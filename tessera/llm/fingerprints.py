"""Document fingerprints that notice moved text: Order MinHash.

The k-mers of a text are runs of its words, numbered by occurrence so that repeats
count. Their hashes are dealt to bins by their leading bits. In every bin the two
smallest are selected, put back into the order in which they stand in the text and
hashed as a pair. Two texts agree in a bin only if they share both k-mers in the same
order, so the share of agreeing bins falls with edit distance, not just with the
words in common.

All steps are column expressions on one row at a time; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import WORD

BIN_BITS = 5
PLACE_BITS = 28  # a text has fewer words than 2 to this power


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text_col: str, name: str, kmer_words: int = 2) -> DataFrame:
    """Add ``name``: an array of at most 32 longs, bin number above a 32-bit hash.

    Equal texts have equal fingerprints. Texts without a word (null too) have an empty
    one. A k-mer at the end of a text may be shorter.
    """
    step = [f"_{name}_{i}" for i in range(4)]
    place = (1 << PLACE_BITS) - 1

    def placed(hashed: Column, at: Column) -> Column:
        """A hash that carries a word position in its last bits."""
        return hashed.bitwiseAND(F.lit(~place)).bitwiseOR(at.cast("long"))

    def gram(word: Column, i: Column) -> Column:
        following = [F.get(F.col(step[0]), i + k) for k in range(1, kmer_words)]
        return placed(F.xxhash64(word, *following), i)

    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0))
    df = df.withColumn(step[0], words)
    df = df.withColumn(step[1], F.sort_array(F.transform(step[0], gram)))
    grams, n = F.col(step[1]), F.size(step[1])

    def begins(x: Column, i: Column) -> Column:
        before = F.get(grams, i - 1)
        return (i == 0) | (F.shiftright(before, PLACE_BITS) != F.shiftright(x, PLACE_BITS))

    # Where each run of equal k-mers begins; most runs have one member.
    numbers = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn(step[2], F.filter(numbers, lambda i: begins(F.get(grams, i), i)))

    def numbered(start: Column, run: Column) -> Column:
        end = F.coalesce(F.get(F.col(step[2]), run + 1), n) - 1
        return F.transform(F.sequence(start, end), lambda i: placed(
            F.xxhash64(F.shiftright(F.get(grams, i), PLACE_BITS), i - start), F.get(grams, i).bitwiseAND(F.lit(place))))

    df = df.withColumn(step[3], F.sort_array(F.flatten(F.transform(step[2], numbered))))
    hashes = F.col(step[3])

    def pair(x: Column, i: Column) -> Column:
        after = F.get(hashes, i + 1)
        other = F.when(_bin(after) == _bin(x), after)
        in_order = x.bitwiseAND(F.lit(place)) < other.bitwiseAND(F.lit(place))
        a, b = F.shiftright(x, PLACE_BITS), F.shiftright(other, PLACE_BITS)
        both = F.when(in_order, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        return F.shiftleft(_bin(x), 32).bitwiseOR(F.shiftrightunsigned(both, 32))

    smallest = F.transform(hashes, lambda x, i: F.when(
        (i == 0) | (_bin(F.get(hashes, i - 1)) != _bin(x)), pair(x, i)))
    return df.withColumn(name, F.array_compact(smallest)).drop(*step)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins, of those that either fingerprint fills, in which both agree; 1 for two empty ones."""
    filled = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda x: F.shiftright(x, 32))))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, ten digits a bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")
