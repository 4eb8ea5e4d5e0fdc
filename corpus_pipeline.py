"""From raw documents to training sequences in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the one
before it kept; its result is written and read again before the next begins.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.line_labels import keep_content, train_line_model
from tessera.llm.mixing import mix_documents
from tessera.llm.near_duplicates import keep_one_per_group
from tessera.llm.packing import packing_layout
from tessera.llm.surrogates import replace_personal_data
from tessera.llm.words import stored
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate."""
    model = train_line_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return keep_content(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates.

    Set CORPUS_KEY in the environment to a secret to get the same surrogates in every run;
    without it a key is drawn that nobody can guess.
    """
    return replace_personal_data(docs, os.environ.get("CORPUS_KEY") or secrets.token_hex(32))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its target weight."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 1024 tokens."""
    return packing_layout(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
