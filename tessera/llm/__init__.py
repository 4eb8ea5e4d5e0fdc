"""Preparing text corpora for language-model training: filtering, de-duplication,
privacy, language and quality models, source mixing and sequence packing."""
