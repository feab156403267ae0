"""Preparation of text corpora for language-model training: filtering, deduplication, decontamination, extraction, tokens."""
