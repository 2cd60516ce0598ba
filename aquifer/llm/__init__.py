"""Corpus preparation for language-model training: cleaning, deduplication, decontamination and token files."""
