"""Preparing text corpora for language-model training: deduplication of vectors,
documents, passages and lines, language identification, licence and personal-data
scans, benchmark decontamination and source mixing."""
