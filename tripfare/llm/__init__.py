"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: benchmark decontamination, document
fingerprints, repeated-line removal, quality scoring, source mixing, main-text
extraction from web pages, preference formatting of chats, similarity joins,
language-model scoring and removal of repeated passages. ``jobs`` applies them
to a folder of tables.
"""
