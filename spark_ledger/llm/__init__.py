"""Operators for preparing large text corpora: shuffling into shards, quality
scoring, duplicate removal, decontamination, tokenizing and redaction.

Every operator takes and returns DataFrames; the ``*_table`` functions beside
them apply one to the tables of a folder.
"""
