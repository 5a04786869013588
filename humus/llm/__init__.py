"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames, reads whole texts and keeps its
work proportional to the corpus; `corpus_pipeline.py` chains five of them.
"""
