"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of texts and returns a DataFrame; the
functions that read a folder of tables end each module. Texts are processed
whole. Work on characters and words runs on NumPy views of Arrow batches,
everything that relates rows to each other runs as Spark joins and groupings.
"""
