"""Preparing text corpora for language-model training on Spark.

Each module holds one operator on DataFrames: cleaning, de-duplicating,
decontaminating, tokenising, scoring and searching documents, reading and
writing web archives, and formatting conversations. ``queries`` applies them to
whole tables of a data folder.
"""
