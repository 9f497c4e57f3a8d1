"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and a
thin job of ``(spark, data_dir)`` that applies it to whole tables.
"""
