"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` wires them to the stored
tables.  All of them read whole tables and whole texts and keep their
intermediate tables below ``spark.checkpoint.dir``.
"""
