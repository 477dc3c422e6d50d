"""Operators that prepare text collections for language-model training.

Each module holds one operator with its own general interface and one ready-made report: a
function of (spark, tables_dir) that applies the operator to a whole table of the folder.
"""
