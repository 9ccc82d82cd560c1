"""Corpus preparation for language-model training. Nothing else in the library depends on it.

A documents table has an integer `doc_id` and a string `text`. Unless an operator says otherwise,
null text is treated as empty, rows are processed independently (including duplicates and rows with
null ids), extra columns pass through, output columns overwrite input columns of the same name, and
empty input produces empty output with the same columns.
"""
