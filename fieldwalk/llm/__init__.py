"""Operators that turn a table of web documents into training data for language models.

Every operator takes and returns DataFrames; `jobs` applies them to a folder of tables.
"""
