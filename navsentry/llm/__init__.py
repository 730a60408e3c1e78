"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator and takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing outside this package imports it.
"""
