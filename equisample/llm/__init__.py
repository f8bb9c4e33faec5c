"""Operators that prepare text, web and vector data for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to a folder of tables. Nothing outside this package imports it.
"""
