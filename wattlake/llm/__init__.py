"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames of any columns; ``queries``
applies them to the tables of a folder.
"""
