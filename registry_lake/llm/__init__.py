"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; ``queries`` applies
them to a folder of tables.  The operators need nothing from the registry
packages but the session helpers and the graph operator.
"""
