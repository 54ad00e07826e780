"""Operators that clean, judge, mix and shard a text corpus for language-model training.

Every operator takes a ``documents`` table (``doc_id``, ``text``, ``source``, and
any further columns) and returns a DataFrame; ``queries`` applies each of them to
a folder of tables.
"""
