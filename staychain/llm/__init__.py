"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general interface and a ``run_<name>``
function that applies it to a folder of tables. Helpers shared by several
operators are in ``tables``, ``hashing``, ``edits`` and ``components``.
"""
