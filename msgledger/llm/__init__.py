"""Operators that prepare a text corpus for training language models.

A *documents* table has an integer ``doc_id`` and a ``text`` column; some operators also read
``lang`` or ``source``. Unless documented otherwise, null text is treated as empty, text is not
truncated, empty input produces empty output, and extra columns are ignored regardless of name.
Operators that filter or edit documents pass those extra columns through unchanged.
"""
