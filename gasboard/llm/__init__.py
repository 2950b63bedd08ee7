"""Operators that prepare a text corpus for training language models.

Document operators read only the ``doc_id`` and ``text`` columns, so extra columns cannot cause
name conflicts. Null text is treated as empty, and text is never truncated. Each operator's
docstring describes how it handles null ids, duplicate rows and empty tables.
"""
