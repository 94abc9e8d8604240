"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text is treated as
an empty string, texts are not truncated, duplicate rows and null ids each get their own result, empty input produces
empty output, and an output column overwrites any input column of the same name.

Nothing else in the library imports this package.
"""
