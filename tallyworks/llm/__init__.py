"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column.
IDs may be duplicated or null. Extra columns may have any name and are either ignored or passed
through. Columns added by an operator overwrite existing columns of the same name.

Nothing else in the library imports this package.
"""
