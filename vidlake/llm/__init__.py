"""Prepare training data from a text corpus: filtering, deduplication, token counts and layout.

Documents are rows with an integer ``doc_id`` and a ``text``. Extra columns, regardless of their
names, are ignored by reporting operators and passed through unchanged by filtering operators.
"""
