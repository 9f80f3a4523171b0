"""Text corpus preparation for language-model training: filtering, deduplication, scoring and mixing.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. They select only the columns
they need, so extra columns never cause name collisions, and they process each text without truncation. Empty input
produces empty output. Nothing else in the library depends on this package.
"""
