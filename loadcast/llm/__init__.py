"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
treat null text as empty, process texts without truncation, and return empty output for empty input.
Other columns are ignored by reports and passed through by filters, regardless of their names.
Nothing else in the library depends on this package.
"""
