"""Text corpus preparation for language model training: deduplication, filtering and packing.

Operators take a DataFrame with `doc_id` and `text` columns. See `README.md` in this package.
"""
