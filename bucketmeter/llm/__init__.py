"""Training data preparation for language models: filtering, deduplication, formatting, packing and search.

Operators take and return DataFrames. ``queries`` applies them to a directory of tables. Nothing else in
the library depends on this subpackage.
"""
