"""Text corpus preparation for model training: cleaning, deduplication, mixing and encoding.

Nothing else in the library imports this subpackage.
"""
