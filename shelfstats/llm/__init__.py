"""Text corpus preparation for language model training: scoring, deduplication, mixing, packing and archiving.

The rest of the library does not depend on this package.
"""
