"""Text corpus preparation for language model training: filtering, deduplication, redaction, tokenization and search.

Operators read only the columns they require, so extra columns are safe regardless of name, and empty input produces
empty output. Texts are never truncated. Nothing else in the library depends on this package.
"""
