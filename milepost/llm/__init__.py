"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archiving.

Nothing else in the library depends on this package.
"""
