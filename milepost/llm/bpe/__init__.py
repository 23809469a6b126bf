"""Byte-level BPE using speculative tokenization and verification. The entry point is ``codec``."""
