"""Sorted, sharded WARC archives of web pages. The entry points are ``writing`` and ``reading``."""
