"""Readers and writers for recorded tables, text files, stored tables and scratch storage."""
