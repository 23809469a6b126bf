"""Fault injection helpers for crashing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Crash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crashing(target: type, method_name: str, *, before_call: int) -> Iterator[None]:
    """Patch a method so call number ``before_call`` raises :class:`Crash` instead."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == before_call:
            raise Crash
        return original(*args, **kwargs)

    with patch.object(target, method_name, wrapper):
        yield
