"""Fault injection for simulating a job crash at a chosen point."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(
    target: object, method_name: str, fail_on_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject an error just before or after a method's nth call, and assert the block raises it."""
    original_method = getattr(target, method_name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != fail_on_call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(target, method_name, inject_failure)
        yield
