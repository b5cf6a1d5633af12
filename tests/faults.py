"""Fault injection for failing a job at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def failing(
    target_class: type,
    method_name: str,
    when: Callable[..., bool] = lambda *_: True,
    late: bool = False,
) -> Iterator[None]:
    """Expect the block to raise a fault injected before a method runs, or just after it if ``late`` is set."""
    original = getattr(target_class, method_name)

    def inject_fault(*args):
        if not when(*args):
            return original(*args)
        if late:
            original(*args)
        raise OSError("injected fault")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected fault"
    ):
        patch.setattr(target_class, method_name, inject_fault)
        yield
