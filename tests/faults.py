"""Inject a failure at a chosen step of a job to simulate node loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def stopped_at(owner: object, name: str, call_nb: int = 1) -> Iterator[None]:
    """Fail the ``call_nb``-th call to ``owner.name`` and assert that the failure propagates."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == call_nb:
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(owner, name, fail_or_delegate)
        yield
