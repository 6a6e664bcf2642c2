"""Jobs that don't need each other's results run at the same time."""

import threading

import pytest
from marketlake.session import at_once


def _meeting(monkeypatch, module, name, number, when=lambda *args: True):
    """Let each call of a function wait until ``number`` of them have begun."""
    call, together = getattr(module, name), threading.Barrier(number, timeout=60)

    def waits(*args, **more):
        if when(*args):
            together.wait()
        return call(*args, **more)
    monkeypatch.setattr(module, name, waits)


def test_an_error_is_raised_once_all_jobs_have_ended():
    ended = []
    with pytest.raises(ZeroDivisionError):
        at_once(lambda: 1 / 0, lambda: ended.append(1))
    assert ended == [1]
    assert at_once(lambda: 1, lambda: 2) == [1, 2]
