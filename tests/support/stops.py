"""Fault injection that simulates a driver crash just before or just after any of a job's manifest commits."""

from contextlib import contextmanager, suppress
from itertools import count
from unittest.mock import patch

from catalogflow import files


class SimulatedCrash(BaseException):
    """Extends BaseException so that `except Exception` cleanup handlers do not run."""


@contextmanager
def stop_at(step, only_under=""):
    """Crash at the zero-based `step` (two per manifest). Yield a list that stays empty if the step is never reached."""
    step_counter = count()
    original_create = files.create_exclusively
    reached_steps = []

    def maybe_crash(path):
        if only_under in path and next(step_counter) >= step:
            reached_steps.append(step)
            raise SimulatedCrash

    def create_with_crash_points(spark, path, text):
        maybe_crash(path)
        created = original_create(spark, path, text)
        maybe_crash(path)
        return created

    with patch.object(files, "create_exclusively", create_with_crash_points), suppress(
        SimulatedCrash
    ):
        yield reached_steps
