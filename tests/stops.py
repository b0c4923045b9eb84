"""Helpers for injecting job failures and checking which data files were rewritten."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


@contextmanager
def crash_after(owner: object, function: str, calls: int = 1) -> Iterator[None]:
    """Patch a function to raise after its `calls`-th call and assert that the block fails."""
    original = getattr(owner, function)
    counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def list_data_files(
    directory: Path | str, pattern: str = "year=*/month=*/part-*"
) -> set[Path]:
    """List data files. Spark never reuses file names, so an unchanged name means no rewrite."""
    return set(Path(directory).glob(pattern))
