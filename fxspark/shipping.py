"""Serialization support for running Python tasks on executors without this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions are serialized with each task."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
