from __future__ import annotations

import inspect

import pytest
from pyspark.cloudpickle import CloudPickler


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Fail any test whose tasks would need to import `firmscore` on the executors."""
    original_reducer = CloudPickler.reducer_override

    def require_pickle_by_value(pickler, obj):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and (
            inspect.isclass(obj) or inspect.isfunction(obj)
        ):
            assert not obj.__module__.startswith("firmscore"), f"{obj} is sent by name"
        return reduced

    monkeypatch.setattr(CloudPickler, "reducer_override", require_pickle_by_value)
