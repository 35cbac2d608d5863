import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "transfer_risk"
        ), f"an executor would have to import {module}.{name}"
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def executors_lack_the_library(monkeypatch):
    """Fail any test that serialises a function requiring this library to be installed on the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, value):
        payload = original_dumps(serializer, value)
        # Skip broadcast handles: a large function is pickled, and so checked, before it is broadcast.
        if not isinstance(value, Broadcast):
            ExecutorUnpickler(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
