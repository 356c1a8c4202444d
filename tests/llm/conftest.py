import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def scaled_down(settings, monkeypatch):
    """Lower thresholds so tiny corpora get multi-task shuffles and tests with many blocks use the large-scale plans."""
    monkeypatch.setattr("shelfmargin.llm.parcels.MAX_DIRECT", 20)
    monkeypatch.setattr("shelfmargin.llm.corpus.GROUPS_PER_TASK", 10)
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail if a task references library modules not serialized with it, since executors may not have them installed."""
    dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = dumps(serializer, task)
        if match := re.search(rb"shelfmargin\.(operators|sources)\.\w+", pickled):
            raise ImportError(f"A task needs {match[0].decode()}")
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
