"""The package works on executors that do not have it, and work folders are shared ones."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from paddock import session
from paddock.sources import pages


def test_functions_unpickle_where_the_package_is_missing(tmp_path):
    blob = tmp_path / "function.pkl"
    blob.write_bytes(cloudpickle.dumps(pages._decode_one))
    code = f"import pickle; f = pickle.load(open({str(blob)!r}, 'rb')); print(f(None, None) is not None)"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert out.stdout.strip().endswith("True"), out.stderr


def test_a_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())
