"""Tests that executors can load the Python helpers without having the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tallymark.operators import bootstrap, similarity, themes
from tallymark.sources import text_files
from tallymark.streaming import job

LOAD_WITHOUT_PACKAGE = """
import pickle, sys
sys.modules["tallymark"] = None
pickle.load(sys.stdin.buffer)
"""


def test_helpers_are_pickled_by_value():
    helpers = [
        bootstrap._resample,
        job._deduplicate_batches,
        similarity._multiply_tile,
        text_files._write_files,
        themes._refit_block,
        themes._build_shard_replies,
    ]
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=cloudpickle.dumps(helpers), check=True, timeout=120)
