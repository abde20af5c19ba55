"""Functions that run in Python workers must travel whole: an executor need not have this package."""

import os
import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from sitesift.llm import packing, pseudonyms

RUN = """
import sys, importlib.util, pickle
assert importlib.util.find_spec("sitesift") is None
function, batch = pickle.loads(sys.stdin.buffer.read())
print(sum(b.num_rows for b in function(iter([batch]))))
"""


def rows_elsewhere(function, batch):
    """How many rows the function gives in an interpreter that cannot import this package."""
    # -I leaves out the working directory and PYTHONPATH
    done = subprocess.run([sys.executable, "-I", "-c", RUN], input=cloudpickle.dumps((function, batch)), capture_output=True, cwd="/", check=False)
    assert done.returncode == 0, done.stderr.decode()
    return int(done.stdout)


def test_packing_and_pseudonyms_without_the_package():
    # made-up texts; the long white space takes the way around the faster encoder
    texts = ["Born 12/25/1980, call +49 170 1234567 or a@example.org", "a" + " " * 1_100_000 + "b"]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(texts)], ["doc_id", "text"])
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert rows_elsewhere(lambda batches, pieces=packing._pieces: pieces(batches, tokenizer, 1024, 0), batch) >= 2
    rows = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(texts)], ["row", "text"])
    assert rows_elsewhere(lambda batches, replaced=pseudonyms._replaced: replaced(batches, b"key", False), rows) == 2
