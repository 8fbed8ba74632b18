"""Executors need not have the package installed."""

from __future__ import annotations

import os
import subprocess
import sys

import opulens

#: Runs in a folder of its own, so that only the driver finds the package.  The
#: texts, tokens and labels are made up.
SCRIPT = """
import base64, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from opulens.llm.bpe import encode_texts
from opulens.llm.dialogue_repair import diagnose
from opulens.llm.prefix_trie import prefix_trie
from opulens.llm.toxicity import score_toxicity, train_toxicity

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

def importable(batches):
    import importlib.util
    yield from (b.assign(id=int(importlib.util.find_spec("opulens") is not None)) for b in batches)

assert spark.range(1).mapInPandas(importable, "id long").first()[0] == 0
with open("ranks", "wb") as f:
    f.writelines(base64.b64encode(bytes([i])) + b" %d\\n" % i for i in range(256))
docs = spark.createDataFrame([(i, "you vile grubnak" if i % 2 else "good day to you") for i in range(40)], "doc_id long, text string")
labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
assert encode_texts(docs, "file://" + sys.argv[2] + "/ranks").where("n_tokens = length(decoded)").count() == 40
assert score_toxicity(docs, train_toxicity(docs, labels)).where("toxicity >= 0.5").count() == 20
turns = docs.selectExpr("doc_id as conv_id", "0 as turn", "'user' as role", "text")
assert diagnose(turns).count() == 40 and prefix_trie(turns).count() == 3
print("done")
"""


def test_operators_run_without_the_package_on_executors(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(os.path.abspath(opulens.__file__)))
    (tmp_path / "run.py").write_text(SCRIPT)
    run = subprocess.run([sys.executable, "run.py", root, str(tmp_path)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert run.stdout.strip().endswith("done"), run.stderr[-3000:]
