"""From raw documents to token ids, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes each result as Parquet and hands the written table to the next stage.
The last stage returns token ids; the others return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.llm.bpe import encode_texts
from opulens.llm.jobs import TOXIC_FROM, document_levels, table, vocabulary_file
from opulens.llm.mixing import mix_sources
from opulens.llm.simhash import keep_one_of_each_group
from opulens.llm.toxicity import score_toxicity, train_toxicity
from opulens.sources.storage import write_job_table

#: What the toxicity stage adds, and drops again.
SCORES = ["toxicity", "toxic_spans"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that the toxicity model rejects.  Missing and empty
    texts have no toxic word and stay."""
    model = train_toxicity(docs, table(spark, data_dir, "labels"))
    # Columns named like the scores keep their own values.
    held = docs.withColumnsRenamed({c: f"__own_{c}" for c in SCORES})
    kept = score_toxicity(held, model).where(F.col("toxicity") < TOXIC_FROM)
    return kept.drop(*SCORES).withColumnsRenamed({f"__own_{c}": c for c in SCORES}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group.  Texts without words, missing
    ones included, are one group."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once.  Small domains, languages and sources are
    repeated, so that large ones weigh a little less than their size.  A missing
    text counts as one token."""
    return mix_sources(docs, document_levels(), temperature=0.9)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; a missing or empty text has none."""
    return encode_texts(docs, vocabulary_file(), keep=["doc_id", "lang", "source"]).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_job_table(stage(spark, docs, data_dir), "corpus_" + name.replace(" ", "_"))
    return docs
