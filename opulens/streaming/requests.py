"""Structured Streaming jobs over arriving scoring requests.

Requests arrive as files in a landing folder.  Each sink is an append-only
Parquet file sink with its own checkpoint, which records committed
micro-batches.  A query stopped at any point and started again with the same
checkpoint resumes after the last committed batch: no row is lost and none is
written twice.

Validation and scoring are row-wise and keep no state.  Passing each request on
only once needs every request id ever seen; that state never expires and is
kept in RocksDB, on the executors' disks, with its changes in the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from opulens.operators.scoring import RESPONSE_COLUMNS, score_features
from opulens.operators.validation import validate_requests
from opulens.plans.requests import request_features
from opulens.sources.bundle import Bundle
from opulens.sources.tables import read_country_ref

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("finalWorth", T.DoubleType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)
VALIDATED_COLUMNS = ["request_id", "client_id", "received_at", "finalWorth", "age", "category", "country", "gender"]


def request_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Requests arriving as Parquet files, oldest file first."""
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _sink(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def start_quarantine(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Validate a request stream into two append-only sinks: ``accepted`` and
    ``quarantine`` (rejected rows with their errors)."""
    validated = validate_requests(stream, keep=VALIDATED_COLUMNS)
    acc = _sink(validated.where(F.col("accepted")), os.path.join(out_dir, "accepted"),
                os.path.join(checkpoint_dir, "accepted"), "accepted_requests", available_now)
    rej = _sink(validated.where(~F.col("accepted")), os.path.join(out_dir, "quarantine"),
                os.path.join(checkpoint_dir, "quarantine"), "quarantined_requests", available_now)
    return [acc, rej]


def start_scoring(stream: DataFrame, bundle: Bundle, country_ref: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Validate and score a request stream with a bundle loaded once: responses
    to ``responses``, rejected requests to ``quarantine``."""
    validated = validate_requests(stream, keep=VALIDATED_COLUMNS)
    accepted = validated.where(F.col("accepted")).select(*VALIDATED_COLUMNS)
    responses = score_features(bundle, request_features(accepted, country_ref, bundle.encoder)).select(
        "request_id", "received_at", *RESPONSE_COLUMNS
    )
    out = _sink(responses, os.path.join(out_dir, "responses"), os.path.join(checkpoint_dir, "responses"),
                "scored_requests", available_now)
    rej = _sink(validated.where(~F.col("accepted")), os.path.join(out_dir, "quarantine"),
                os.path.join(checkpoint_dir, "quarantine"), "quarantined_requests", available_now)
    return [out, rej]


#: A task drops repeats whenever its rows have doubled since, and are this many.
ROWS_BEFORE_DROPPING = 100_000


def _earliest(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("received_at")
    numbered = pa.table({"id": rows["request_id"], "row": pa.array(range(rows.num_rows), pa.int64())})
    return rows.take(numbered.group_by("id", use_threads=False).aggregate([("row", "min")])["row_min"])


def _first_attempts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest row of each request among a task's rows."""
    held: list[pa.Table] = []
    size = limit = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size > max(limit, ROWS_BEFORE_DROPPING):
            held = [_earliest(pa.concat_tables(held))]
            size = held[0].num_rows
            limit = 2 * size
    if held:
        yield from _earliest(pa.concat_tables(held)).to_batches()


def unique_requests(stream: DataFrame) -> DataFrame:
    """The first attempt of every request, by exact ``request_id``.

    Within a micro-batch that is the row with the earliest ``received_at``;
    attempts in later micro-batches are dropped, however late they come.  A
    task holds the distinct requests of its share of one micro-batch."""
    first = stream.repartition("request_id").mapInArrow(_first_attempts, stream.schema)
    return first.dropDuplicates(["request_id"])


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_unique(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each request once to ``out_dir``.  The number of state partitions
    is fixed by ``spark.sql.shuffle.partitions`` when the checkpoint is new."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE_CONF, None)
    conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        # A query keeps the settings that it was started with.
        return _sink(unique_requests(stream), out_dir, checkpoint_dir, "unique_requests", available_now)
    finally:
        conf.set(STATE_STORE_CONF, before) if before else conf.unset(STATE_STORE_CONF)


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    for q in queries:
        q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()


def run_unique(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Pass on the requests of every file now in the landing folder, and return
    all that were ever passed on."""
    start_unique(request_stream(spark, landing_dir, files_per_batch), out_dir, checkpoint_dir).awaitTermination()
    return spark.read.schema(REQUEST_SCHEMA).parquet(out_dir)


def run_quarantine(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file now in the landing folder (several micro-batches) and
    return the union of both sinks."""
    await_all(start_quarantine(request_stream(spark, landing_dir, files_per_batch), out_dir, checkpoint_dir))
    acc = spark.read.parquet(os.path.join(out_dir, "accepted"))
    rej = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    return acc.unionByName(rej).select(*VALIDATED_COLUMNS, "accepted", "errors")


def run_scoring(spark: SparkSession, landing_dir: str, bundle: Bundle, data_dir: str, out_dir: str,
                checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Score every file now in the landing folder and return the response sink."""
    queries = start_scoring(request_stream(spark, landing_dir, files_per_batch), bundle, read_country_ref(spark, data_dir), out_dir, checkpoint_dir)
    await_all(queries)
    return spark.read.parquet(os.path.join(out_dir, "responses"))
