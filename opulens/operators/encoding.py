"""Sorted-vocabulary category codes as a ``pyspark.ml`` Estimator and Model.

The vocabulary of each column is its distinct values, null read as the string
'nan', in binary (code point) order; a value's code is its 0-based position,
and values not in the vocabulary get -1.  Unlike ``StringIndexer``, codes
follow sort order and unseen values do not get the next free code.

The vocabulary stays a DataFrame ``(column, value, code)``: it is fitted with a
distinct and the ordered prefix over distinct values, applied by joins that never
gather a frequent value's rows, and saved as Parquet inside the model folder.
"""

from __future__ import annotations

import json
import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opulens.operators.lookup import join_groups, text_bytes
from opulens.operators.ordered import with_prefix
from opulens.sources.storage import materialize

NULL_TOKEN = "nan"
UNSEEN_CODE = -1


def fit_vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, code): per column, distinct values in binary order.

    Codes are ranks from the ordered prefix over the distinct values, so even a
    column with very many distinct values is ranked across many tasks."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)).alias("value")) for c in cols])
        ).alias("__cv")
    ).select("__cv.column", "__cv.value")
    distinct = stacked.distinct().withColumn("__one", F.lit(1))
    ranked = with_prefix(distinct, ["column"], "value", ["__one"])
    return ranked.select("column", "value", F.col("__one_before").cast("int").alias("code"))


def apply_vocabulary(df: DataFrame, vocabulary: DataFrame, cols: list[str], out_cols: list[str], dtype: str = "double") -> DataFrame:
    """Add one code column per input column; unseen values get -1."""
    out, size = df, text_bytes(vocabulary)
    for c, o in zip(cols, out_cols):
        v = vocabulary.where(F.col("column") == c).select(F.col("value").alias("__value"), F.col("code").alias("__code"))
        keyed = out.withColumn("__value", F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)))
        out = join_groups(keyed, v, ["__value"], "left", size=size)
        out = out.withColumn(o, F.coalesce(F.col("__code"), F.lit(UNSEEN_CODE)).cast(dtype)).drop("__value", "__code")
    return out


class _EncoderParams(HasInputCols):
    outputCols = Param(Params._dummy(), "outputCols", "code column names", typeConverter=TypeConverters.toListString)
    codeType = Param(Params._dummy(), "codeType", "type of the code columns", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(codeType="double")

    def out_cols(self) -> list[str]:
        if self.isDefined(self.outputCols):
            return self.getOrDefault(self.outputCols)
        return [f"{c}_enc" for c in self.getOrDefault(self.inputCols)]


class CategoryEncoder(Estimator, _EncoderParams, MLWritable, MLReadable):
    """Learns the sorted vocabulary of each input column."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None, codeType: str = "double"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        cols = self.getOrDefault(self.inputCols)
        missing = [c for c in cols if c not in dataset.columns]
        if missing:
            raise ValueError(f"columns {missing} are not in the table")
        # Checkpointed: every transform joins the vocabulary once per column.
        model = CategoryEncoderModel(materialize(fit_vocabulary(dataset, cols)))
        return self._copyValues(model)

    def write(self) -> MLWriter:
        return _ParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ParamsReader(cls)


class CategoryEncoderModel(Model, _EncoderParams, MLWritable, MLReadable):
    """Applies a fitted vocabulary; unseen values get -1."""

    def __init__(self, vocabulary: DataFrame | None = None):
        super().__init__()
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.vocabulary is None:
            raise RuntimeError("the encoder has not been fitted")
        cols = self.getOrDefault(self.inputCols)
        return apply_vocabulary(dataset, self.vocabulary, cols, self.out_cols(), self.getOrDefault(self.codeType))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


def _params_json(instance: Params) -> str:
    values = {p.name: instance.getOrDefault(p) for p in instance.params if instance.isDefined(p)}
    return json.dumps({"class": f"{type(instance).__module__}.{type(instance).__name__}", "uid": instance.uid, "params": values})


class _ParamsWriter(MLWriter):
    def __init__(self, instance: Params):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        spark.createDataFrame([(_params_json(self.instance),)], "json string").write.mode("errorifexists").text(
            os.path.join(path, "metadata")
        )


class _ModelWriter(_ParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.write.mode("errorifexists").parquet(os.path.join(path, "vocabulary"))


def _read_params(spark: SparkSession, path: str) -> dict:
    line = spark.read.text(os.path.join(path, "metadata")).first()[0]
    return json.loads(line)


class _ParamsReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        meta = _read_params(self.sparkSession, path)
        inst = self.cls()
        inst._resetUid(meta["uid"])
        inst._set(**meta["params"])
        return inst


class _ModelReader(_ParamsReader):
    def load(self, path: str):
        inst = super().load(path)
        inst.vocabulary = self.sparkSession.read.parquet(os.path.join(path, "vocabulary"))
        return inst


def label_encode(df: DataFrame, cols: list[str], dtype: str = "int") -> DataFrame:
    """Whole-table codes: vocabulary fitted and applied on the same rows."""
    model = CategoryEncoder(inputCols=cols, codeType=dtype).fit(df)
    return model.transform(df)
