"""Z-scores with the population standard deviation, as a ``pyspark.ml`` stage.

MLlib's ``StandardScaler`` divides by the sample deviation; this stage divides
by the population deviation (divisor n), and a constant column scales to 0.
The fitted means and deviations are one aggregated row, kept as parameters and
saved with the model.
"""

from __future__ import annotations

import json
import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, Param, Params, TypeConverters
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(HasInputCols):
    outputCols = Param(Params._dummy(), "outputCols", "scaled column names", typeConverter=TypeConverters.toListString)

    def out_cols(self) -> list[str]:
        if self.isDefined(self.outputCols):
            return self.getOrDefault(self.outputCols)
        return [f"{c}_z" for c in self.getOrDefault(self.inputCols)]


class PopulationScaler(Estimator, _ScalerParams, MLWritable, MLReadable):
    """Learns each input column's mean and population standard deviation."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault(self.inputCols)
        row = dataset.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(cols))]
        model = PopulationScalerModel(means=means, stds=stds)
        return self._copyValues(model)

    def write(self) -> MLWriter:
        return _JsonWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _JsonReader(cls)


class PopulationScalerModel(Model, _ScalerParams, MLWritable, MLReadable):
    """(x - mean) / std per column; 0 where std is 0."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, means: list[float] | None = None, stds: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.isDefined(self.means):
            raise RuntimeError("the scaler has not been fitted")
        cols = self.getOrDefault(self.inputCols)
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        scaled = {
            o: (F.lit(0.0) if s == 0 else (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
            for c, o, m, s in zip(cols, self.out_cols(), means, stds)
        }
        # A constant column still yields null for a null input.
        scaled = {o: F.when(F.col(c).isNotNull(), e) for (o, e), c in zip(scaled.items(), cols)}
        return dataset.withColumns(scaled)

    def write(self) -> MLWriter:
        return _JsonWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _JsonReader(cls)


class _JsonWriter(MLWriter):
    def __init__(self, instance: Params):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        inst = self.instance
        values = {p.name: inst.getOrDefault(p) for p in inst.params if inst.isDefined(p)}
        meta = json.dumps({"class": f"{type(inst).__module__}.{type(inst).__name__}", "uid": inst.uid, "params": values})
        self.sparkSession.createDataFrame([(meta,)], "json string").write.mode("errorifexists").text(os.path.join(path, "metadata"))


class _JsonReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        meta = json.loads(self.sparkSession.read.text(os.path.join(path, "metadata")).first()[0])
        inst = self.cls()
        inst._resetUid(meta["uid"])
        inst._set(**meta["params"])
        return inst
