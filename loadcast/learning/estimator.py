"""Spark ML estimator for the regressor, for use with `Pipeline`, `CrossValidator` and evaluators."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasSeed,
    HasSolver,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from loadcast.learning.averaging import Schedule
from loadcast.learning.descent import Optimizer
from loadcast.learning.fitting import fit_on_all
from loadcast.learning.model import Model
from loadcast.learning.network import FeedForward
from loadcast.learning.shards import Sharding
from loadcast.operators.scaling import ScalingParams
from loadcast.schemas import CPU_LABEL, FEATURES


def _param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _NetworkParams(
    HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    layers = _param(
        "layers", "units of each layer, ending in 1", TypeConverters.toListInt
    )
    activation = _param("activation", "relu or sigmoid", TypeConverters.toString)

    def _network(self, dropout: tuple[float, ...] = (), l2: float = 0.0) -> FeedForward:
        units = tuple(self.getOrDefault("layers"))
        activation = self.getOrDefault("activation")
        return FeedForward(len(self.getInputCols()), units, activation, dropout, l2)


class _TrainingParams(
    HasLabelCol, HasMaxIter, HasStepSize, HasSolver, HasRegParam, HasSeed
):
    dropout = _param(
        "dropout", "share of units dropped, per layer", TypeConverters.toListFloat
    )
    batchSize = _param("batchSize", "rows per update", TypeConverters.toInt)


class NetworkRegressor(ml.Estimator, _NetworkParams, _TrainingParams):
    """Scales the inputs and fits a feed-forward network on all rows with a non-missing label.

    `maxIter` is the number of epochs, `solver` the optimizer and `regParam` the L2 weight.
    """

    def __init__(self, **params: Any) -> None:
        super().__init__()
        network = FeedForward(len(FEATURES))
        schedule = Schedule()
        self._setDefault(
            inputCols=list(FEATURES),
            labelCol=CPU_LABEL,
            layers=list(network.units),
            activation=network.activation,
            dropout=list(network.dropout),
            regParam=network.l2,
            maxIter=schedule.epochs,
            solver=schedule.optimizer.method,
            stepSize=schedule.optimizer.rate,
            batchSize=schedule.sharding.batch_size,
            seed=schedule.seed,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NetworkRegressionModel:
        schedule = Schedule(
            self.getMaxIter(),
            Optimizer(self.getSolver(), self.getStepSize()),
            Sharding(batch_size=self.getOrDefault("batchSize")),
            seed=self.getSeed(),
        )
        network = self._network(tuple(self.getOrDefault("dropout")), self.getRegParam())
        model = fit_on_all(
            dataset, self.getInputCols(), self.getLabelCol(), network, schedule
        )
        fitted = NetworkRegressionModel(
            divisors=model.scaling.divisors, weights=model.parameters
        )
        return self._copyValues(fitted)


class NetworkRegressionModel(ml.Model, _NetworkParams):
    """Model fitted by `NetworkRegressor`. All state is in params, so Spark can save and load it."""

    divisors = _param(
        "divisors", "what each input is divided by", TypeConverters.toListFloat
    )
    weights = _param(
        "weights", "each layer's weights and then bias", TypeConverters.toListFloat
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaling = ScalingParams.dividing(
            self.getInputCols(), self.getOrDefault("divisors")
        )
        output_col = self.getPredictionCol()
        parameters = np.array(self.getOrDefault("weights"))
        model = Model(self.uid, output_col, scaling, self._network(), parameters)
        return model.transform(dataset, output_col)
