"""Feature stages of the duration models, as Spark ML estimators and transformers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.functions.calendar import CYCLICAL_COLUMNS

#: Numeric inputs of the batch job's feature vector, in order.
JOB_NUMERIC = ["start_station_lat", "start_station_long", *CYCLICAL_COLUMNS]


def member_indexer(handle_invalid: str = "error") -> StringIndexer:
    """Member type to index, most frequent first (ties alphabetical)."""
    return StringIndexer(
        inputCol="member_type", outputCol="member_idx",
        stringOrderType="frequencyDesc", handleInvalid=handle_invalid,
    )


class CategoryIndicators(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Indicator vector of a category, most frequent level first, last level dropped.

    Levels are learned on the fitting rows (ties in frequency broken by text).
    A value that is not a learned level, or null, gives all zeros like the
    dropped level; with ``strict`` it fails the job instead.  The vector is
    built from column comparisons, so transforming stays JVM-side.
    """

    strict = Param(Params._dummy(), "strict", "fail on unseen levels", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, strict=False):
        super().__init__()
        self._setDefault(strict=False)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryIndicatorsModel":
        c = self.getInputCol()
        # One row per distinct level: the vocabulary of a category.
        counts = dataset.filter(F.col(c).isNotNull()).groupBy(c).count().collect()
        labels = [r[c] for r in sorted(counts, key=lambda r: (-r["count"], r[c]))]
        return CategoryIndicatorsModel(
            inputCol=c, outputCol=self.getOutputCol(), labels=labels, strict=self.getOrDefault(self.strict)
        )


class CategoryIndicatorsModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    labels = Param(Params._dummy(), "labels", "levels, most frequent first", typeConverter=TypeConverters.toListString)
    strict = Param(Params._dummy(), "strict", "fail on unseen levels", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, labels=None, strict=False):
        super().__init__()
        self._setDefault(strict=False)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        c = F.col(self.getInputCol())
        labels = self.getOrDefault(self.labels)
        entries = [F.when(c == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)) for lv in labels[:-1]]
        arr = F.array(*entries) if entries else F.array().cast("array<double>")
        vec = array_to_vector(arr)
        if self.getOrDefault(self.strict):
            vec = F.when(c.isin(labels), vec).otherwise(
                F.raise_error(F.concat(F.lit("level unseen in training: "), F.coalesce(c, F.lit("NULL"))))
            )
        return dataset.withColumn(self.getOutputCol(), vec)


def member_indicators(strict: bool = False) -> CategoryIndicators:
    """Member-type indicators, most frequent first, last level dropped."""
    return CategoryIndicators(inputCol="member_type", outputCol="member_vec", strict=strict)


def job_assembler(numeric: Sequence[str] = JOB_NUMERIC) -> VectorAssembler:
    """Coordinates, ten cyclical values and member indicators into ``features``."""
    return VectorAssembler(inputCols=[*numeric, "member_vec"], outputCol="features", handleInvalid="error")


def sd_scaler() -> StandardScaler:
    """Divide by the sample standard deviation of training rows, no centring."""
    return StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True)


def job_feature_pipeline(strict: bool = False) -> Pipeline:
    """Encoding, assembly and scaling of the batch job, fitted on training rows.

    A member type unseen in training (a rare spelling that falls in a test
    or validation fold only) gets the all-zero indicator of the dropped
    level unless ``strict``.
    """
    return Pipeline(stages=[member_indicators(strict), job_assembler(), sd_scaler()])


def frozen_dummies(input_col: str, output_col: str) -> Pipeline:
    """Dummy vector over the training vocabulary in code-point order.

    Unseen and null values map to the extra index, which the dropped last
    level turns into all zeros, so columns never shift.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol=input_col, outputCol=f"{output_col}_idx",
                          stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{output_col}_idx"], outputCols=[output_col], dropLast=True),
        ]
    )


def feature_names(model: PipelineModel, numeric: Sequence[str] = JOB_NUMERIC) -> list[str]:
    """Names of the assembled features: numeric columns then ``member_type_{level}``."""
    stage = next(s for s in model.stages if isinstance(s, CategoryIndicatorsModel))
    levels = stage.getOrDefault(stage.labels)
    return [*numeric, *[f"member_type_{lv}" for lv in levels[:-1]]]


# --------------------------------------------------------------------------- z-scores


class ZScore(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and divide by the population standard deviation (constant gives 0).

    Fitting is one aggregation; the fitted means and deviations are applied as
    column expressions, so transforming stays in whole-stage codegen.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ZScoreModel":
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = dataset.agg(*aggs).first()
        model = ZScoreModel(
            inputCols=cols, outputCols=self.getOutputCols(),
            means=[float(row[f"m_{c}"]) for c in cols], sds=[float(row[f"s_{c}"]) for c in cols],
        )
        return model


class ZScoreModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    sds = Param(Params._dummy(), "sds", "population standard deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, sds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = {}
        for c, o, m, s in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.means),
                              self.getOrDefault(self.sds)):
            out[o] = F.lit(0.0) if s == 0 else (F.col(c) - F.lit(m)) / F.lit(s)
        return dataset.withColumns(out)
