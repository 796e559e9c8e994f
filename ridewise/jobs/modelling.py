"""Model jobs: encodings, feature vectors, single fits and their diagnostics.

The prepared and split training table is stored once in the shared folder;
every fit then reads that table instead of re-running preparation, and a lost
executor restarts from it.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.jobs.training import prepared
from ridewise.ml import features as fe
from ridewise.ml import histogram_trees, models
from ridewise.operators.sampling import split_train_test
from ridewise.session import checkpointed, spread, stored


def split_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rides with ``split``, materialised once in the shared folder."""
    return stored(split_train_test(prepared(spark, tables_dir), 0.7, 33), "prepared_rides")


def _train(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


def _test(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test")


def scaled_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """All prepared rides with their label and ``scaled`` features, fitted on training rows."""
    data = split_prepared(spark, tables_dir)
    model = fe.job_feature_pipeline().fit(_train(data))
    scaled = model.transform(spread(data)).select("ride_id", "split", "label", "scaled")
    return checkpointed(scaled), fe.feature_names(model)


# --------------------------------------------------------------------------- encodings

def index_member_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-type indices learned on training rows, most frequent first, with counts."""
    train = _train(split_prepared(spark, tables_dir))
    indexed = fe.member_indexer().fit(train).transform(train)
    return indexed.groupBy("member_type", F.col("member_idx").cast("int").alias("idx")).agg(
        F.count("*").alias("n")
    )


def one_hot_member_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-type indicator vectors (last level dropped); unseen levels fail the job."""
    data = split_prepared(spark, tables_dir)
    model = fe.member_indicators(strict=True).fit(_train(data))
    return model.transform(data).select("ride_id", vector_to_array("member_vec").alias("member_vec"))


def aligned_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen dummies of member type x day of week; unseen or null levels give zeros."""
    data = split_prepared(spark, tables_dir)
    model = fe.frozen_dummies("member_type_and_day_of_week", "dummies").fit(_train(data))
    return model.transform(data).select("ride_id", vector_to_array("dummies").alias("dummies"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job's feature vector per prepared ride."""
    data = split_prepared(spark, tables_dir)
    model = Pipeline(stages=[fe.member_indicators(strict=True), fe.job_assembler()]).fit(_train(data))
    return model.transform(data).select("ride_id", vector_to_array("features").alias("features"))


def scale_features_by_sd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors divided by training standard deviations, not centred."""
    scaled, _ = scaled_table(spark, tables_dir)
    return scaled.select("ride_id", vector_to_array("scaled").alias("scaled"))


# --------------------------------------------------------------------------- single fits

def fit_glm_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of a gaussian GLM of log duration on the scaled job features."""
    scaled, _ = scaled_table(spark, tables_dir)
    model = models.glm("scaled", "gaussian", 0.0).fit(_train(scaled))
    rows = [("intercept", -1, float(model.intercept))] + [
        (f"f{j}", j, float(c)) for j, c in enumerate(model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def _errors(model, train: DataFrame, test: DataFrame) -> tuple[float, float]:
    return models.rmse(model.transform(train)), models.rmse(model.transform(test))


def fit_forest_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-tree forests of depth 3 and 5: train, test and mean-baseline RMSE."""
    scaled, _ = scaled_table(spark, tables_dir)
    train, test = _train(scaled), _test(scaled)
    base = models.mean_baseline_rmse(train, test)
    rows = []
    for depth in (3, 5):
        tr, te = _errors(models.forest("scaled", 50, depth).fit(train), train, test)
        rows.append((depth, tr, te, base))
    return spark.createDataFrame(rows, "max_depth int, train_rmse double, test_rmse double, baseline_rmse double")


def fit_boosted_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """300 rounds of depth-5 boosting: train, test and mean-baseline RMSE."""
    scaled, _ = scaled_table(spark, tables_dir)
    train, test = _train(scaled), _test(scaled)
    (fitted,) = histogram_trees.fit_trees(train, [histogram_trees.Boosting(300, 0.1, max_depth=5)], "scaled")
    prediction = histogram_trees.predictions("scaled", [fitted.predict])[0]
    tr, te = (models.rmse(part.withColumn("prediction", prediction)) for part in (train, test))
    rows = [(300, tr, te, models.mean_baseline_rmse(train, test))]
    return spark.createDataFrame(rows, "rounds int, train_rmse double, test_rmse double, baseline_rmse double")


def fit_leaf_budget_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """150-round boosting with 31 or 53 leaves per tree, grown best first: test and baseline RMSE."""
    scaled, _ = scaled_table(spark, tables_dir)
    train, test = _train(scaled), _test(scaled)
    specs = [histogram_trees.Boosting(150, 0.1, max_leaves=leaves) for leaves in (31, 53)]
    fitted = histogram_trees.fit_trees(train, specs, "scaled")
    errors = histogram_trees.squared_errors(test, "scaled", [m.predict for m in fitted])
    base = models.mean_baseline_rmse(train, test)
    rows = [(spec.max_leaves, math.sqrt(error), base) for spec, error in zip(specs, errors, strict=True)]
    return spark.createDataFrame(rows, "max_leaves int, test_rmse double, baseline_rmse double")


def fit_lasso_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasso coefficients for each penalty of the notebook grid."""
    scaled, _ = scaled_table(spark, tables_dir)
    train = _train(scaled)
    rows = []
    for alpha in (1.0, 0.5, 0.1):
        m = models.lasso("scaled", alpha).fit(train)
        rows.append((alpha, "intercept", float(m.intercept)))
        rows += [(alpha, f"f{j}", float(c)) for j, c in enumerate(m.coefficients.toArray())]
    return spark.createDataFrame(rows, "alpha double, term string, coefficient double")


def fit_ridge_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge coefficients with penalty 1 on sums of squares."""
    scaled, _ = scaled_table(spark, tables_dir)
    train = _train(scaled)
    m = models.ridge(train, "scaled", 1.0).fit(train)
    rows = [("intercept", float(m.intercept))] + [(f"f{j}", float(c)) for j, c in enumerate(m.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def top_feature_importances(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most important features of the depth-5 forest, by name."""
    scaled, names = scaled_table(spark, tables_dir)
    model = models.forest("scaled", 50, 5).fit(_train(scaled))
    imp = model.featureImportances.toArray()
    table = spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")
    ranked = table.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int")
    )  # one row per feature: a small table
    return ranked.filter(F.col("rank") <= k).select("rank", "feature", "importance")
