"""One random forest of next-year GDP growth across all areas: forecasts, nodes and out-of-bag error."""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.bagged_forest import forest_nodes, out_of_bag
from strata.operators.metrics import regression_metrics
from strata.plans.econ_features import TARGET
from strata.plans.forest_study import CUTOFF_YEAR, GDP_FEATURES, GDP_PARAMS, SEED, gdp_forest_table
from strata.session import scratch_path, staged

TREES = GDP_PARAMS["n_trees"]
#: Bootstrap samples of the out-of-bag score; a row is in all of them once in a million times.
BAGS = 30
TREE_PARAMS = {
    "maxDepth": GDP_PARAMS["max_depth"],
    "featureSubsetStrategy": str(GDP_PARAMS["max_features"]),
    "minInstancesPerNode": GDP_PARAMS["min_leaf"],
}


def fit_pooled_forest(table: DataFrame) -> RandomForestRegressionModel:
    """The forest of all areas' train rows (area is not a feature). There must be some."""
    train = table.where("split = 'train'")
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol=TARGET, numTrees=TREES, bootstrap=True, subsamplingRate=1.0, seed=SEED, **TREE_PARAMS
    )
    return forest.fit(VectorAssembler(inputCols=GDP_FEATURES, outputCol="_features").transform(train))


def forecasts(model: RandomForestRegressionModel, table: DataFrame) -> DataFrame:
    """Forecast and residual of every area's test years."""
    test = VectorAssembler(inputCols=GDP_FEATURES, outputCol="_features").transform(table.where("split = 'test'"))
    residual = F.col(TARGET) - F.col("prediction")
    return model.transform(test).select(
        "area_code", "Year", F.col(TARGET).alias("actual"), F.col("prediction").alias("predicted"), residual.alias("residual")
    )


def out_of_bag_scores(table: DataFrame, features: list[str] = GDP_FEATURES, trees: int = TREES, bags: int = BAGS) -> DataFrame:
    """Out-of-bag error and R2 of the pooled forest per area, and overall where area_code is null."""
    train = table.where("split = 'train'").select("area_code", "Year", TARGET, *features)
    found = out_of_bag(train, features, TARGET, ["area_code", "Year"], trees, bags, SEED,
                       GDP_PARAMS["max_depth"], GDP_PARAMS["max_features"], GDP_PARAMS["min_leaf"])
    error = F.col(TARGET) - F.col("predicted")
    scores = found.where("predicted is not null").rollup("area_code").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(error * error)).alias("oob_rmse"),
        # a constant target has no R2; its variance may be a rounding error above 0
        F.when(F.min(TARGET) < F.max(TARGET), 1 - F.avg(error * error) / F.var_pop(TARGET)).alias("oob_r2"),
    )
    return scores.where("scored > 0")


def pooled_gdp_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-year forecasts of one forest fitted across all areas' train years."""
    table = staged(gdp_forest_table(spark, base_dir))
    return forecasts(fit_pooled_forest(table), table)


def pooled_forest_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node of every tree of the pooled forest."""
    path = scratch_path(spark, "pooled-forest")
    fit_pooled_forest(staged(gdp_forest_table(spark, base_dir))).write().save(path)
    return forest_nodes(spark, path, GDP_FEATURES)


def pooled_forest_oob_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the pooled forest foretells rows it has not seen, overall and per area."""
    return out_of_bag_scores(staged(gdp_forest_table(spark, base_dir)))


def run_pooled_forest(spark: SparkSession, input_dir: str, output_dir: str, cutoff: int = CUTOFF_YEAR) -> dict[str, str]:
    """Batch job: fit the pooled forest, save the model and its nodes, write forecasts and metrics."""
    names = ("model", "nodes", "forecasts", "metrics_overall", "metrics_by_area", "out_of_bag")
    paths = {k: os.path.join(output_dir, k) for k in names}
    table = staged(gdp_forest_table(spark, input_dir, cutoff))
    model = fit_pooled_forest(table)
    model.write().overwrite().save(paths["model"])
    forest_nodes(spark, paths["model"], GDP_FEATURES).write.mode("overwrite").parquet(paths["nodes"])
    forecasts(model, table).write.mode("overwrite").parquet(paths["forecasts"])
    written = spark.read.parquet(paths["forecasts"])
    regression_metrics(written, [], "actual", "predicted").write.mode("overwrite").parquet(paths["metrics_overall"])
    regression_metrics(written, ["area_code"], "actual", "predicted").write.mode("overwrite").parquet(paths["metrics_by_area"])
    out_of_bag_scores(table).write.mode("overwrite").parquet(paths["out_of_bag"])
    return paths
