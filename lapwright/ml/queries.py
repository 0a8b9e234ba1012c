"""ML job entry points that take a SparkSession and a silver data directory. Output is written to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.functions.sql import is_in
from lapwright.gold.queries import materialize_tables
from lapwright.ml import dataset, exploration, interpretation, reports
from lapwright.ml.features import NUMERIC_AND_RAIN_FEATURES, ROW_KEY, TEST_SEASONS
from lapwright.runtime import materialise, new_workspace_path
from lapwright.sources.files import write_table
from lapwright.sources.tables import Silver, table_path


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.build_features(Silver.open(spark, data_dir))


def _load_model_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        dataset.model_base(dataset.from_silver(Silver.open(spark, data_dir)))
    )


def _load_development_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(dataset.build_development_set(Silver.open(spark, data_dir)))


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the wide win-model dataset from the materialized star schema."""
    gold = materialize_tables(spark, data_dir, dataset.GOLD_SOURCES)
    return dataset.publish_dataset(
        dataset.from_gold(gold), new_workspace_path(spark, "model")
    )


def model_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validated dataset with only the approved features, traceability columns and target."""
    return dataset.publish_base(
        dataset.from_silver(Silver.open(spark, data_dir)),
        new_workspace_path(spark, "model"),
    )


def model_dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset and its feature reports, and return its structure and class balance."""
    output_dir = new_workspace_path(spark, "model")
    dataset_df = write_table(
        dataset.from_silver(Silver.open(spark, data_dir)),
        table_path(output_dir, "model_dataset"),
    )
    return reports.explore_dataset(dataset_df, output_dir)


def model_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's non-null coverage per season."""
    return exploration.coverage_by_season(_load_features(spark, data_dir))


def feature_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feature for winners and non-winners."""
    return exploration.stats_by_outcome(_load_features(spark, data_dir))


def feature_win_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's association with winning."""
    return exploration.win_association(_load_features(spark, data_dir))


def feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether missing feature values are associated with winning or losing."""
    return exploration.missingness(_load_features(spark, data_dir))


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of numeric features."""
    return exploration.redundancy(_load_features(spark, data_dir))


def compound_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by starting compound and by most used compound."""
    return exploration.compound_win_rates(_load_features(spark, data_dir))


def model_out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three classifiers' out-of-fold win probabilities for each development row, with folds grouped by race."""
    return reports.cross_validate(
        _load_development_set(spark, data_dir), new_workspace_path(spark, "model")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated metrics for the three untuned classifiers."""
    return reports.compare_models(
        _load_development_set(spark, data_dir), new_workspace_path(spark, "model")
    )


def model_tuned_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated metrics for the three tuned classifiers, ranked by F1."""
    return reports.compare_tuned_models(
        _load_development_set(spark, data_dir), new_workspace_path(spark, "model")
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final random forest's importances by feature and feature group."""
    return reports.explain(
        _load_development_set(spark, data_dir), new_workspace_path(spark, "model")
    )
