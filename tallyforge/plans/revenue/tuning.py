"""Model selection and hyperparameter tuning per line of business, using chronological validation splits.

One task evaluates the full grid for a ``lob``, so the history is shuffled once rather than once per parameter set.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import product, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import mape, percentage_error, r_squared, rmse
from tallyforge.kernels.regression import (
    LinearProblem,
    fit_predict_trees,
    full_and_bootstrap_indices,
)
from tallyforge.kernels.timeseries import arima_forecasts
from tallyforge.operators.ranking import top_rows_per_group
from tallyforge.operators.series import Series, apply_per_series
from tallyforge.plans.revenue.history import (
    build_feature_matrix,
    load_history,
    load_split,
)
from tallyforge.sources.outputs import JobOutput

# Training size in months for each expanding-window fold; the next 12 months are the validation set.
REGRESSION_FOLDS = (24, 30, 36)
ARIMA_FOLDS = (18, 24, 30, 36)
VALIDATION_MONTHS = 12

# Hyperparameter search grids.
RIDGE_ALPHAS = np.linspace(0, 10, 50).tolist()
LASSO_ALPHAS = np.linspace(1, 3000, 100).tolist()
TREE_DEPTHS = range(3, 13)
FOREST_DEPTHS = range(3, 8)
FOREST_SIZES = range(20, 120, 20)
ARIMA_ORDERS = list(product(range(1, 20), range(1, 10)))

# Selected hyperparameters.
LASSO_ALPHA = 100.0
RIDGE_ALPHA = 1.02
TREE_DEPTH = 5
FOREST_DEPTH = 6
FOREST_SIZE = 20

# Takes training features, training targets and validation features; returns one row of predictions per parameter set.
GridPredictor = Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]]


def _mean_mape(folds: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return the MAPE per parameter set, averaged over the (actual, predicted) folds that have non-zero actuals."""
    fold_errors = [
        100 * np.abs(predicted[:, actual != 0] / actual[actual != 0] - 1).mean(axis=1)
        for actual, predicted in folds
        if actual.any()
    ]
    return (
        np.mean(fold_errors, axis=0)
        if fold_errors
        else np.full(len(folds[0][1]), np.nan)
    )


def cross_validate_grid(
    train_df: DataFrame,
    param_grid: Sequence[tuple],
    param_schema: str,
    predict: GridPredictor,
) -> DataFrame:
    """Compute ``mape`` per parameter set on expanding-window folds, skipping series too short to cover all folds."""

    def cross_validate_series(series: Series) -> Iterator[tuple]:
        features = build_feature_matrix(series)
        target = series["target"]
        if len(target) >= REGRESSION_FOLDS[-1] + VALIDATION_MONTHS:
            folds = []
            for train_size in REGRESSION_FOLDS:
                val_slice = slice(train_size, train_size + VALIDATION_MONTHS)
                folds.append(
                    (
                        target[val_slice],
                        np.array(
                            predict(
                                features[:train_size],
                                target[:train_size],
                                features[val_slice],
                            )
                        ),
                    )
                )
            yield from (
                (*params, error) for params, error in zip(param_grid, _mean_mape(folds))
            )

    return apply_per_series(
        train_df,
        "lob",
        "year_month",
        cross_validate_series,
        f"{param_schema}, mape double",
    )


def _write_tuning_results(output: JobOutput, results: DataFrame) -> DataFrame:
    tuning_results = output.table("tuning", results)
    sort_columns = ["mape", *tuning_results.columns[1:-1]]
    output.csv(
        "best",
        top_rows_per_group(
            tuning_results.dropna(subset="mape"), ["lob"], sort_columns, 1
        ).drop("place"),
    )
    return tuning_results


def revenue_ridge_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Cross-validate 50 ridge alphas per line of business. Writes ``tuning`` and the ``best`` alpha per ``lob``."""

    def predict(
        features: np.ndarray, target: np.ndarray, val_features: np.ndarray
    ) -> list[np.ndarray]:
        problem = LinearProblem(features, target)
        return [problem.ridge(alpha).predict(val_features) for alpha in RIDGE_ALPHAS]

    train_df = load_split(spark, data_dir, 12, ["train"], prepared_dir)
    results = cross_validate_grid(
        train_df,
        list(enumerate(RIDGE_ALPHAS)),
        "alpha_index int, alpha double",
        predict,
    )
    return _write_tuning_results(
        JobOutput(spark, "revenue_ridge_tuning", output_dir), results
    )


def revenue_lasso_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Cross-validate 100 lasso alphas per line of business. Writes ``tuning`` and the ``best`` alpha per ``lob``."""

    def predict(
        features: np.ndarray, target: np.ndarray, val_features: np.ndarray
    ) -> list[np.ndarray]:
        return [
            model.predict(val_features)
            for model in LinearProblem(features, target).lasso_path(LASSO_ALPHAS)
        ]

    train_df = load_split(spark, data_dir, 12, ["train"], prepared_dir)
    results = cross_validate_grid(
        train_df,
        list(enumerate(LASSO_ALPHAS)),
        "alpha_index int, alpha double",
        predict,
    )
    return _write_tuning_results(
        JobOutput(spark, "revenue_lasso_tuning", output_dir), results
    )


def revenue_tree_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Cross-validate regression trees and forests by depth and number of trees. Writes ``tuning`` and ``best``.

    Only the deepest and largest models are fitted, since the others can be derived by truncating them.
    """
    forest_grid = list(product(FOREST_DEPTHS, FOREST_SIZES))

    def predict(
        features: np.ndarray, target: np.ndarray, val_features: np.ndarray
    ) -> list[np.ndarray]:
        sample_indices = full_and_bootstrap_indices(len(target), FOREST_SIZES[-1])
        tree_predictions = fit_predict_trees(
            features, target, sample_indices[:1], val_features, TREE_DEPTHS[-1]
        )
        forest_predictions = fit_predict_trees(
            features, target, sample_indices[1:], val_features, FOREST_DEPTHS[-1]
        )
        tree_grid_predictions = [
            tree_predictions[depth - 1, 0] for depth in TREE_DEPTHS
        ]
        return tree_grid_predictions + [
            forest_predictions[depth - 1, :num_trees].mean(axis=0)
            for depth, num_trees in forest_grid
        ]

    param_grid = [("tree", depth, 1) for depth in TREE_DEPTHS] + [
        ("forest", *params) for params in forest_grid
    ]
    train_df = load_split(spark, data_dir, 12, ["train"], prepared_dir)
    results = cross_validate_grid(
        train_df, param_grid, "model string, max_depth int, trees int", predict
    )
    return _write_tuning_results(
        JobOutput(spark, "revenue_tree_tuning", output_dir), results
    )


def arima_order_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    measure: str = "total_revenue",
) -> DataFrame:
    """Rank ARIMA(p, 1, q) models of a measure (p <= 19, q <= 9) by validation MAPE and by AIC per line of business.

    Both metrics are averaged over the expanding-window folds. Writes the result as ``orders``.
    """

    def score_orders(series: Series) -> Iterator[tuple]:
        values = series[measure]
        if len(values) < ARIMA_FOLDS[-1] + VALIDATION_MONTHS:
            return
        orders = np.array(ARIMA_ORDERS)
        folds = []
        aics = []
        for train_size in ARIMA_FOLDS:
            forecasts, aic = arima_forecasts(
                values[:train_size], orders, VALIDATION_MONTHS
            )
            folds.append(
                (values[train_size : train_size + VALIDATION_MONTHS], forecasts)
            )
            aics.append(aic)
        yield from zip(*orders.T.tolist(), _mean_mape(folds), np.mean(aics, axis=0))

    history = (
        load_history(spark, data_dir, prepared_dir)
        .select("lob", "year_month", measure)
        .dropna()
    )
    scores = apply_per_series(
        history,
        "lob",
        "year_month",
        score_orders,
        "ar_order int, ma_order int, mape double, aic double",
    )
    rank_columns = {}
    for metric in ("mape", "aic"):
        rank_window = Window.partitionBy("lob").orderBy(
            F.asc_nulls_last(metric), "ar_order", "ma_order"
        )
        rank_columns[f"{metric}_place"] = F.row_number().over(rank_window)
    return JobOutput(spark, "arima_order_search", output_dir).table(
        "orders", scores.withColumns(rank_columns)
    )


def revenue_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    min_training_months: int = 24,
) -> DataFrame:
    """Evaluate lasso, ridge, tree and forest models on the held-out final year of each line of business.

    Writes ``predictions`` and a ``leaderboard`` of error metrics per ``lob`` and model.
    """

    def fit_predict_models(series: Series) -> Iterator[tuple]:
        is_test = series["split"] == "test"
        features = build_feature_matrix(series)[~is_test]
        target = series["target"][~is_test]
        if len(target) < min_training_months:
            return
        problem = LinearProblem(features, target)
        test_features = build_feature_matrix(series)[is_test]
        sample_indices = full_and_bootstrap_indices(len(target), FOREST_SIZE)
        tree_predictions = fit_predict_trees(
            features,
            target,
            sample_indices,
            test_features,
            max(TREE_DEPTH, FOREST_DEPTH),
        )
        predictions = {
            "lasso": problem.lasso(LASSO_ALPHA).predict(test_features),
            "ridge": problem.ridge(RIDGE_ALPHA).predict(test_features),
            "tree": tree_predictions[TREE_DEPTH - 1, 0],
            "forest": tree_predictions[FOREST_DEPTH - 1, 1:].mean(axis=0),
        }
        for model, predicted in predictions.items():
            yield from zip(
                repeat(model),
                series["year_month"][is_test],
                series["target"][is_test],
                predicted,
            )

    dataset = load_split(spark, data_dir, 12, ["train", "test"], prepared_dir)
    schema = "model string, year_month int, actual double, predicted double"
    output = JobOutput(spark, "revenue_model_comparison", output_dir)
    predictions = output.table(
        "predictions",
        apply_per_series(dataset, "lob", "year_month", fit_predict_models, schema),
    )
    leaderboard = predictions.groupBy("lob", "model").agg(
        rmse("actual", "predicted").alias("rmse"),
        r_squared("actual", "predicted").alias("r2"),
        mape("actual", "predicted").alias("mape"),
        F.min(percentage_error("actual", "predicted")).alias("least_percentage_error"),
        F.max(percentage_error("actual", "predicted")).alias(
            "greatest_percentage_error"
        ),
    )
    predictions_with_metrics = predictions.join(
        output.table("leaderboard", leaderboard), ["lob", "model"]
    )
    return predictions_with_metrics.select(*predictions.columns, "rmse", "r2", "mape")
