"""Compare the revenue jobs with NumPy reference implementations for each line of business."""

from datetime import date, datetime, timedelta
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from tallyforge.kernels.regression import (
    LinearProblem,
    fit_predict_trees,
    full_and_bootstrap_indices,
)
from tallyforge.kernels.timeseries import (
    arima_forecasts,
    augmented_dickey_fuller,
    seasonal_forecast,
)
from tallyforge.plans import revenue
from tallyforge.plans.revenue.history import MEASURES
from tallyforge.plans.sales import daily_units_backtest, kpi_seasonal_forecast
from tests.support import assert_same_rows, to_pandas, load, load_csv, write_table

MEASURE_NAMES = list(MEASURES.values())


def load_histories(data_dir):
    """Yield (lob, months, feature matrix, total revenue) for each line of business."""
    measures = (
        load(data_dir, "revenue_measures")
        .sort_values("row_id")
        .drop_duplicates(["lob", "year_month", "measure_name"])
    )
    wide = measures.pivot(
        index=["lob", "year_month"], columns="measure_name", values="measure_value"
    )[MEASURE_NAMES]
    for lob, history in wide.dropna(subset="Total Revenue").groupby("lob"):
        yield lob, history.index.get_level_values(
            1
        ).tolist(), history.to_numpy(), history["Total Revenue"].to_numpy()


def centre_features(x_train, x_test):
    means = pd.DataFrame(x_train).mean().fillna(0).to_numpy()
    return np.nan_to_num(x_train - means), np.nan_to_num(x_test - means)


def ridge(x_train, y_train, x_test, alpha):
    x_train, x_test = centre_features(x_train, x_test)
    norms = np.linalg.norm(x_train, axis=0)
    augmented = np.vstack([x_train / norms, np.sqrt(alpha) * np.eye(len(norms))])
    return (
        y_train.mean()
        + x_test
        / norms
        @ np.linalg.lstsq(augmented, np.r_[y_train - y_train.mean(), 0 * norms])[0]
    )


def lasso(x_train, y_train, x_test, alpha):
    """Predict with the minimum-loss lasso weights, found by brute force over all sign patterns."""
    x_train, x_test = centre_features(x_train, x_test)
    norms = np.linalg.norm(x_train, axis=0).clip(1e-30)
    y_centred = y_train - y_train.mean()

    def solve_weights(signs):
        active, weights = signs != 0, np.zeros(len(signs))
        scaled = x_train[:, active] / norms[active]
        weights[active] = np.linalg.pinv(scaled.T @ scaled) @ (
            scaled.T @ y_centred - len(y_train) * alpha * (signs / norms)[active]
        )
        return weights / norms

    # Losses can tie at float64 precision, so exclude solutions whose signs differ from the assumed pattern.
    sign_patterns = np.array(list(product((-1, 0, 1), repeat=len(norms))))
    candidates = (
        weights
        for signs in sign_patterns
        if (np.sign(weights := solve_weights(signs)) == signs).all()
    )
    best_weights = min(
        candidates,
        key=lambda weights: np.mean((y_centred - x_train @ weights) ** 2) / 2
        + alpha * np.abs(weights).sum(),
    )
    return y_train.mean() + x_test @ best_weights


def reference_tree_predict(features, target, row, depth):
    splits = [
        (
            sum(
                ((y - y.mean()) ** 2).sum()
                for y in (target[x <= threshold], target[x > threshold])
            ),
            feature,
            threshold,
        )
        for feature, x in enumerate(features.T)
        for threshold in np.convolve(np.unique(x), [0.5, 0.5])[1:-1]
    ]
    if depth == 0 or not splits:
        return target.mean()
    _, feature, threshold = min(splits)
    branch_mask = (features[:, feature] <= threshold) == (row[feature] <= threshold)
    return reference_tree_predict(
        features[branch_mask], target[branch_mask], row, depth - 1
    )


def test_batched_trees_match_individually_fitted_trees():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 3))
    target = rng.normal(size=40)
    samples = full_and_bootstrap_indices(40, 2)
    predictions = fit_predict_trees(features, target, samples, features, 4)
    for depth, (tree_index, rows) in product((1, 4), enumerate(samples)):
        expected = [
            reference_tree_predict(features[rows], target[rows], row, depth)
            for row in features[rows]
        ]
        np.testing.assert_allclose(predictions[depth - 1, tree_index, rows], expected)


def test_linear_models_handle_all_nan_constant_and_collinear_features():
    x = np.random.default_rng(1).normal(size=30)
    features = np.column_stack([x, 2 * x, np.full(30, 0.1), np.full(30, np.nan)])
    target = 3 * x + 1
    problem = LinearProblem(features, target)
    np.testing.assert_allclose(problem.ridge(0).weights, [1.5, 0.75, 0, 0])
    np.testing.assert_allclose(
        problem.lasso(0.1).predict(features),
        lasso(features[:, :2], target, features[:, :2], 0.1),
    )
    assert LinearProblem(features[:, 2:], target).lasso(0.1).predict(
        features[:1, 2:]
    ) == pytest.approx(target.mean())


def test_metric_report(spark, data, tmp_path):
    expected = []
    for lob, _, features, total in load_histories(data):
        for name, column in zip(MEASURE_NAMES, features[:-24].T):
            pairs = pd.DataFrame({"x": column, "y": total[12:-12]}).dropna()
            if len(pairs) >= 3:
                r, grid = pairs.x.corr(pairs.y), (np.arange(200_000) + 0.5) / 200_000
                tail_area, full_area = (
                    end * np.mean(np.sin(end * grid) ** (len(pairs) - 3))
                    for end in (np.arccos(abs(r)), np.pi / 2)
                )
                expected.append(
                    (
                        lob,
                        name,
                        len(pairs),
                        pairs.x.mean(),
                        pairs.x.std(),
                        pairs.x.cov(pairs.y),
                        r,
                        tail_area / full_area,
                    )
                )
    assert_same_rows(
        revenue.revenue_metric_report(spark, data, str(tmp_path)), expected
    )
    assert (
        pd.read_parquet(tmp_path / "measure_matrices").groupby("lob").size() == 21
    ).all()


def test_autocorrelation(spark, data):
    expected = []
    for lob, _, _, total in load_histories(data):
        y, max_lag = total - total.mean(), min(40, len(total) // 2 - 1)
        acf = np.array(
            [y[lag:] @ y[: len(y) - lag] / (y @ y) for lag in range(max_lag + 1)]
        )
        for lag in range(1, max_lag + 1):
            toeplitz = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
            expected.append(
                (lob, lag, acf[lag], np.linalg.solve(toeplitz, acf[1 : lag + 1])[-1])
            )
    assert_same_rows(revenue.series_autocorrelation(spark, data), expected)


def test_stationarity(spark, data):
    def fit_adf_regression(y, lags, start):
        diffs = np.diff(y)
        design = np.array(
            [[1, y[t], *diffs[t - lags : t]] for t in range(start, len(diffs))]
        )
        weights, (rss,), *_ = np.linalg.lstsq(design, diffs[start:])
        std_error = np.sqrt(
            rss / (len(design) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return (
            len(design) * np.log(rss / len(design)) + 2 * lags,
            len(design),
            weights[1] / std_error,
        )

    expected = []
    for lob, _, _, total in load_histories(data):
        for name, y in (
            {"level": total, "difference": np.diff(total)}.items()
            if len(total) >= 60
            else ()
        ):
            lags = int(
                np.argmin(
                    [
                        fit_adf_regression(y / y.std(), n_lags, 20)[0]
                        for n_lags in range(21)
                    ]
                )
            )
            _, n_obs, statistic = fit_adf_regression(y / y.std(), lags, lags)
            expected.append((lob, name, lags, n_obs, statistic, statistic < -3.43))
    assert_same_rows(revenue.stationarity_test(spark, data), expected)


@pytest.mark.parametrize(
    "series",
    [np.full(70, 5.0), np.arange(70.0), np.tile(np.arange(12.0), 6), np.zeros(70)],
)
def test_series_without_noise(series):
    assert augmented_dickey_fuller(series, 20) is None
    forecast, margins = seasonal_forecast(series[:-6], 12, 6)
    np.testing.assert_allclose(
        [forecast, margins], [series[-6:], np.zeros(6)], atol=1e-9
    )


def test_ridge_tuning(spark, data, tmp_path):
    expected = []
    for (lob, _, features, total), index in product(load_histories(data), range(50)):
        if len(target := total[12:]) >= 60:
            folds = [
                (
                    target[k : k + 12],
                    ridge(
                        features[:k], target[:k], features[k : k + 12], 10 * index / 49
                    ),
                )
                for k in (24, 30, 36)
            ]
            fold_mapes = [
                np.mean(100 * np.abs(1 - predicted[actual != 0] / actual[actual != 0]))
                for actual, predicted in folds
            ]
            expected.append((lob, index, 10 * index / 49, np.mean(fold_mapes)))
    result = revenue.revenue_ridge_tuning(spark, data, str(tmp_path))
    assert_same_rows(result, expected)
    assert_same_rows(
        load_csv(tmp_path / "best")[["lob", "mape"]].values.tolist(),
        to_pandas(result).groupby("lob")["mape"].min().items(),
    )


def summed_tree_errors(x_train, y_train, x_test, y_test, depth):
    """Return the set of summed relative errors for an exact greedy tree, over every tie-break between best splits."""
    splits = [
        (feature, (a + b) / 2)
        for feature, column in enumerate(x_train.T)
        for a, b in pairwise(np.unique(column))
    ]
    if depth == 0 or not splits:
        return {np.abs(y_train.mean() / y_test - 1).sum()}

    def get_masks(rows, split):
        return rows[:, split[0]] <= split[1], rows[:, split[0]] > split[1]

    losses = {
        s: sum(y_train[mask].var() * mask.sum() for mask in get_masks(x_train, s))
        for s in splits
    }
    sums = set()
    for split in (s for s in splits if losses[s] <= min(losses.values()) * (1 + 1e-9)):
        masks = zip(get_masks(x_train, split), get_masks(x_test, split))
        child_errors = (
            summed_tree_errors(x_train[a], y_train[a], x_test[b], y_test[b], depth - 1)
            for a, b in masks
        )
        sums.update(map(sum, product(*child_errors)))
    return sums


def test_lasso_and_tree_tuning(spark, small):
    lasso_df = to_pandas(revenue.revenue_lasso_tuning(spark, small))
    tree_df = to_pandas(revenue.revenue_tree_tuning(spark, small))
    lob, _, features, total = next(
        history for history in load_histories(small) if len(history[3]) >= 72
    )
    for _, _, alpha, mape in lasso_df[lasso_df["lob"] == lob].values[::33]:
        errors = [
            lasso(features[:k], total[12 : 12 + k], features[k : k + 12], alpha)
            / total[12 + k : 24 + k]
            - 1
            for k in (24, 30, 36)
        ]
        assert mape == pytest.approx(100 * np.abs(errors).mean())
    assert (tree_df.groupby("lob").size() == 35).all() and tree_df["mape"].between(
        0, 30
    ).all()
    fold_errors = []
    for k in (24, 30, 36):
        x_train, x_test = centre_features(features[:k], features[k : k + 12])
        fold_errors.append(
            summed_tree_errors(
                x_train, total[12 : 12 + k], x_test, total[12 + k : 24 + k], depth=3
            )
        )
    mape = tree_df.set_index(["lob", "model", "max_depth", "trees"])["mape"][
        lob, "tree", 3, 1
    ]
    assert pytest.approx(mape) in [
        100 * sum(errors) / 36 for errors in product(*fold_errors)
    ]
    assert tree_df.groupby("model")["mape"].mean().idxmin() == "forest"


def test_lasso_forecasts(spark, rough, tmp_path):
    revenue_rows, operating_rows = [], []
    for lob, months, features, _ in load_histories(rough):
        for column, horizon, alpha in [
            (0, 12, 100),
            (0, 24, 200),
            (1, 12, 100),
            (2, 12, 100),
        ]:
            has_target = np.isfinite(target := features[horizon:, column])
            if has_target.sum() >= 24:
                predictions = lasso(
                    features[:-horizon][has_target],
                    target[has_target],
                    features[-horizon:],
                    alpha,
                )
                forecasts = zip(
                    np.add(months[-horizon:], horizon // 12 * 100), predictions
                )
                (operating_rows if column else revenue_rows).extend(
                    (lob, MEASURE_NAMES[column] if column else horizon, *row)
                    for row in forecasts
                )
    assert_same_rows(
        revenue.revenue_forecast_build(spark, rough, str(tmp_path)), revenue_rows
    )
    assert_same_rows(revenue.revenue_operating_forecast(spark, rough), operating_rows)
    assert (
        pd.read_parquet(tmp_path / "forecast_inputs")[list(MEASURES)]
        .notna()
        .all(axis=None)
    )


def test_scenarios(spark, data, tmp_path):
    adjustments = [
        (column, step / 2) for column in (1, 2, 3) for step in range(-6, 7) if step
    ] + [(3, 5.0), (3, 10.0), (0, 0)]
    expected = []
    for (lob, months, features, total), (column, percent) in product(
        load_histories(data), adjustments
    ):
        if len(total) >= 36:
            latest = np.where(
                np.isnan(features[-12:]),
                np.nanmean(features[:-12], axis=0),
                features[-12:],
            )
            latest[:, column] *= 1 + percent / 100
            name = (
                f"{MEASURE_NAMES[column]}_{percent}" if percent else "Base Prediction"
            )
            expected += [
                (lob, name, month + 100, value)
                for month, value in zip(
                    months[-12:], ridge(features[:-12], total[12:], latest, 1.02)
                )
            ]
    assert_same_rows(
        revenue.revenue_scenario_forecast(spark, data, str(tmp_path)), expected
    )
    assert pd.read_parquet(tmp_path / "scenario_matrix").iloc[
        :, 2:
    ].count().sum() == len(expected)


def test_downstream_stages_read_persisted_history_and_scenarios(spark, small, tmp_path):
    prepared_dir = str(tmp_path / "prepared")
    load(small, "revenue_measures").to_csv(
        tmp_path / "revenue_measures.csv", index=False
    )
    revenue.revenue_history_prepare(spark, str(tmp_path), prepared_dir)
    assert len(list(tmp_path.glob("prepared/sets/horizon=*/split=*"))) == 6
    # Corrections apply only to commercial lines, so results for personal lines match those from the raw export.
    staged, direct = (
        revenue.revenue_ridge_tuning(spark, small, prepared_dir=path)
        for path in (prepared_dir, None)
    )
    assert_same_rows(
        staged.where("lob LIKE 'PL%'"), direct.where("lob LIKE 'PL%'").collect()
    )

    revenue.scenario_target_adjustments(spark, small, str(tmp_path))
    forecasts = to_pandas(
        revenue.revenue_scenario_forecast(
            spark,
            "",
            prepared_dir=prepared_dir,
            scenario_path=str(tmp_path / "scenarios"),
        )
    )
    assert (
        forecasts.groupby("lob")["scenario"].nunique() == 40
    ).all() and "Business Targets" in set(forecasts["scenario"])


def test_all_models_outperform_training_mean_baseline(spark, medium, tmp_path):
    result = to_pandas(
        revenue.revenue_model_comparison(spark, medium, str(tmp_path))
    ).sort_values("year_month")
    histories = {
        lob: (features, total)
        for lob, _, features, total in load_histories(medium)
        if len(total) >= 48
    }
    baseline = np.mean(
        [
            100 * np.abs(1 - total[12:-12].mean() / total[-12:]).mean()
            for _, total in histories.values()
        ]
    )
    assert (
        len(result) == 48 * len(histories)
        and (result.groupby("model")["mape"].mean() < baseline).all()
    )
    for lob, group in result[result["model"] == "ridge"].groupby("lob"):
        features, total = histories[lob]
        errors = total[-12:] - ridge(
            features[:-24], total[12:-12], features[-24:-12], 1.02
        )
        np.testing.assert_allclose(
            group["actual"] - group["predicted"], errors, rtol=1e-6
        )
        assert group["r2"].iloc[0] == pytest.approx(
            1 - np.mean(errors**2) / total[-12:].var()
        )
    assert len(pd.read_parquet(tmp_path / "leaderboard")) == 4 * len(histories)


def test_seasonal_forecast_covers_actuals_and_outperforms_naive_baseline(spark, medium):
    result = to_pandas(revenue.revenue_seasonal_forecast(spark, medium)).sort_values(
        "step"
    )
    totals = [total for *_, total in load_histories(medium) if len(total) >= 60]
    backtest = result[result["phase"] == "backtest"]
    assert len(result) == 30 * len(totals) and result["actual"].count() == len(backtest)
    assert (
        backtest["actual"]
        .between(backtest["lower_bound"], backtest["upper_bound"])
        .mean()
        >= 0.7
    )
    assert (1 - backtest["forecast"] / backtest["actual"]).abs().mean() < np.mean(
        [np.abs(1 - total[-13] / total[-12:]) for total in totals]
    )
    assert (
        (result["upper_bound"] - result["lower_bound"])
        .groupby([result["lob"], result["phase"]])
        .agg(lambda widths: widths.iloc[-1] >= widths.iloc[0] > 0)
        .all()
    )


def test_arima_recovers_known_ar2_process():
    shocks = np.random.default_rng(2).normal(size=600)
    diffs = [0.0, 0.0]
    for shock in shocks:
        diffs.append(1.2 * diffs[-1] - 0.7 * diffs[-2] + shock)
    series = np.cumsum(diffs)
    forecasts, aic = arima_forecasts(series, np.array([[1, 1], [2, 1], [19, 1]]), 2)
    assert aic.argmin() == 1
    assert forecasts[1, 0] - series[-1] == pytest.approx(
        1.2 * diffs[-1] - 0.7 * diffs[-2], abs=0.3
    )


def test_arima_order_search_ranks_all_orders_per_lob(spark, rough):
    totals = {lob: total for lob, *_, total in load_histories(rough)}
    cutoffs = (18, 24, 30, 36)
    for lob, group in to_pandas(revenue.arima_order_search(spark, rough)).groupby(
        "lob"
    ):
        actual = np.ma.masked_equal([totals[lob][k : k + 12] for k in cutoffs], 0)
        for order in group.iloc[::60].itertuples():
            fits = [
                arima_forecasts(
                    totals[lob][:k], np.array([[order.ar_order, order.ma_order]]), 12
                )
                for k in cutoffs
            ]
            errors = np.abs(1 - np.vstack([forecast for forecast, _ in fits]) / actual)
            assert order.mape == pytest.approx(100 * errors.mean(axis=1).mean())
            assert order.aic == pytest.approx(np.mean([aic for _, aic in fits]))
        assert sorted(zip(group["ar_order"], group["ma_order"])) == list(
            product(range(1, 20), range(1, 10))
        )
        assert all(
            group.sort_values(f"{metric}_place")[metric].is_monotonic_increasing
            for metric in ("mape", "aic")
        )


def test_daily_units_backtest(spark, medium):
    expected = []
    for flag, items in (
        load(medium, "lineitem")
        .dropna(subset=["l_shipdate", "l_quantity"])
        .groupby("l_returnflag")
    ):
        daily = items.resample("D", on="l_shipdate")["l_quantity"].sum()
        train, actual = daily.to_numpy()[:-95], daily.to_numpy()[-95:]
        diffs = list(np.diff(train))
        weights = np.linalg.lstsq(
            [diffs[t - 6 : t] for t in range(6, len(diffs))], diffs[6:]
        )[0]
        for _ in actual:
            diffs.append(weights @ diffs[-6:])
        forecast = train[-1] + np.cumsum(diffs[-95:])
        abs_error = np.abs(actual - forecast)
        metrics = (
            100 * np.mean(abs_error[actual != 0] / actual[actual != 0]),
            200 * np.mean(abs_error / (actual + np.abs(forecast))),
        )
        expected += [
            (flag, *row, *metrics)
            for row in zip(daily.index.date[-95:], actual, forecast)
        ]
    assert_same_rows(daily_units_backtest(spark, medium), expected)


def test_weekly_seasonal_forecast_extrapolates_cycle(spark, tmp_path):
    orders = [
        {
            "o_orderpriority": "web",
            "o_orderdate": datetime(2023, 1, 2) + timedelta(weeks=week),
            "o_totalprice": 100.0 + week % 12,
        }
        for week in range(60)
    ]
    result = kpi_seasonal_forecast(
        spark,
        write_table(
            tmp_path, "orders", [*orders, {**orders[0], "o_orderpriority": "new"}]
        ),
        weeks=2,
    )
    assert_same_rows(
        result,
        [
            ("web", 1, date(2024, 3, 3), 100.0, 0.0),
            ("web", 2, date(2024, 3, 10), 101.0, 0.0),
        ],
    )


def test_normality_is_rejected_only_for_remainders_with_outliers(spark, tmp_path):
    noise = np.random.default_rng(3).normal(size=(41, 96))
    noise[40, [17, 50, 71]] += 60
    rows = [
        {
            "row_id": 96 * lob + month,
            "lob": str(lob),
            "year_month": 201001 + month // 12 * 100 + month % 12,
            "measure_name": "Total Revenue",
            "measure_value": value,
        }
        for (lob, month), value in np.ndenumerate(noise)
    ]
    result = to_pandas(
        revenue.remainder_normality_test(
            spark, write_table(tmp_path, "revenue_measures", rows)
        )
    ).set_index("lob")
    for p_values in (result["distance_p_value"], result["k_squared_p_value"]):
        assert p_values["40"] < 0.01 and 0.35 < p_values.drop("40").mean() < 0.65
