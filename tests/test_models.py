"""Tests for the imputation and grouping models: output rows, holdout accuracy and data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from crossledger.catalog import FLOW_INDICATORS, GDP, PANEL_FLOWS, POPULATION
from crossledger.models import group_scores, group_suggestions
from crossledger.models.clustering import learned_peer_groups
from crossledger.models.flow_gaps import learned_gap_fill, nowcast_latest_year
from crossledger.models.group_suggestions import suggest_fill_groups
from crossledger.models.regression import flow_regression_fill
from crossledger.models.two_way import two_way_effects_fill
from crossledger.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    sample_data_dir,
    run_reference_sql,
)
from tests.tables import write_tables

HELD_OUT = "right(economy, 1) IN ('B', 'C', 'D', 'F')"
IS_FLOW = f"indicator IN {FLOW_INDICATORS}"

# Imputation job -> (filter for the held-out series, held-out years, filter for the predicted cells).
FILL_CASES = {
    learned_gap_fill: (
        f"{IS_FLOW} AND {HELD_OUT}",
        range(2010, 2019),
        "origin <> 'observed'",
    ),
    nowcast_latest_year: (IS_FLOW, range(2020, 2025), "year = 2023"),
}
parametrize_fill_jobs = pytest.mark.parametrize(
    "job", FILL_CASES, ids=lambda job: job.__name__
)


def mask_panel_cells(data_dir: str, job, mask_value: str):
    series_filter, years, _ = FILL_CASES[job]
    masked_columns = ", ".join(
        f"if({series_filter}, {mask_value}, yr{year}) AS yr{year}" for year in years
    )
    return run_sql(
        data_dir, f"SELECT * REPLACE ({masked_columns}) FROM indicator_panel"
    )


def copy_data_dir(source: str, target: Path, **overrides) -> str:
    for name in ("indicator_panel", "fill_map"):
        pq.write_table(
            overrides.get(name) or pq.read_table(f"{source}/{name}.parquet"),
            target / f"{name}.parquet",
        )
    return str(target)


@parametrize_fill_jobs
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_imputation_model_beats_baseline_by_ten_percent(spark, output, job, scale):
    predictions = (
        job(spark, sample_data_dir(scale), output_dir=output)
        .where("actual > 0")
        .toPandas()
    )
    log_mae, baseline_log_mae = (
        np.log(predictions[name] / predictions.actual).abs().mean()
        for name in ("predicted", "baseline")
    )
    assert len(predictions) > 1000 and log_mae <= 0.9 * baseline_log_mae
    (model_path,) = Path(output, "models").iterdir()
    assert PipelineModel.load(str(model_path)).stages[-1].coefficients.norm(1) > 0


@parametrize_fill_jobs
def test_imputation_model_predicts_all_target_cells_without_leakage(
    spark, awkward, tmp_path, job
):
    query = f"""
        SELECT indicator, economy, year, own.value AS actual, stated.value AS baseline
        FROM stated JOIN own USING (indicator, economy, year) WHERE {IS_FLOW} AND {FILL_CASES[job][2]} AND baseline > 0
    """
    masked_panel = mask_panel_cells(awkward, job, "NULL")
    actuals = run_reference_sql(awkward, "wide_to_long")
    expected = run_reference_sql(
        awkward, "interpolate_linear", query, indicator_panel=masked_panel, own=actuals
    )

    predictions = job(spark, awkward).toArrow()
    assert_same_rows(
        predictions.drop_columns("predicted"),
        expected.select(predictions.column_names[:-1]),
    )
    assert np.isfinite(np.log(predictions["predicted"].to_numpy())).all()
    perturbed_dir = copy_data_dir(
        awkward, tmp_path, indicator_panel=mask_panel_cells(awkward, job, "12345")
    )
    assert_same_rows(
        job(spark, perturbed_dir).drop("actual"), predictions.drop_columns("actual")
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_two_way_estimates_match_ordinary_least_squares(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    query = f"SELECT * FROM stated JOIN groups USING (economy) WHERE indicator = '{PANEL_FLOWS['remittances'][1]}'"
    cells = run_reference_sql(
        data_dir,
        "wide_to_long",
        query,
        groups=run_reference_sql(data_dir, "peer_groups"),
    ).to_pandas()
    for _, group in cells[cells.groupby("economy").value.transform("max") > 0].groupby(
        "fill_group"
    ):
        design = pd.get_dummies(
            group[["economy", "year"]], columns=["economy", "year"]
        ).to_numpy(float)
        x_train = design[group.value > 0]
        x_missing = design[group.value.isna()]
        pseudoinverse = np.linalg.pinv(x_train, rcond=1e-10)
        is_estimable = np.isclose(x_missing @ pseudoinverse @ x_train, x_missing).all(
            axis=1
        )
        estimates = np.exp(
            x_missing @ pseudoinverse @ np.log(group.value[group.value > 0].to_numpy())
        )
        keys = group[group.value.isna()][["economy", "year", "fill_group"]].itertuples(
            index=False, name=None
        )
        expected |= dict(zip(keys, np.where(is_estimable, estimates, -1)))
    actual = {
        row[:3]: row.estimate or -1
        for row in two_way_effects_fill(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-8)


def test_regression_recovers_and_saves_power_law_coefficients(spark, tmp_path, output):
    predictors = np.random.default_rng(2).lognormal(10, 1, size=(30, 2))
    panel = [
        (indicator, f"E{i}", {2023: value})
        for i, (gdp, population) in enumerate(predictors)
        for indicator, value in {
            GDP: gdp,
            POPULATION: population,
            PANEL_FLOWS["aid"][1]: np.exp(i % 2) * gdp**0.5 * population**0.25,
        }.items()
    ]
    data_dir = write_tables(
        tmp_path,
        indicator_panel=panel,
        fill_map=[(f"E{n}", f"g{n % 2}") for n in range(30)],
    )
    flow_regression_fill(spark, data_dir, [2023], output)
    assert to_sorted_rows(spark.read.parquet(f"{output}/models/flow_slopes")) == [
        ("aid", "rec", 2023, 0.5, 0.25)
    ]
    intercepts = to_sorted_rows(
        spark.read.parquet(f"{output}/models/flow_intercepts"),
        "fill_group",
        "intercept",
    )
    assert dict(intercepts) == pytest.approx({"g0": 0, "g1": 1}, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_are_non_empty_compact_and_converged(spark, output, scale):
    economies = learned_peer_groups(
        spark, sample_data_dir(scale), output_dir=output
    ).toPandas()
    points = economies[["log_population", "log_income"]].assign(
        growth=np.log(economies.growth)
    )
    points /= points.std()
    centroids = points.groupby(economies.peer_group).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), economies.peer_group]

    assert list(centroids.index) == list(range(20))
    assert (distances.argmin(axis=1) == economies.peer_group).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert Inputs(spark, f"{output}/learned_groups").fill_map.distinct().count() == len(
        economies
    )


def test_clusters_every_economy_with_positive_weights_in_both_years(spark, awkward):
    query = f"""
        SELECT economy, ln(p23) AS log_population, ln(g23 / p23) AS log_income, (g23 / p23) / (g14 / p14) AS growth
        FROM (SELECT economy, if(indicator = '{GDP}', 'g', 'p') || year % 100 AS figure, value FROM stated)
        PIVOT (max(value) FOR figure IN ('p14', 'p23', 'g14', 'g23'))
        WHERE p14 > 0 AND p23 > 0 AND g14 > 0 AND g23 > 0
    """
    clustered_df = learned_peer_groups(spark, awkward).where(
        "peer_group BETWEEN 0 AND 19"
    )
    assert_same_rows(
        clustered_df.drop("peer_group"),
        run_reference_sql(awkward, "apply_overrides", query),
    )


def test_suggestion_accuracy_beats_majority_class_baseline(spark, output):
    suggestions = suggest_fill_groups(
        spark, sample_data_dir("sf0.1"), output
    ).toPandas()
    held_out = suggestions.dropna(subset="known_group")
    accuracy = (held_out.suggested_group == held_out.known_group).mean()
    assert (
        len(held_out) >= 500
        and accuracy >= held_out.known_group.value_counts(normalize=True).max() + 0.2
    )
    assert spark.read.parquet(f"{output}/reports/suggested_groups").count() == len(
        suggestions
    ) - len(held_out)
    training_groups_query = f"SELECT DISTINCT fill_group FROM stated SEMI JOIN indicator_panel USING (economy) WHERE NOT {HELD_OUT}"
    saved_groups_df = spark.read.parquet(
        f"{output}/models/fill_groups/groups"
    ).selectExpr("`group` AS fill_group")
    assert_same_rows(
        saved_groups_df,
        run_reference_sql(
            sample_data_dir("sf0.1"), "peer_groups", training_groups_query
        ),
    )


def test_suggests_minority_group_distinguished_only_by_sparse_indicator(
    cramped_spark, tmp_path
):
    rng = np.random.default_rng(4)
    groups = {f"E{i}X": f"large{i % 3}" for i in range(6000)}
    groups |= {f"T{i}{'X' if i < 10 else 'B'}": "tiny" for i in range(310)}
    panel = [(POPULATION, economy, {2020: 1e6}) for economy in groups]
    panel += [(GDP, economy, {2020: rng.lognormal(23, 1)}) for economy in groups]
    for economy in [*groups][-350:]:
        panel.append(
            (
                "rare",
                economy,
                {2020: rng.lognormal(15 if groups[economy] == "tiny" else 2, 0.1)},
            )
        )
    data_dir = write_tables(
        tmp_path, indicator_panel=panel, fill_map=list(groups.items())
    )
    assert to_sorted_rows(
        suggest_fill_groups(cramped_spark, data_dir).groupBy("suggested_group").count()
    ) == [("tiny", 300)]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_suggestions_match_brute_force_scoring(request, session, tmp_path, output):
    rng = np.random.default_rng(7)
    # The small group shares its value of `a` with three larger groups, and its value of `b` with three others.
    group_specs = {
        f"large{i}": ({"a": 8 * (i % 2), "b": 8 - 8 * (i % 2)}, 60) for i in range(6)
    }
    group_specs |= {
        f"other{i}": ({name: rng.uniform(0, 6) for name in "abc"[i % 3 :]}, 2 + i)
        for i in range(12)
    }
    group_specs |= {"small": ({"a": 8, "b": 8}, 6), "blank": ({}, 3)}
    fill_map = {
        f"{group}-{i}X".upper(): group
        for group, (_, size) in group_specs.items()
        for i in range(size)
    }
    fill_map |= {f"SMALL-{i}B": "small" for i in range(10)}
    log_features = {
        economy: {
            name: rng.normal(centre, 0.01)
            for name, centre in group_specs[group][0].items()
        }
        for economy, group in fill_map.items()
    }
    log_features |= {
        f"NEW{i}": {name: rng.uniform(-2, 10) for name in "abc"[i % 3 :]}
        for i in range(150)
    }
    panel = [(POPULATION, economy, {2020: 1.0}) for economy in log_features]
    panel += [
        (name, economy, {2020: np.exp(values[name])})
        for economy, values in log_features.items()
        for name in values
    ]
    data_dir = write_tables(
        tmp_path, indicator_panel=panel, fill_map=list(fill_map.items())
    )
    suggestions_df = suggest_fill_groups(
        request.getfixturevalue(session), data_dir, output
    )
    suggested = dict(
        to_sorted_rows(suggestions_df.select("economy", "suggested_group"))
    )

    scales = {
        row["trait"]: row
        for row in pq.read_table(f"{output}/models/fill_groups/scales").to_pylist()
    }
    groups = pq.read_table(f"{output}/models/fill_groups/groups").to_pylist()

    def density(deviation: float, variance: float) -> float:
        return (1 + deviation**2 / (6 * variance)) ** -4.5 / variance**0.5

    def score(economy: str, group: dict) -> tuple[float, str]:
        total = np.log(group["members"])
        for feature, stats in group["profile"] or []:
            if (
                value := log_features[economy].get(feature.removeprefix("population:"))
            ) is not None:
                z = (value - scales[feature]["centre"]) / scales[feature]["scale"]
                total += (
                    np.log(
                        density(z - stats["mean"], stats["variance"]) / density(z, 1)
                    )
                    / 2
                )
        return round(total, 9), group["group"]

    assert len(suggested) == 160 and {suggested[f"SMALL-{i}B"] for i in range(10)} == {
        "small"
    }
    assert suggested == {
        economy: max(score(economy, group) for group in groups)[1]
        for economy in suggested
    }


def write_paired_economies(data_dir: Path, num_groups: int) -> str:
    """Write groups of two similar economies, each with a similar third one that is missing from the fill map."""
    rng = np.random.default_rng(num_groups)
    centres = {
        f"{i}-{suffix}": means
        for i, means in enumerate(rng.normal(0, 2, (num_groups, 3)))
        for suffix in "XYZ"
    }
    panel = [(POPULATION, economy, {2020: 1.0}) for economy in centres]
    for economy, means in centres.items():
        panel += [
            (name, economy, {2020: rng.lognormal(mean, 0.2)})
            for name, mean in zip("abc", means)
        ]
    fill_map = [
        (economy, f"group{economy[:-2]}")
        for economy in centres
        if not economy.endswith("Z")
    ]
    return write_tables(data_dir, indicator_panel=panel, fill_map=fill_map)


def test_materialization_count_does_not_grow_with_group_count(
    spark, tmp_path, monkeypatch
):
    calls_per_run = []
    original_materialize = group_suggestions.materialize
    monkeypatch.setattr(
        group_suggestions,
        "materialize",
        lambda df: calls_per_run[-1].append(df) or original_materialize(df),
    )
    for num_groups in (3, 70):
        calls_per_run.append([])
        assert (
            suggest_fill_groups(
                spark, write_paired_economies(tmp_path / str(num_groups), num_groups)
            ).count()
            == num_groups
        )
    assert len(calls_per_run[0]) == len(calls_per_run[1])


def test_suggestions_are_independent_of_tile_size(spark, tmp_path, monkeypatch):
    data_dir = write_paired_economies(tmp_path, 600)
    expected = to_sorted_rows(suggest_fill_groups(spark, data_dir))
    monkeypatch.setattr(group_suggestions, "TILE_VALUES", 700)
    assert to_sorted_rows(suggest_fill_groups(spark, data_dir)) == expected


def test_score_bounds_prune_most_candidates_without_changing_best_group(monkeypatch):
    rng = np.random.default_rng(3)
    z, means = (
        np.where(rng.random((n, 6)) < 0.15, np.nan, rng.normal(size=(n, 6)))
        for n in (300, 1300)
    )
    variances = rng.uniform(0.02, 0.5, means.shape)
    member_counts = rng.integers(1, 9, len(means))
    # The last 300 groups duplicate the first 300 and win the tie-break on group name.
    means[-300:], variances[-300:], member_counts[-300:] = (
        means[:300],
        variances[:300],
        member_counts[:300],
    )

    def to_feature_structs(**fields: np.ndarray) -> list[list[dict]]:
        is_observed = ~np.isnan(next(iter(fields.values())))
        return [
            [
                {"trait": str(col)}
                | {name: values[row, col] for name, values in fields.items()}
                for col in np.flatnonzero(mask)
            ]
            for row, mask in enumerate(is_observed)
        ]

    names = [f"{i:04d}" for i in range(len(means))]
    features = to_feature_structs(z=z, bin=np.round(np.arcsinh(z) * 8))
    economies = pa.table(
        {
            "economy": names[:300],
            "traits": features,
            "to_beat": pa.nulls(300, pa.float64()),
        }
    )
    groups = pa.table(
        {
            "group": names,
            "members": member_counts,
            "shapes": to_feature_structs(mean=means, variance=variances),
        }
    )
    scored_counts = []
    original_score = group_scores._Tile.score
    monkeypatch.setattr(
        group_scores._Tile,
        "score",
        lambda *args: scored_counts.append(len(args[-1])) or original_score(*args),
    )
    ratios = (
        (1 + (z[:, None] - means) ** 2 / (6 * variances)) / (1 + z[:, None] ** 2 / 6)
    ) ** -4.5 / variances**0.5
    scores = np.round(np.log(member_counts) + np.nansum(np.log(ratios), axis=2) / 2, 9)
    assert group_scores.best_of_all(economies, groups)["group"].to_pylist() == [
        max(zip(s, names))[1] for s in scores
    ]
    assert sum(scored_counts) < scores.size / 10


def test_suggestions_ignore_held_out_labels(spark, awkward, tmp_path):
    query = f"""
        SELECT DISTINCT economy, fill_group AS known_group FROM indicator_panel LEFT JOIN stated USING (economy)
        WHERE fill_group IS NULL OR {HELD_OUT}
    """
    suggestions = (
        suggest_fill_groups(spark, awkward).dropna(subset="suggested_group").toArrow()
    )
    assert_same_rows(
        suggestions.drop_columns("suggested_group"),
        run_reference_sql(awkward, "peer_groups", query),
    )
    relabelled_map = run_sql(
        awkward,
        f"SELECT economy, if({HELD_OUT}, 'elsewhere', fill_group) AS fill_group FROM fill_map",
    )
    rerun_df = suggest_fill_groups(
        spark, copy_data_dir(awkward, tmp_path, fill_map=relabelled_map)
    )
    assert_same_rows(
        rerun_df.drop("known_group"), suggestions.drop_columns("known_group")
    )


@pytest.mark.parametrize(
    ("sheet", "suggestion"), [([], None), ([("A1", "only")], "only")]
)
def test_suggestions_handle_insufficient_training_data(
    spark, tmp_path, sheet, suggestion
):
    data_dir = write_tables(
        tmp_path,
        indicator_panel=[(GDP, "A1", {}), (GDP, "A2", {2020: 1})],
        fill_map=sheet,
    )
    assert ("A2", None, suggestion) in to_sorted_rows(
        suggest_fill_groups(spark, data_dir)
    )
