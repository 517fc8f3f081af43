"""Test effect estimation on arbitrary tables against a brute-force estimate for each group."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staywise.cli import main
from staywise.learners.design import Target
from staywise.plans.effects import any_table
from staywise.plans.effects.any_table import EffectQuestion, estimate_on_table
from tests.brute_force import StandardizedRidge, expit, compute_tmle
from tests.support import assert_same_rows, read_csv_rows, defined, run_sql

QUESTION = EffectQuestion(
    "coupon", [Target("spend", binary=False), Target("returned")], ["age"], ["shop"]
)


def reference_group_effects(
    table: pd.DataFrame, spec: EffectQuestion, bounds: list[tuple]
) -> list[dict]:
    treatment, (group_col,), expected = spec.treatment, spec.groups, []
    predictors = [treatment, *spec.confounders]
    for group_value, group_rows in table.groupby(group_col, dropna=False):
        for outcome, binary in spec.outcomes:
            rows = group_rows[
                np.isfinite(group_rows[[*predictors, outcome]].astype(float)).all(
                    axis=1
                )
            ]
            key = {
                "outcome": outcome,
                group_col: None if pd.isna(group_value) else group_value,
            }
            counts = {"n": len(rows), "n_dropped": len(group_rows) - len(rows)}
            for g_bounds in bounds:
                psi = se = None
                if rows[treatment].nunique() > 1 and (span := np.ptp(rows[outcome])):
                    scaled = rows.assign(y=(rows[outcome] - rows[outcome].min()) / span)
                    q, g = StandardizedRidge(
                        scaled, predictors, "y", binary
                    ), StandardizedRidge(rows, predictors, treatment)
                    q1, q0 = (q(rows.assign(**{treatment: arm})) for arm in (1, 0))
                    a = rows[treatment].to_numpy(float)
                    y = scaled.y.to_numpy()
                    psi, se = span * np.array(
                        compute_tmle(a, y, g(rows), q1, q0, g_bounds)
                    )
                expected.append(
                    key
                    | counts
                    | {
                        "g_low": g_bounds[0],
                        "g_high": g_bounds[1],
                        "psi": psi,
                        "se": se,
                    }
                )
    return expected


def generate_customers() -> pd.DataFrame:
    """Generate synthetic customers. Older ones are more likely to get a coupon, whose true effect on spend is 3."""
    rng = np.random.default_rng(0)
    age = rng.integers(-2, 3, 600).astype(float)
    coupon = rng.random(600) < expit(age)
    spend = np.round(10 + 4 * age + 3 * coupon + rng.normal(size=600))
    table = pd.DataFrame(
        {
            "age": age,
            "coupon": coupon,
            "spend": spend,
            "returned": rng.integers(2, size=600) * 1.0,
        }
    )
    table["shop"] = [
        *["north"] * 380,
        *[None] * 200,
        *["all treated"] * 10,
        *["unknown ages"] * 9,
        "alone",
    ]
    table.loc[table.shop == "all treated", "coupon"] = True
    table.loc[table.shop == "unknown ages", "age"] = [np.nan, np.inf, -np.inf] * 3
    table.loc[::13, "spend"] = np.nan
    return table


def test_dialysis_effects_by_care_unit(spark, medium, tmp_path):
    stays = run_sql(
        medium, "FROM icustay_detail LEFT JOIN stay_first_day USING (stay_id)"
    ).to_pandas()
    dialysis = defined(medium, "dialysis_exposure").to_pandas()
    stays = stays.merge(defined(medium, "discharge_outcomes").to_pandas())
    stays["dialysed"] = stays.stay_id.isin(dialysis.stay_id[dialysis.rrt == 1])
    expected = reference_group_effects(
        stays, any_table.DIALYSIS_BY_UNIT, [(0.05, 0.95), (0.01, 0.6)]
    )
    effects = any_table.any_table_effects(spark, medium, str(tmp_path))
    assert_same_rows(effects.select(*expected[0]).toArrow(), expected, tolerance=1e-7)
    assert (
        len(read_csv_rows(tmp_path / "los"))
        == len(read_csv_rows(tmp_path / "mortality_90"))
        == len(expected) / 2
    )


def test_edge_case_groups_across_multiple_batches(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(any_table, "GROUPS_PER_BATCH", 2)
    expected = reference_group_effects(generate_customers(), QUESTION, [(0.3, 0.6)])
    effects = estimate_on_table(
        spark.createDataFrame(generate_customers()), QUESTION, bounds=[(0.3, 0.6)]
    )
    assert_same_rows(effects.select(*expected[0]).toArrow(), expected, tolerance=1e-7)


def test_ensemble_is_invariant_to_column_names_and_row_order(spark, tmp_path):
    spec = EffectQuestion("coupon", [Target("spend", binary=False)], ["age"])
    (baseline,) = estimate_on_table(
        spark.createDataFrame(generate_customers()), spec, ["glm", "forest"]
    ).collect()
    assert (
        baseline.psi == pytest.approx(3, abs=3 * baseline.se)
        and baseline.q_weights[1] + baseline.g_weights[1] > 0
    )

    generate_customers()[::-1].rename(
        columns={"coupon": "y0", "spend": "a", "age": "w.`0 x"}
    ).to_parquet(tmp_path / "table")
    cli_args = [
        "--treatment",
        "y0",
        "--continuous",
        "a",
        "--confounders",
        "w.`0 x",
        "--learners",
        "glm",
        "forest",
    ]
    main(
        [
            "estimate",
            "--table",
            str(tmp_path / "table"),
            "--output",
            str(tmp_path),
            *cli_args,
        ]
    )
    (cli_row,) = read_csv_rows(tmp_path / "a")
    actual = [cli_row["psi"], cli_row["se"], *cli_row["g_weights"].split()]
    assert list(map(float, actual)) == pytest.approx(
        [baseline.psi, baseline.se, *baseline.g_weights], rel=1e-9
    )


def test_empty_table_returns_no_rows(spark):
    assert (
        estimate_on_table(
            spark.createDataFrame(generate_customers()).where("false"), QUESTION
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("changes", "settings", "complaint"),
    [
        ({"confounders": ["shoe_size"]}, {}, "not columns of the table: shoe_size"),
        ({"confounders": ["shop"]}, {}, "not numeric columns: shop"),
        ({"confounders": ["spend"]}, {}, "twice"),
        ({"treatment": "age", "confounders": []}, {}, "other than 0 and 1 in age"),
        ({"outcomes": [Target("spend")]}, {}, "other than 0 and 1 in spend"),
        ({}, {"bounds": [(0.0, 0.9)]}, "bounds"),
        ({}, {"learners": ["boosting"]}, "boosting"),
    ],
)
def test_rejects_invalid_arguments(spark, changes, settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        estimate_on_table(
            spark.createDataFrame(generate_customers()),
            QUESTION._replace(**changes),
            **settings,
        )
