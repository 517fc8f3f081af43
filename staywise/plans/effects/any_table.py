"""Per-group treatment effect estimation on any table, with configurable columns, learners and propensity bounds."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from staywise.functions import alias_columns
from staywise.functions.flags import flag
from staywise.learners.design import Design, Sample, Target
from staywise.learners.effects import (
    ESTIMATE_SCHEMA,
    effect_estimates,
    fit_effect_models,
)
from staywise.learners.ensemble import Effect, Hyperparameters, validate_learners
from staywise.learners.targeting import PROPENSITY_BOUNDS, validate_propensity_bounds
from staywise.operators.ordered import SkewAwareWindow
from staywise.operators.reshape import union_all
from staywise.operators.skew import skew_join
from staywise.plans.effects.effect_files import serialize_array_columns
from staywise.plans.features.demographics import with_admission, with_discharge_details
from staywise.plans.features.treatments import dialysis_exposure
from staywise.session import (
    run_concurrently,
    literal_table,
    scratch_folder,
    materialize_as_parquet,
)
from staywise.sources.csv import write_csv
from staywise.sources.schemas import parse_schema_fields
from staywise.sources.tables import Source

# Number of groups fitted together. Bounds the data collected to the driver regardless of the total group count.
GROUPS_PER_BATCH = 32
_KEY_SCHEMA = "group_no bigint, outcome_no int, g_low double, g_high double"
RESULT_COLUMNS = [
    "outcome",
    "g_low",
    "g_high",
    "n_dropped",
    *parse_schema_fields(ESTIMATE_SCHEMA),
]


class EffectQuestion(NamedTuple):
    """The binary treatment, outcome, confounder and grouping columns of an input table."""

    treatment: str
    outcomes: Sequence[Target]
    confounders: Sequence[str]
    groups: Sequence[str] = ()

    @property
    def variables(self) -> list[str]:
        return [
            self.treatment,
            *self.confounders,
            *(outcome.name for outcome in self.outcomes),
        ]

    def check(self, table: DataFrame) -> None:
        if missing := [
            name
            for name in [*self.variables, *self.groups]
            if name not in table.columns
        ]:
            raise ValueError(f"not columns of the table: {', '.join(missing)}")
        dtypes = {name: table.schema[name].dataType for name in self.variables}
        if non_numeric := [
            name
            for name, dtype in dtypes.items()
            if not isinstance(dtype, NumericType | BooleanType)
        ]:
            raise ValueError(f"not numeric columns: {', '.join(non_numeric)}")
        if not self.outcomes or len(dtypes) < len(self.variables):
            raise ValueError(
                "name at least one outcome, and no column twice as treatment, confounder or outcome"
            )
        if conflicting := [
            name for name in self.groups if name.lower() in RESULT_COLUMNS
        ]:
            raise ValueError(
                f"the result has its own {', '.join(conflicting)}; rename these group columns"
            )


DIALYSIS_BY_UNIT = EffectQuestion(
    treatment="dialysed",
    outcomes=(Target("mortality_90"), Target("los", binary=False)),
    confounders=(
        "admission_age",
        "sofa",
        "renal",
        "oasis",
        "urineoutput",
        "potassium_max",
    ),
    groups=("first_careunit",),
)
# Dialysis is rare, so the second pair tests sensitivity to the default lower bound.
SENSITIVITY_BOUNDS = (PROPENSITY_BOUNDS, (0.01, 0.6))


def estimate_on_table(
    table: DataFrame,
    spec: EffectQuestion,
    learners: Sequence[str] = ("glm",),
    bounds: Sequence[tuple[float, float]] = (PROPENSITY_BOUNDS,),
    tuning: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Return one targeted estimate per outcome, group and pair of propensity `bounds` (`g_low`, `g_high`).

    Null is a valid group key. `n` counts a group's rows whose treatment, confounders and outcome are all finite,
    and `n_dropped` counts the rest. Models are fitted once and reused for all bounds. Estimates are independent of
    column names and row order, and the table needs no ID column.
    """
    spec.check(table)
    validate_learners(learners)
    for pair in bounds:
        validate_propensity_bounds(pair)
    outcomes = [
        Target(f"y{i}", outcome.binary) for i, outcome in enumerate(spec.outcomes)
    ]
    predictors = ["a", *(f"w{i}" for i in range(len(spec.confounders)))]
    column_mapping = dict(
        zip([*predictors, *(outcome.name for outcome in outcomes)], spec.variables)
    )
    model_input = _prepare_model_input(
        table,
        column_mapping,
        spec.groups,
        ["a", *(name for name, binary in outcomes if binary)],
    )

    group_sizes = model_input.groupBy("group").agg(F.count("*").alias("size"))
    groups = materialize_as_parquet(
        SkewAwareWindow.sliced(group_sizes, [], ["group"])
        .sum_before(group_no=F.lit(1))
        .result(),
        "groups",
    )
    indexed = _with_row_ids(
        skew_join(model_input, groups.drop("size"), "group").drop("group")
    )
    batched = materialize_as_parquet(
        indexed.withColumn("batch", F.expr(f"group_no DIV {GROUPS_PER_BATCH}")),
        "batches",
        "batch",
    )
    spark = table.sparkSession
    n_groups = groups.count()
    folder = scratch_folder(table.sparkSession, "estimates")

    def process_batch(start: int) -> str:
        rows = batched.filter(F.col("batch") == start // GROUPS_PER_BATCH)
        group_numbers = range(start, min(start + GROUPS_PER_BATCH, n_groups))
        estimates = _estimate_batch(
            rows, group_numbers, predictors, outcomes, learners, bounds, tuning
        )
        estimates.write.parquet(path := f"{folder}/from-{start}")
        return path

    schema = f"{_KEY_SCHEMA}, {ESTIMATE_SCHEMA}"
    paths = run_concurrently(spark, process_batch, range(0, n_groups, GROUPS_PER_BATCH))
    estimates = (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else literal_table(spark, [], schema)
    )
    return estimates.join(groups, "group_no").select(
        F.lit([outcome.name for outcome in spec.outcomes])[F.col("outcome_no")].alias(
            "outcome"
        ),
        *(F.col("group")[f"k{i}"].alias(name) for i, name in enumerate(spec.groups)),
        "g_low",
        "g_high",
        (F.col("size") - F.col("n")).alias("n_dropped"),
        *parse_schema_fields(ESTIMATE_SCHEMA),
    )


def export_table_effects(
    effects: DataFrame, spec: EffectQuestion, folder: str
) -> DataFrame:
    """Write the result of `estimate_on_table` to `folder/<outcome>` as CSV, overwriting earlier exports."""
    for name, _ in spec.outcomes:
        outcome_effects = serialize_array_columns(
            effects.filter(F.col("outcome") == name)
        )
        sort_columns = [*map(_column, spec.groups), "g_low", "g_high"]
        write_csv(
            outcome_effects.orderBy(*sort_columns),
            f"{folder}/{quote(name, safe=' ').replace('.', '%2E')}",
        )
    return effects


def any_table_effects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the effect of dialysis on 90-day mortality and hospital days per care unit, over all uncleaned stays."""
    tables = Source(spark, source_dir)
    stays = (
        with_discharge_details(with_admission(tables["icustay_detail"], tables))
        .join(tables["stay_first_day"], "stay_id", "left")
        .join(dialysis_exposure(spark, source_dir), "stay_id", "left")
        .withColumn("dialysed", flag("rrt = 1"))
    )
    effects = estimate_on_table(stays, DIALYSIS_BY_UNIT, bounds=SENSITIVITY_BOUNDS)
    export_table_effects(
        effects, DIALYSIS_BY_UNIT, output_dir or scratch_folder(spark, "table_effects")
    )
    key_columns = ["outcome", "first_careunit", "g_low", "g_high"]
    return effects.select(
        *key_columns, "n", "n_dropped", "psi", "se", "i_ci", "s_ci", "pvalue"
    )


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _prepare_model_input(
    table: DataFrame,
    column_mapping: dict[str, str],
    groups: Sequence[str],
    flags: list[str],
) -> DataFrame:
    """Alias columns to their internal names, null out non-finite values, and pack group keys into a `group` struct."""
    values = {
        alias: _column(name).cast("double") for alias, name in column_mapping.items()
    }
    group_keys = {f"k{i}": _column(name) for i, name in enumerate(groups)} or {
        "everyone": F.lit(True)
    }
    model_input = materialize_as_parquet(
        table.select(
            F.struct(*alias_columns(group_keys)).alias("group"), *alias_columns(values)
        ),
        "units",
    )
    has_non_binary = model_input.agg(
        *(F.bool_or(~F.col(name).isin(0, 1)) for name in flags)
    ).first()
    if invalid_columns := [
        column_mapping[name]
        for name, is_invalid in zip(flags, has_non_binary)
        if is_invalid
    ]:
        raise ValueError(f"values other than 0 and 1 in {', '.join(invalid_columns)}")
    return model_input.withColumns(
        {
            name: F.when(F.abs(name) < float("inf"), F.col(name))
            for name in column_mapping
        }
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Number the rows of each group in order of a hash of their values, to distribute them evenly across folds.

    Row position only breaks ties between duplicate rows, which are interchangeable.
    """
    sort_keys = {
        "draw": F.xxhash64(*df.drop("group_no").columns),
        "tie": F.monotonically_increasing_id(),
    }
    hashed = materialize_as_parquet(df.withColumns(sort_keys), "drawn_units")
    return (
        SkewAwareWindow.sliced(hashed, ["group_no"], list(sort_keys))
        .sum_before(id=F.lit(1))
        .result()
        .drop(*sort_keys)
    )


def _estimate_batch(
    rows: DataFrame,
    groups: Sequence[int],
    predictors: Sequence[str],
    outcomes: Sequence[Target],
    learners: Sequence[str],
    bounds: Sequence[tuple[float, float]],
    tuning: Hyperparameters,
) -> DataFrame:
    group_outcomes = [
        (group, outcome_no, outcome)
        for group in groups
        for outcome_no, outcome in enumerate(outcomes)
    ]
    samples = [
        Sample(
            tuple(predictors),
            (outcome, Target("a")),
            f"group_no = {group} AND {outcome.name} IS NOT NULL",
        )
        for group, _, outcome in group_outcomes
    ]
    effects = {
        tuple(key): Effect(sample_index, "a", outcome.name)
        for sample_index, (*key, outcome) in enumerate(group_outcomes)
    }
    design = Design(rows.dropna(subset=list(predictors)), "id", samples)
    models = fit_effect_models(design, effects.values(), learners, tuning=tuning)
    return union_all(
        effect_estimates(
            models,
            {(*key, *pair): effect for key, effect in effects.items()},
            _KEY_SCHEMA,
            bounds=pair,
        )
        for pair in dict.fromkeys(map(tuple, bounds))
    )
