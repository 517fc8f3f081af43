"""The study's effect grids: long-running jobs that checkpoint completed estimates and resume after interruption."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, INFECTION_STUDY, MAIN_COHORT, StudyConfig
from staywise.functions.flags import map_labels
from staywise.learners.ensemble import Hyperparameters
from staywise.learners.targeting import PROPENSITY_BOUNDS
from staywise.operators.encoding import compute_column_means, fill_with_means
from staywise.operators.fingerprint import digest, rows_fingerprint
from staywise.operators.reshape import union_all
from staywise.plans.analysis.cohorts import Cohort, build_analysis_for_cohorts
from staywise.plans.analysis.strata import STRATUM_COLUMNS
from staywise.plans.analysis.table import ANALYSIS_COLUMNS, check_numeric_columns
from staywise.plans.effects.effect_files import write_effect_files
from staywise.plans.effects.estimation import (
    EFFECT_KEY_COLUMNS,
    EFFECT_KEY_SCHEMA,
    EFFECT_SCHEMA,
    Estimand,
    GridDesign,
    estimate_effects,
    build_estimand_grid,
    build_model_stays,
    get_model_columns,
)
from staywise.session import cached, run_concurrently, literal_table, scratch_folder
from staywise.sources.batches import BatchTable
from staywise.sources.csv import read_csv, write_csv
from staywise.sources.schemas import parse_schema_fields
from staywise.sources.tables import Source, TableMap

logger = logging.getLogger(__name__)


def open_progress_table(spark: SparkSession, folder: str, cohort: Cohort) -> BatchTable:
    """Open a cohort's table of checkpointed estimates. The `inputs` column holds each estimate's input digest."""
    schema = f"{EFFECT_SCHEMA}, inputs string, saved_in_run int"
    return BatchTable(
        spark, f"{folder}/progress/{cohort.name}", EFFECT_KEY_COLUMNS, schema
    )


def estimate_pending_effects(
    progress: BatchTable | Mapping[str, BatchTable],
    stays: DataFrame,
    estimands: Sequence[Estimand],
    learners: Sequence[str],
    tuning: Hyperparameters = Hyperparameters(),
    bounds: tuple[float, float] = PROPENSITY_BOUNDS,
    batch_by: Callable[[Estimand], Hashable] | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Compute the estimates missing from `progress`, checkpoint each stratum, and return those saved for `estimands`.

    All estimands must belong to one cohort. A saved estimate is reused only if its input rows and settings are
    unchanged; otherwise it is replaced. `progress` is a single table or a mapping from outcome to table.

    The stays are materialized once, partitioned by race and risk cell, and each batch reads only its own partitions.
    Strata share no models, so batching by stratum duplicates no work. Unless `batch_by` is given, each stratum is its
    own batch, except that strata too small to fill a task are batched by race to share scans. A few batches run
    concurrently, widest risk range first. `max_batches` limits the number of batches in this run.
    """
    spark = stays.sparkSession
    input_digests = _inputs(stays, estimands, (tuple(learners), tuning, tuple(bounds)))
    tables = (
        progress
        if isinstance(progress, Mapping)
        else dict.fromkeys(input_digests, progress)
    )
    saved_rows = {
        table: table.read()
        .select(*EFFECT_KEY_COLUMNS, "inputs", "saved_in_run")
        .collect()
        for table in set(tables.values())
    }
    up_to_date_keys = {
        tuple(row[: len(EFFECT_KEY_COLUMNS)])
        for outcome, expected_digest in input_digests.items()
        for row in saved_rows[tables[outcome]]
        if (row.outcome, row.inputs) == (outcome, expected_digest)
    }
    run_number = 1 + max(
        (row.saved_in_run for rows in saved_rows.values() for row in rows), default=0
    )
    pending = [
        estimand for estimand in estimands if estimand.key not in up_to_date_keys
    ]
    grid = GridDesign.of(stays, pending) if pending else None
    batches = defaultdict(list)
    for estimand in sorted(pending, key=lambda e: e.stratum.start - e.stratum.end):
        batches[(batch_by or grid.batch_of)(estimand)].append(estimand)

    def process_batch(numbered_batch: tuple[int, list[Estimand]]) -> None:
        batch_number, batch = numbered_batch
        effects = estimate_effects(
            stays, batch, learners, tuning=tuning, bounds=bounds, grid=grid
        )
        with_metadata = effects.withColumns(
            {
                "inputs": map_labels("outcome", input_digests),
                "saved_in_run": F.lit(run_number),
            }
        )
        rows_by_stratum = defaultdict(list)
        for row in with_metadata.collect():
            rows_by_stratum[
                tables[row.outcome], tuple(row[name] for name in STRATUM_COLUMNS)
            ].append(row)
        for stratum_index, ((table, _), rows) in enumerate(rows_by_stratum.items()):
            stratum_effects = literal_table(spark, rows, table.schema).coalesce(1)
            table.append(
                stratum_effects,
                f"run-{run_number}-batch-{batch_number}-stratum-{stratum_index}",
            )
        paths = ", ".join(sorted({table.path for table, _ in rows_by_stratum}))
        logger.info(
            "saved batch %d of %d, with %d estimates, to %s",
            batch_number,
            len(batches),
            len(batch),
            paths,
        )

    def read_estimates(table: BatchTable) -> DataFrame:
        keys = [
            (*e.key, input_digests[e.outcome.name])
            for e in estimands
            if tables[e.outcome.name] is table
        ]
        requested_keys = literal_table(
            spark, keys, f"{EFFECT_KEY_SCHEMA}, inputs string"
        )
        return (
            table.read()
            .join(requested_keys, requested_keys.columns, "left_semi")
            .drop("inputs")
        )

    run_concurrently(
        spark, process_batch, enumerate(list(batches.values())[:max_batches], start=1)
    )
    return union_all(map(read_estimates, saved_rows))


def _inputs(
    stays: DataFrame, estimands: Sequence[Estimand], method: tuple
) -> dict[str, str]:
    """Compute a digest of the input rows, cohort and estimation method for each outcome."""
    (cohort,) = {estimand.cohort for estimand in estimands}
    outcomes = sorted({estimand.outcome for estimand in estimands})
    column_sets = [
        get_model_columns(cohort.predictors),
        *(["stay_id", outcome.name] for outcome in outcomes),
    ]
    shared_hash, *outcome_hashes = stays.agg(
        *(rows_fingerprint(stays, columns) for columns in column_sets)
    ).first()
    return {
        outcome.name: digest(shared_hash, outcome_hash, outcome, cohort, method)
        for outcome, outcome_hash in zip(outcomes, outcome_hashes)
    }


def run_effect_grid(
    analysis: DataFrame,
    output_dir: str | Mapping[str, str],
    outcomes: Sequence[str],
    cohort: str = MAIN_COHORT,
    library: str = "full",
    config: StudyConfig = DEFAULT_CONFIG,
    means: Mapping[str, float] | None = None,
    tuning: Hyperparameters = Hyperparameters(),
    bounds: tuple[float, float] = PROPENSITY_BOUNDS,
) -> DataFrame:
    """Estimate every treatment's effect on `outcomes` in a cohort's stays, and write one CSV per outcome.

    `cohort` and `library` name a configured cohort and list of learners. Missing confounders are imputed with
    `means`, which default to the column means of `analysis`. Propensities are clipped to `bounds`. A rerun on the
    same `output_dir` computes only estimates that are missing or whose input rows or settings have changed.

    `output_dir` may also map each outcome to a folder. Grids written to separate folders still share one
    training table and, in their common strata, the same propensity models.
    """
    cohort_spec = Cohort.configured(config, cohort)
    estimands = build_estimand_grid(config, cohort_spec, outcomes)
    outcomes_by_folder = defaultdict(list)
    progress = {}
    for outcome in outcomes:
        outcomes_by_folder[
            output_dir[outcome] if isinstance(output_dir, Mapping) else output_dir
        ].append(outcome)
    for folder, folder_outcomes in outcomes_by_folder.items():
        progress |= dict.fromkeys(
            folder_outcomes,
            open_progress_table(analysis.sparkSession, folder, cohort_spec),
        )
    model_columns = get_model_columns(cohort_spec.predictors, outcomes)
    required_columns = [
        name
        for name in analysis.columns
        if name in (*model_columns, *cohort_spec.defining_columns)
    ]
    with cached(analysis.select(*required_columns)) as cached_analysis:
        stays = cohort_spec.select(
            fill_with_means(cached_analysis, cohort_spec.predictors, means)
        )
        effects = estimate_pending_effects(
            progress, stays, estimands, config.learners(library), tuning, bounds
        )
    return union_all(
        write_effect_files(
            effects.filter(F.col("outcome").isin(folder_outcomes)).drop("saved_in_run"),
            folder,
        )
        for folder, folder_outcomes in outcomes_by_folder.items()
    )


def run_cohort_grids(
    tables: TableMap,
    folder: str,
    outcomes: Sequence[str],
    cohort_names: Sequence[str],
    config: StudyConfig,
) -> DataFrame:
    """Export each cohort's analysis CSV to `folder/analysis`, and the effects estimated from it to `folder/effects`.

    Missing confounders are imputed with means over all analysis stays, so a stay has the same values in every cohort.
    """
    cohorts = [Cohort.configured(config, name) for name in cohort_names]
    check_numeric_columns(outcomes)
    analysis = build_analysis_for_cohorts(tables, cohorts, list(ANALYSIS_COLUMNS))
    grids = []
    for cohort in cohorts:
        path = f"{folder}/analysis/{cohort.name}"
        write_csv(
            cohort.select(analysis).select(*parse_schema_fields(cohort.schema)), path
        )
        exported = read_csv(analysis.sparkSession, path, cohort.schema)
        means = compute_column_means(analysis, cohort.predictors)
        grids.append(
            run_effect_grid(
                exported,
                f"{folder}/effects",
                outcomes,
                cohort.name,
                config=config,
                means=means,
            )
        )
    return union_all(grids)


def binary_effect_grid(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    outcomes: Sequence[str] | None = None,
    cohort: str = MAIN_COHORT,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimate effects on mortality and the other binary outcomes in every stratum, with the five-learner ensemble."""
    return _run_single_grid(
        spark,
        source_dir,
        output_dir,
        outcomes or config.outcome_names("binary"),
        cohort,
        config,
    )


def continuous_effect_grid(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    outcomes: Sequence[str] | None = None,
    cohort: str = MAIN_COHORT,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimate effects (in days) on the four free-day outcomes in every stratum, with the five-learner ensemble."""
    return _run_single_grid(
        spark,
        source_dir,
        output_dir,
        outcomes or config.outcome_names("continuous"),
        cohort,
        config,
    )


def _run_single_grid(
    spark: SparkSession,
    source_dir: str,
    folder: str | None,
    outcomes: Sequence[str],
    cohort: str,
    config: StudyConfig,
) -> DataFrame:
    folder = folder or scratch_folder(spark, "effect_grid")
    effects = run_cohort_grids(
        Source(spark, source_dir), folder, outcomes, [cohort], config
    )
    return effects.drop("cohort", "se", "n_treated", "outcome_total")


def configured_infection_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    outcomes: Sequence[str] | None = None,
    config: StudyConfig = INFECTION_STUDY,
) -> DataFrame:
    """Estimate effects on hospital infections per configured cohort, using its own stays, confounders and periods."""
    folder = output_dir or scratch_folder(spark, "infection_study")
    outcomes = outcomes or config.outcome_names("binary")
    effects = run_cohort_grids(
        Source(spark, source_dir), folder, outcomes, list(config.cohorts()), config
    )
    count_columns = [
        "n",
        "n_treated",
        F.round("outcome_total").cast("bigint").alias("n_events"),
    ]
    return effects.select(
        *EFFECT_KEY_COLUMNS,
        *count_columns,
        "psi",
        "i_ci",
        "s_ci",
        "pvalue",
        "learners",
        "q_weights",
        "g_weights",
    )


def effect_grid_resume(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimate the mortality grid in three runs on one folder: the first treatment, the rest, then a no-op rerun.

    Returns the saved estimates, each with the number of the run that saved it.
    """
    cohort = Cohort.configured(config)
    learners = config.learners("regression")
    estimands = build_estimand_grid(config, cohort, ["mortality_in"])
    stays = build_model_stays(Source(spark, source_dir), cohort, ["mortality_in"])
    progress = open_progress_table(
        spark, output_dir or scratch_folder(spark, "resumed_grid"), cohort
    )
    estimate_pending_effects(
        progress,
        stays,
        estimands,
        learners,
        batch_by=lambda estimand: estimand.treatment,
        max_batches=1,
    )
    estimate_pending_effects(progress, stays, estimands, learners)
    saved_effects = estimate_pending_effects(progress, stays, estimands, learners)
    return saved_effects.select(
        "treatment",
        *STRATUM_COLUMNS,
        "n",
        "psi",
        "i_ci",
        "s_ci",
        "pvalue",
        "saved_in_run",
    )
