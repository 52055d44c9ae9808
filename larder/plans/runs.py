"""Run the pipeline steps in order, resume interrupted runs and audit their output."""

import logging
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import Config
from larder.plans.steps import STEPS, StepReport, run_step
from larder.sources.files import Folder
from larder.sources.inputs import create_local_df

log = logging.getLogger(__name__)


class RunJournal:
    """Event log for one run, stored as a small file per event so it survives application restarts.

    Opens the latest run if `resume` is set, and starts a new run otherwise.
    """

    def __init__(self, spark: SparkSession, root: str, resume: bool):
        self._folder = Folder(spark, root)
        runs = self._folder.children(".", "run-")
        latest_run_id = int(runs[-1].removeprefix("run-")) if runs else 0
        self.run = f"run-{latest_run_id if resume and runs else latest_run_id + 1:06d}"

    def record_start(self, step: str) -> None:
        self._folder.create_json(
            f"{self.run}/{step}-start-{self.starts(step) + 1}.json", {}
        )

    def starts(self, step: str) -> int:
        """Return the number of times the step has started in this run."""
        return len(self._folder.children(self.run, f"{step}-start-"))

    def record_finish(self, report: StepReport) -> None:
        self._folder.create_json(
            f"{self.run}/{report.step}-finish.json", asdict(report)
        )

    def finished(self, step: str) -> StepReport | None:
        """Return the step's report, or None if it has not finished in this run."""
        path = f"{self.run}/{step}-finish.json"
        return (
            StepReport(**self._folder.read_json(path))
            if self._folder.exists(path)
            else None
        )


def run_workflow(
    spark: SparkSession, config: Config, resume: bool = False
) -> list[StepReport]:
    """Run seed, extract, model and load in order, stopping if a step fails.

    A step is marked finished once its table is fully written. With `resume`, continue the latest
    run and skip its finished steps, which preserves the seeded ids.
    """
    journal = RunJournal(spark, config.journal_folder(), resume)
    reports = []
    for step in STEPS:
        if report := journal.finished(step):
            log.info("%s: already finished in %s", step, journal.run)
        else:
            report = run_step(spark, config, step, on_start=journal.record_start)
            journal.record_finish(report)
        reports.append(report)
    return reports


def audit_latest_run(spark: SparkSession, config: Config) -> DataFrame:
    """Count the attempts, output rows and invalid ids for each step of the latest run.

    `stray_ids` counts ids that are duplicated or missing from the raw table. Both `row_count` and
    `stray_ids` are null for unfinished steps.
    """
    journal = RunJournal(spark, config.journal_folder(), resume=True)
    finished_steps = [step for step in STEPS if journal.finished(step)]
    ids = create_local_df(spark, [], "id bigint, step string")
    for step in finished_steps:
        table = config.table(spark, config.table_names[step])
        ids = ids.union(table.read().select("id", F.lit(step)))
    id_counts = ids.groupBy("id").agg(
        *(F.count_if(ids.step == step).alias(step) for step in STEPS)
    )

    def audit_step(step: str) -> Column:
        occurrences = id_counts[step]
        is_finished = F.lit(step in finished_steps)
        is_invalid = (occurrences > 1) | ((occurrences > 0) & (id_counts["seed"] == 0))
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(journal.starts(step)).alias("starts"),
            F.when(is_finished, F.coalesce(F.sum(occurrences), F.lit(0))).alias(
                "row_count"
            ),
            F.when(is_finished, F.count_if(is_invalid)).alias("stray_ids"),
        )

    return id_counts.agg(F.array(*map(audit_step, STEPS)).alias("steps")).select(
        F.inline("steps")
    )
