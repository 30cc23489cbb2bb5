"""Orchestrate the four batch jobs: run a full refresh, apply order updates or resume a failed run."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from martwright.errors import MissingDataError, StageError
from martwright.operators.churn.features import LABEL
from martwright.operators.churn.model import DEFAULT_SETTINGS, BoostingSettings
from martwright.operators.frames import create_small_dataframe, union_all
from martwright.operators.rfm import DEFAULT_SNAPSHOT
from martwright.plans import churn, profitability, updates
from martwright.plans.forecast import FORECAST, write_forecast
from martwright.plans.reporting import compute_control_totals, log, row_counts
from martwright.plans.warehouse import (
    build_warehouse,
    compute_warehouse_totals,
    write_fact_marts,
    write_rfm_mart,
)
from martwright.sources import filesystem
from martwright.sources.exports import Exports
from martwright.sources.folders import DatasetFolder, ResultFolder
from martwright.sources.warehouse import (
    FACT_TABLE,
    MONTHLY_REVENUE_TABLE,
    RFM_TABLE,
    Warehouse,
)

BUILD_STAGE = "warehouse_build"
MARTS_STAGE = "fact_marts"
FORECASTING_STAGE = "revenue_forecast_job"
TRAINING_STAGE = "churn_scoring_job"
RESCORING_STAGE = "churn_rescoring"
REPORTING_STAGE = "profitability_job"

_FULL_REFRESH_STAGES = (BUILD_STAGE, FORECASTING_STAGE, TRAINING_STAGE, REPORTING_STAGE)
_FACT_DOWNSTREAM_STAGES = (
    MARTS_STAGE,
    FORECASTING_STAGE,
    RESCORING_STAGE,
    REPORTING_STAGE,
)
# Maps a stage to the sub-stage whose outputs it also writes.
_INCLUDED_STAGES = {BUILD_STAGE: MARTS_STAGE, TRAINING_STAGE: RESCORING_STAGE}
# These stages read back their outputs and return each dataset's name and row count.
_CONTROL_TOTAL_STAGES = (BUILD_STAGE, REPORTING_STAGE)

# Marker file in the results folder that lists the latest run's pending stages.
_PENDING_STAGES_FILE = "_AGENDA"


class Stage(NamedTuple):
    """A pipeline job and its outputs, excluding those that a sub-stage can write."""

    run: Callable[[], object]
    folder: DatasetFolder
    outputs: tuple[str, ...]

    def is_complete(self) -> bool:
        """Return whether all outputs exist and are fully written."""
        return all(map(self.folder.is_complete, self.outputs))


@dataclass(frozen=True)
class RefreshPipeline:
    """Builds the warehouse from raw exports, then the forecast, churn scores and reports.

    Forecast models that use holidays fall back to the exported calendar if `holidays` is not set.
    """

    exports: Exports
    warehouse: Warehouse
    results: ResultFolder
    snapshot: date = DEFAULT_SNAPSHOT
    churn_settings: BoostingSettings = DEFAULT_SETTINGS
    forecast_model: str = "linear"
    holidays: DataFrame | None = None

    def run(self) -> DataFrame:
        """Run a full refresh and return the stored row count of each stage's datasets."""
        stages, counts = self._stages(), {}

        def run_and_record_counts(job: Callable[[], DataFrame]) -> None:
            counts.update({dataset: count for dataset, count, *_ in job().collect()})

        for name in _CONTROL_TOTAL_STAGES:
            stages[name] = stages[name]._replace(
                run=partial(run_and_record_counts, stages[name].run)
            )
        self._run(stages, _FULL_REFRESH_STAGES)
        counts.update(self.stored_rows(skip=counts))
        rows = [
            (stage_no, name, dataset, counts[dataset])
            for stage_no, name in enumerate(_FULL_REFRESH_STAGES, start=1)
            for output_stage in filter(None, (name, _INCLUDED_STAGES.get(name)))
            for dataset in stages[output_stage].outputs
            if dataset in counts
        ]
        schema = "stage_no bigint, stage string, dataset string, row_count bigint"
        return create_small_dataframe(self.warehouse.spark, rows, schema)

    def resume(self) -> list[str]:
        """Run the stages with missing or partially written outputs and return their names.

        To avoid stale results, also runs stages left pending by an interrupted run and all stages
        downstream of a rewritten table. Merged order updates are preserved: an intact fact table
        is left unchanged, and a rebuilt one restores them from its history.
        """
        stages, pending = self._stages(), self._agenda()
        if self.warehouse.has_pending():
            pending.add(MARTS_STAGE)
            self._note_agenda(pending)
            self.warehouse.finish_pending()
        pending.update(
            name for name, stage in stages.items() if not stage.is_complete()
        )
        if BUILD_STAGE in pending:
            pending.update(_FULL_REFRESH_STAGES)
        if MARTS_STAGE in pending:
            pending.update(_FACT_DOWNSTREAM_STAGES)
        return self._run(
            stages, pending - {_INCLUDED_STAGES.get(name) for name in pending}
        )

    def apply_updates(self, batch: DataFrame) -> list[str]:
        """Merge a batch of order updates, then refresh the marts and any existing results.

        Buyers are scored with the saved model, without retraining. After an interruption, `resume`
        makes all outputs consistent with the fact table, and the batch can be reapplied. Returns
        the names of the stages that ran.
        """
        if self._agenda():
            self.resume()
        self.warehouse.finish_pending()
        if not self.warehouse.is_complete(FACT_TABLE):
            raise MissingDataError(
                f"there is no {FACT_TABLE} to update: {self.warehouse.path(FACT_TABLE)}"
            )

        def merge_updates() -> None:
            details = updates.get_or_prepare_details(self.warehouse, self.exports)
            updates.restate_monthly_revenue(
                self.warehouse, self.results, batch, details
            )
            write_rfm_mart(self.warehouse, self.snapshot)

        stages = self._stages()
        stages[MARTS_STAGE] = stages[MARTS_STAGE]._replace(run=merge_updates)
        stages_to_refresh = {
            name for name in _FACT_DOWNSTREAM_STAGES if stages[name].is_complete()
        }
        return self._run(stages, {MARTS_STAGE, *stages_to_refresh})

    def stored_rows(self, skip: Collection[str] = ()) -> dict[str, int]:
        """Return the row count of every fully written dataset not listed in `skip`."""
        counts = {}
        for folder in (self.warehouse, self.results):
            dataset_names = [name for name in folder.declared if name not in skip]
            counts |= row_counts(
                folder, list(filter(folder.is_complete, dataset_names))
            )
        return counts

    def control_totals(self) -> DataFrame:
        """Return each dataset's stored row count and control total for reconciling runs."""
        forecast_gmv = when(col("is_forecast") == 1, col("yhat"))
        model_control_cols = {
            FORECAST: forecast_gmv,
            churn.PREDICTIONS: LABEL,
            churn.IMPORTANCES: None,
        }
        result_totals = compute_control_totals(
            self.results, model_control_cols | profitability.CONTROL_COLUMNS
        )
        return union_all([compute_warehouse_totals(self.warehouse), result_totals])

    def _stages(self) -> dict[str, Stage]:
        warehouse = self.warehouse
        results = self.results
        marts = (RFM_TABLE, MONTHLY_REVENUE_TABLE)
        return {
            BUILD_STAGE: Stage(
                lambda: build_warehouse(self.exports, warehouse, self.snapshot),
                warehouse,
                tuple(name for name in warehouse.declared if name not in marts),
            ),
            MARTS_STAGE: Stage(
                lambda: write_fact_marts(warehouse, self.snapshot), warehouse, marts
            ),
            FORECASTING_STAGE: Stage(self._forecast, results, (FORECAST,)),
            TRAINING_STAGE: Stage(
                lambda: churn.write_churn_scores(
                    warehouse, results, self.churn_settings
                ),
                results,
                (churn.IMPORTANCES, churn.MODEL),
            ),
            RESCORING_STAGE: Stage(
                lambda: churn.refresh_churn_scores(warehouse, results),
                results,
                (churn.PREDICTIONS,),
            ),
            REPORTING_STAGE: Stage(
                lambda: profitability.write_profitability_reports(warehouse, results),
                results,
                profitability.REPORTS,
            ),
        }

    def _forecast(self) -> None:
        holidays = self.holidays
        if (
            holidays is None
            and self.forecast_model != "linear"
            and self.exports.has("holidays")
        ):
            holidays = self.exports.read_checked("holidays")
        write_forecast(
            self.warehouse, self.results, model=self.forecast_model, holidays=holidays
        )

    def _run(self, stages: dict[str, Stage], pending: Collection[str]) -> list[str]:
        stage_names = [name for name in stages if name in pending]
        if stage_names:
            self._note_agenda(stage_names)
        for stage_no, name in enumerate(stage_names, start=1):
            log.info("starting %s", name)
            try:
                stages[name].run()
            except Exception as error:
                raise StageError(name, error) from error
            self._note_agenda(stage_names[stage_no:])
        return stage_names

    def _agenda(self) -> set[str]:
        return set(
            filesystem.read_marker(
                self.results.spark, self.results.path(_PENDING_STAGES_FILE)
            ).split()
        )

    def _note_agenda(self, stage_names: Collection[str]) -> None:
        filesystem.write_marker(
            self.results.spark,
            self.results.path(_PENDING_STAGES_FILE),
            "\n".join(stage_names),
        )
