"""The end-to-end analysis, from raw log to results, as a single restartable job.

The output directory contains ``prepared`` (a data directory with the prepared events table),
``models`` and ``results`` (one CSV table per report or chart). Every run writes the same set of
tables, including empty ones, so a completed run overwrites all results of the previous run.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cartlens.functions.hashing import DEFAULT_SEED
from cartlens.models.examples import PENALTY, TrainingSpec
from cartlens.operators.charts import event_charts
from cartlens.operators.cleaning import VIEW_FRACTION
from cartlens.operators.itemsets import CATEGORY_MINING, PRODUCT_MINING, MiningSpec
from cartlens.operators.profiling import column_types, exploration_report, preview
from cartlens.operators.sampling import TRAIN_SHARE
from cartlens.sources.files import StepTracker, listing_fingerprint
from cartlens.sources.formats import CSV, PARQUET, read_folder, write_reports
from cartlens.sources.tables import EVENT_HISTORY
from cartlens.stages.mining import mine_and_report
from cartlens.stages.modelling import report_on_models
from cartlens.stages.preparation import RawLog, write_prepared_events
from cartlens.workspace import map_concurrently

logger = logging.getLogger(__name__)

PREPARE = "prepare"
# Downstream stages read only the prepared table, so they run concurrently.
STAGES = (PREPARE, "models", "rules", "charts", "profile")

_ITEMSET_EXPORT_SCHEMA = "items_str string, freq long, support double, itemset_size int"


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the input, determines the results."""

    input_format: str = PARQUET
    prepared_format: str = PARQUET
    view_fraction: float = VIEW_FRACTION
    seed: int = DEFAULT_SEED
    train_share: float = TRAIN_SHARE
    penalty: float = PENALTY
    product_mining: MiningSpec = PRODUCT_MINING
    category_mining: MiningSpec = CATEGORY_MINING

    def with_mining(self, **overrides) -> "Settings":
        """Return a copy with product mining overrides. Category mining uses the same events."""
        product_spec = self.product_mining.changed(**overrides)
        category_spec = self.category_mining.on_events_of(product_spec)
        return replace(self, product_mining=product_spec, category_mining=category_spec)

    def of_stage(self, name: str) -> tuple:
        """Return the settings a stage depends on. Preparation settings affect every stage."""
        stage_settings = {
            "models": (self.train_share, self.penalty),
            "rules": (self.product_mining, self.category_mining),
        }
        shared_settings = (
            self.input_format,
            self.prepared_format,
            self.view_fraction,
            self.seed,
        )
        return *shared_settings, *stage_settings.get(name, ())


class Workflow:
    """Orchestrates the stages for one input path and output directory."""

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_dir: str,
        settings: Settings = Settings(),
    ):
        self._spark = spark
        self._input_path = input_path
        self._output_dir = output_dir
        self._prepared_dir = f"{output_dir}/prepared"
        self.results_dir = f"{output_dir}/results"
        self._settings = settings
        self._ledger = StepTracker(spark, f"{output_dir}/_ledger")
        self._input_version = listing_fingerprint(spark, input_path)
        self._profile: DataFrame | None = None

    def unfinished(self) -> list[str]:
        """Return the stages not yet completed for the current input files and settings."""
        stale = [
            name
            for name in STAGES
            if not self._ledger.is_finished(name, self._version(name))
        ]
        return list(STAGES) if PREPARE in stale else stale

    def run(self) -> list[str]:
        """Run the unfinished stages and return their names.

        A stage is marked pending before its previous output is overwritten, and finished only
        after all its tables are written, so a restart never relies on partial output.
        """
        stages = self.unfinished()
        for name in stages:
            self._ledger.mark_pending(name)
        if PREPARE in stages:
            self._run_stage(PREPARE)
        map_concurrently(
            self._spark, self._run_stage, [name for name in stages if name != PREPARE]
        )
        return stages

    def product_itemsets(self) -> DataFrame:
        """Read the frequent product itemsets exported by a completed run."""
        if "rules" in self.unfinished():
            raise RuntimeError(
                f"{self._output_dir} has no finished rules for this input"
            )
        path = f"{self.results_dir}/product_itemsets"
        return read_folder(self._spark, path, _ITEMSET_EXPORT_SCHEMA, CSV)

    def _version(self, name: str) -> str:
        return f"{self._input_version} {self._settings.of_stage(name)}"

    def _run_stage(self, name: str) -> None:
        stages = {
            PREPARE: self._prepare,
            "models": self._train_models,
            "rules": self._mine_rules,
            "charts": self._chart_events,
            "profile": self._profile_events,
        }
        logger.info("stage %s started", name)
        stages[name]()
        self._ledger.mark_finished(name, self._version(name))
        logger.info("stage %s finished", name)

    def _prepared(self) -> DataFrame:
        fmt = self._settings.prepared_format
        path = EVENT_HISTORY.path_in(self._prepared_dir, fmt)
        return EVENT_HISTORY.read_path(self._spark, path, fmt)

    def _prepare(self) -> None:
        settings = self._settings
        prepared = write_prepared_events(
            RawLog(self._spark, self._input_path, settings.input_format),
            self._prepared_dir,
            f"{self.results_dir}/preparation_report",
            settings.prepared_format,
            settings.view_fraction,
            settings.seed,
            describe=exploration_report,
        )
        self._profile = prepared.profile

    def _train_models(self) -> None:
        settings = self._settings
        spec = TrainingSpec(settings.penalty, settings.train_share, settings.seed)
        report_on_models(
            self._prepared(), self.results_dir, f"{self._output_dir}/models", spec
        )

    def _mine_rules(self) -> None:
        specs = self._settings.product_mining, self._settings.category_mining
        mine_and_report(self._prepared(), *specs, self.results_dir)

    def _chart_events(self) -> None:
        write_reports(event_charts(self._prepared()), self.results_dir)

    def _profile_events(self) -> None:
        events = self._prepared()
        # Reuse the profile from the prepare stage, unless a restart skipped that stage.
        profile = exploration_report(events) if self._profile is None else self._profile
        tables = {
            "event_schema": column_types(events),
            "event_preview": preview(events),
            "event_profile": profile,
        }
        write_reports(tables, self.results_dir)
