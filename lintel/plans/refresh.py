"""Run the five stages from a CSV export to saved models, resuming after an interruption.

Each stage reads the previous stage's output. Its completion record in ``_stages`` is cleared before
it starts and written only after its output is verified, so a partial write is never treated as
complete. The record tracks the input version and settings: a changed export, changed settings or a
rebuilt upstream stage all cause the stage to rerun.
"""

import logging
import uuid
from dataclasses import dataclass, field
from json import JSONDecodeError
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lintel.plans.bronze import build_bronze
from lintel.plans.features import FeatureTable, build_features
from lintel.plans.gold import build_gold
from lintel.plans.rules import CleaningRules
from lintel.plans.silver import build_silver, fit_cleaning_stats
from lintel.plans.training import TrainingSettings, train_models
from lintel.sources import files
from lintel.sources.tables import read_report

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "features", "training")

Record = dict[str, Any]


@dataclass(frozen=True)
class RefreshPipeline:
    """Builds the tables and models under ``output`` from the CSV files under ``export``."""

    spark: SparkSession
    export: str
    output: str
    csv_options: dict[str, str] = field(default_factory=dict)
    rules: CleaningRules = CleaningRules()
    training: TrainingSettings = TrainingSettings()

    def path(self, stage: str) -> str:
        """Return the output directory for ``stage``."""
        return f"{self.output}/{stage}"

    def table(self, stage: str) -> DataFrame:
        """Read the output table of one of the first four stages."""
        return self.spark.read.parquet(self.path(stage))

    def report(self, stage: str) -> Record:
        """Read the profile saved with a stage's table: shape, schema, nulls and sample rows."""
        return read_report(self.spark, self.path(stage))

    def run(self, through: str = STAGES[-1]) -> dict[str, Record]:
        """Refresh all stages up to and including ``through``; return their completion records."""
        records = {}
        for stage in STAGES[: STAGES.index(through) + 1]:
            record = self.record(stage)
            source = self._source(stage)
            if record.get("source") == source and self._is_intact(stage, record):
                log.info("%s is up to date", stage)
                records[stage] = record
            else:
                records[stage] = self._run(stage, source)
        return records

    def run_stage(self, stage: str) -> Record:
        """Run one stage from the upstream stage's saved output, even if it already completed."""
        return self._run(stage, self._source(stage))

    def record(self, stage: str) -> Record:
        """Return the completion record for ``stage``, or an empty dict if it has not completed."""
        if not files.exists(self.spark, self._record_path(stage)):
            return {}
        try:
            return files.read_json(self.spark, self._record_path(stage))
        except (JSONDecodeError, Py4JJavaError):
            # A truncated record fails either JSON parsing or the file system's checksum.
            return {}

    def _record_path(self, stage: str) -> str:
        return f"{self.output}/_stages/{stage}.json"

    def _run(self, stage: str, source: Record) -> Record:
        log.info("running %s", stage)
        files.write_json(self.spark, self._record_path(stage), {})
        record = {**self._build(stage), "source": source, "build": uuid.uuid4().hex}
        files.write_json(self.spark, self._record_path(stage), record)
        return record

    def _build(self, stage: str) -> Record:
        path = self.path(stage)
        match stage:
            case "bronze":
                stored_table = build_bronze(
                    self.spark, self.export, path, **self.csv_options
                )
            case "silver":
                bronze_df = self.table("bronze")
                stored_table = build_silver(
                    bronze_df, fit_cleaning_stats(bronze_df, self.rules), path
                )
            case "gold":
                stored_table = build_gold(self.table("silver"), path)
            case "features":
                stored_table = build_features(
                    self.table("gold"), path, self.training.max_levels
                )
            case _:
                features = FeatureTable.load(self.spark, self.path("features"))
                metrics_df = train_models(features, path, self.training).metrics
                return {"metrics": [row.asDict() for row in metrics_df.collect()]}
        upstream = STAGES[: STAGES.index(stage)]
        stored_table.store_report(
            self.record(upstream[-1])["rows"] if upstream else stored_table.row_count
        )
        return {"rows": stored_table.row_count}

    def _source(self, stage: str) -> Record:
        """Return a fingerprint of the current input version and settings for ``stage``."""
        settings = {
            "bronze": self.csv_options,
            "silver": self.rules,
            "training": self.training,
        }
        return {
            "input": self._input_version(stage),
            "settings": repr(settings.get(stage)),
        }

    def _input_version(self, stage: str) -> str:
        if stage == STAGES[0]:
            return files.version(self.spark, self.export)
        previous = STAGES[STAGES.index(stage) - 1]
        if not (record := self.record(previous)):
            raise ValueError(
                f"{stage} needs a finished {previous} stage in {self.output}"
            )
        return record["build"]

    def _is_intact(self, stage: str, record: Record) -> bool:
        """Check that a completed stage's output exists and matches any recorded row count."""
        if "rows" not in record:
            subdirs = ("models", "predictions", "metrics")
            return all(
                files.exists(self.spark, f"{self.path(stage)}/{name}")
                for name in subdirs
            )
        try:
            return self.table(stage).count() == record["rows"]
        except AnalysisException:
            return False
