"""A registry of named models that are replaced atomically.

Each model version is written to a new folder under ``fits``. A name resolves to a version through
the latest marker file in that name's folder, and the marker is written last. If retraining is
interrupted, the previous model therefore stays in service, intact and with its own preprocessing.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lintel.sources import files


@dataclass(frozen=True)
class Registry:
    """A model registry rooted at ``folder``. Only one job may publish to a name at a time."""

    spark: SparkSession
    folder: str

    def new_fit(self) -> str:
        """Return a unique folder path for a new model version."""
        return f"{self.folder}/fits/{uuid.uuid4().hex}"

    def publish(self, name: str, model_path: str) -> None:
        """Point ``name`` at the fully written model in ``model_path``."""
        version = len(self._markers(name))
        fit_id = model_path.rpartition("/")[2]
        files.write_json(
            self.spark, f"{self.folder}/{name}/{version:08d}_{fit_id}", {"fit": fit_id}
        )

    def fit_of(self, name: str) -> str | None:
        """Return the path of the latest model published as ``name``, or None if there is none."""
        markers = self._markers(name)
        return (
            f"{self.folder}/fits/{markers[-1].partition('_')[2]}" if markers else None
        )

    def _markers(self, name: str) -> list[str]:
        file_names = files.list_names(self.spark, f"{self.folder}/{name}")
        return [marker for marker in file_names if marker[0].isdigit()]
