"""Directory layout for a run's models, holdout sets and reports."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from chicane.operators.labels import FeatureRoles
from chicane.sources.folders import (
    Folder,
    Version,
    iter_committed_versions,
    get_next_version,
)
from chicane.sources.output_table import OutputTable

ROLES_DOCUMENT = "feature_lists.json"


def save_roles(roles: FeatureRoles, folder: Folder) -> None:
    folder.write_json(ROLES_DOCUMENT, asdict(roles))


def load_roles(folder: Folder) -> FeatureRoles:
    document = folder.read_json(ROLES_DOCUMENT)
    if document is None:
        raise FileNotFoundError(f"No feature lists in {folder.path}")
    return FeatureRoles(**document)


@dataclass(frozen=True)
class Holdout:
    """The test split before preprocessing, together with its feature names."""

    rows: DataFrame
    roles: FeatureRoles

    def save(self, folder: Folder) -> None:
        OutputTable(folder / "rows").write(self.rows)
        save_roles(self.roles, folder)

    @classmethod
    def load(cls, folder: Folder) -> "Holdout":
        return cls(OutputTable(folder / "rows").read(), load_roles(folder))


@dataclass(frozen=True)
class Training:
    """Artifact locations for one training version within a run.

    Each version has its own folder, so a model is never evaluated on another version's holdout
    set, which could contain its training rows.
    """

    version: Version

    @classmethod
    def begin(cls, spark: SparkSession, run_dir: str) -> "Training":
        return cls(get_next_version(Folder(spark, run_dir) / "trainings"))

    @classmethod
    def latest(cls, spark: SparkSession, run_dir: str) -> "Training":
        """Return the latest committed training version."""
        for version, _ in iter_committed_versions(Folder(spark, run_dir) / "trainings"):
            return cls(version)
        raise FileNotFoundError(f"No model found: {run_dir} holds no finished training")

    @property
    def models(self) -> Folder:
        return self.version.folder / "models"

    @property
    def holdout(self) -> Folder:
        return self.version.folder / "holdout"

    @property
    def validation_reports(self) -> Folder:
        return self.version.folder / "validation"

    @property
    def test_reports(self) -> Folder:
        return self.version.folder / "test"
