"""The model registry: append-only tables of versions, alias changes and calibrations.

A registry holds one unnamed model and any number of named models, each with its own versions and
aliases. Wherever an alias is accepted, `name@alias` refers to an alias of a named model.

Its size scales with the number of models, never the number of transactions. Concurrent writers are
not supported.
"""

import re
from collections.abc import Iterable
from dataclasses import asdict, astuple, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.balances import FeatureStep
from riskloom.models.logistic import Calibration
from riskloom.models.trees import (
    NODE_SCHEMA,
    FraudModel,
    trees_from_nodes,
    trees_to_nodes,
)
from riskloom.session import create_small_dataframe
from riskloom.sources import files

# Aliases for the production model and its candidate replacement.
PRODUCTION = "produccion"
CHALLENGER = "challenger"

VERSION_SCHEMA = (
    f"version bigint, created_at timestamp_ntz, base_margin double, nodes array<struct<{NODE_SCHEMA}>>, "
    "feature_step struct<empty_balance double, suspicious_error double>, run_id string"
)
ALIAS_SCHEMA = (
    "change_id bigint, alias_name string, version bigint, set_at timestamp_ntz"
)
CALIBRATION_SCHEMA = (
    "version bigint, fitted_at timestamp_ntz, slope double, intercept double"
)


class UnknownModelError(LookupError):
    """Raised when an alias or version is not in the registry."""


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _to_model(row: Row, name: str | None) -> FraudModel:
    feature_step = (
        FeatureStep(**row.feature_step.asDict()) if row.feature_step else FeatureStep()
    )
    return FraudModel(
        row.base_margin,
        trees_from_nodes(row.nodes),
        feature_step,
        row.version,
        name,
        row.run_id,
    )


class ModelRegistry:
    """A directory-backed registry, scoped to one of its models. Tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        if name is not None and not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"a model name is made of letters, digits, '_', '.' and '-', unlike {name!r}"
            )
        self.spark = spark
        self.root = root
        self.name = name
        self._folder = root if name is None else f"{root}/models/{name}"
        self._versions_path = f"{self._folder}/model_versions.parquet"
        self._aliases_path = f"{self._folder}/model_aliases.parquet"
        self._calibrations_path = f"{self._folder}/model_calibrations.parquet"
        self._loaded: dict[int, FraudModel] = {}
        self._opened: dict[str, ModelRegistry] = {}

    def names(self) -> list[str]:
        """List the model names in the registry."""
        return [entry.name for entry in files.find(self.spark, self.root, "models/*")]

    def named(self, name: str) -> "ModelRegistry":
        """Return the same registry, scoped to the named model."""
        return self._opened.setdefault(name, ModelRegistry(self.spark, self.root, name))

    def locate(self, alias_ref: str) -> tuple["ModelRegistry", str]:
        """Resolve `name@alias` to a scoped registry and an alias. An unqualified alias refers to this model."""
        name, separator, alias = alias_ref.partition("@")
        return (self.named(name), alias) if separator else (self, alias_ref)

    def _versions(self) -> DataFrame:
        return files.read_or_empty(self.spark, self._versions_path, VERSION_SCHEMA)

    def _aliases(self) -> DataFrame:
        return files.read_or_empty(self.spark, self._aliases_path, ALIAS_SCHEMA)

    def _calibrations(self) -> DataFrame:
        return files.read_or_empty(
            self.spark, self._calibrations_path, CALIBRATION_SCHEMA
        )

    def moves(self) -> list[Row]:
        """Return all alias changes, ordered by effective time and then by `change_id`."""
        return sorted(
            self._aliases().collect(),
            key=lambda change: (change.set_at, change.change_id),
        )

    def aliases(self) -> dict[str, int]:
        """Return the version that each alias currently points to."""
        return {change.alias_name: change.version for change in self.moves()}

    def load_versions(self, versions: Iterable[int]) -> dict[int, FraudModel]:
        """Load the given versions. Versions are immutable, so each is read once and cached."""
        requested = set(versions)
        if uncached := requested.difference(self._loaded):
            rows = self._versions().filter(F.col("version").isin(*uncached)).collect()
            self._loaded |= {row.version: _to_model(row, self.name) for row in rows}
        if missing := requested.difference(self._loaded):
            raise UnknownModelError(
                f"{self._folder} has no model version {min(missing)}"
            )
        return {version: self._loaded[version] for version in sorted(requested)}

    def load_all(self) -> dict[int, FraudModel]:
        """Load every registered version."""
        models = {
            row.version: _to_model(row, self.name) for row in self._versions().collect()
        }
        if not models:
            raise UnknownModelError(f"{self._folder} has no model versions")
        return dict(sorted(models.items()))

    def load_aliases(self, *aliases: str) -> dict[str, FraudModel]:
        """Load the model for each alias, resolving all of them from a single read of the alias log."""
        version_by_alias = self.aliases()
        if missing := set(aliases).difference(version_by_alias):
            raise UnknownModelError(f"{self._folder} has no alias {min(missing)!r}")
        models = self.load_versions(version_by_alias[alias] for alias in aliases)
        return {alias: models[version_by_alias[alias]] for alias in aliases}

    def load(self, alias: str = PRODUCTION) -> FraudModel:
        """Load the model that the alias currently points to. Later alias changes do not affect the result."""
        registry, alias = self.locate(alias)
        return registry.load_aliases(alias)[alias]

    def timeline(
        self, alias: str = PRODUCTION, since: datetime | None = None
    ) -> list[tuple[datetime, FraudModel]]:
        """Return the alias history as (timestamp, model) pairs, oldest first and including rollbacks.

        If `since` is given, changes already superseded by that time are excluded.
        """
        registry, alias = self.locate(alias)
        changes = [change for change in registry.moves() if change.alias_name == alias]
        if not changes:
            raise UnknownModelError(f"{registry._folder} has no alias {alias!r}")
        while since and len(changes) > 1 and changes[1].set_at <= since:
            del changes[0]
        models = registry.load_versions(change.version for change in changes)
        return [(change.set_at, models[change.version]) for change in changes]

    def register(self, model: FraudModel) -> FraudModel:
        """Save the model's feature step and trees as the next version, and return the reloaded model."""
        version = (self._versions().agg(F.max("version")).first()[0] or 0) + 1
        nodes = trees_to_nodes(model.trees)
        row = (
            version,
            _utc_now(),
            model.base_margin,
            nodes,
            asdict(model.feature_step),
            model.run_id,
        )
        create_small_dataframe(self.spark, [row], VERSION_SCHEMA).write.mode(
            "append"
        ).parquet(self._versions_path)
        reloaded_model = self.load_versions([version])[version]
        if reloaded_model != replace(model, version=version, name=self.name):
            raise RuntimeError(
                f"version {version} in {self._folder} is not the model that was just stored"
            )
        return reloaded_model

    def set_alias(self, alias: str, version: int) -> None:
        """Point the alias at a registered version. Earlier changes stay in the log."""
        registry, alias = self.locate(alias)
        registry.load_versions([version])
        changes = registry.moves()
        change_id = max((change.change_id for change in changes), default=0) + 1
        # This change must take precedence even if clock skew gave an earlier one a future timestamp.
        set_at = max(
            [
                _utc_now(),
                *(change.set_at for change in changes if change.alias_name == alias),
            ]
        )
        change_df = create_small_dataframe(
            self.spark, [(change_id, alias, version, set_at)], ALIAS_SCHEMA
        )
        change_df.write.mode("append").parquet(registry._aliases_path)

    def set_calibration(self, version: int, calibration: Calibration) -> None:
        """Save a calibration for the version whose margins it was fitted to."""
        self.load_versions([version])
        df = create_small_dataframe(
            self.spark,
            [(version, _utc_now(), *astuple(calibration))],
            CALIBRATION_SCHEMA,
        )
        df.write.mode("append").parquet(self._calibrations_path)

    def calibration(self, version: int) -> Calibration:
        """Return the version's latest calibration, or the identity calibration if it has none."""
        latest = (
            self._calibrations()
            .filter(F.col("version") == version)
            .orderBy(F.desc("fitted_at"))
            .first()
        )
        return Calibration(latest.slope, latest.intercept) if latest else Calibration()

    def copy_to(self, root: str) -> "ModelRegistry":
        """Copy the entire registry to a new root and return the copy."""
        for name in (None, *self.names()):
            source = ModelRegistry(self.spark, self.root, name)
            target = ModelRegistry(self.spark, root, name)
            source._versions().write.parquet(target._versions_path)
            source._aliases().write.parquet(target._aliases_path)
            if files.exists(self.spark, source._calibrations_path):
                source._calibrations().write.parquet(target._calibrations_path)
        return ModelRegistry(self.spark, root, self.name)
