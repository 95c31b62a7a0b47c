"""Checkpointing for fits, so that an interrupted run can resume from its last saved pass."""

import hashlib
import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from lacuna.operators.model import Model
from lacuna.plans.recipe import ErrorMetrics
from lacuna.sources.storage import Location
from lacuna.sources.versions import Versions


@dataclass(frozen=True)
class Refit:
    """The singular values and vectors of one decomposition, with the error metrics of the preceding estimate."""

    errors: ErrorMetrics
    sigma: np.ndarray
    basis: np.ndarray


class FitCheckpoint:
    """Stores the refits for one combination of input cells and settings.

    The directory name is a hash of both, so checkpoints from other data or settings are never loaded.
    """

    def __init__(self, checkpoint_dir: str, cells: DataFrame, settings: object):
        fingerprint = cells.selectExpr(
            "count(*)",
            "sum(CAST(xxhash64(i, j, value) AS DECIMAL(38, 0)))",
            "bit_xor(xxhash64(value, j, i))",
        ).first()
        digest = hashlib.sha256(
            repr((tuple(fingerprint), settings)).encode()
        ).hexdigest()
        self._spark = cells.sparkSession
        self._versions = Versions(self._spark, f"{checkpoint_dir}/{digest[:32]}")

    def save(self, version: int, refit: Refit, model: Model | None = None) -> None:
        """Save a refit. Pass `model` to also save the full model when its vectors are too large for the record."""

        def write_version(version_dir: str) -> None:
            errors_json = np.array(json.dumps(asdict(refit.errors)))
            self._record(version_dir).write_arrays(
                errors=errors_json, sigma=refit.sigma, basis=refit.basis
            )
            if model:
                model.save(f"{version_dir}/model")

        self._versions.add(version, write_version)

    def refits(self) -> list[Refit]:
        """Load all fully written refits, in order."""
        return [
            self._read(version_dir) for version_dir in self._versions.folders().values()
        ]

    def model(self) -> Model:
        """Load the model saved with the latest refit."""
        return Model.load(self._spark, f"{self._versions.newest()}/model")

    def _record(self, version_dir: str) -> Location:
        return Location(self._spark, f"{version_dir}/refit.npz")

    def _read(self, version_dir: str) -> Refit:
        arrays = self._record(version_dir).read_arrays()
        return Refit(
            ErrorMetrics(**json.loads(arrays["errors"].item())),
            arrays["sigma"],
            arrays["basis"],
        )
