"""Shared definitions: the clustering features, their valid ranges and job defaults.

One list of :class:`FeatureSpec` drives every stage, so that ingest, cleaning,
scaling and clustering always agree on names, order and bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureSpec:
    """A clustering feature: its nutriment name in the source, its column and its range."""

    source_name: str
    column: str
    low: float
    high: float


# The five clustering nutrients, in feature order: source name, column, inclusive range.
FEATURES: tuple[FeatureSpec, ...] = (
    FeatureSpec("energy-kcal", "energy_kcal", 0.0, 1000.0),
    FeatureSpec("fat", "fat", 0.0, 100.0),
    FeatureSpec("carbohydrates", "carbohydrates", 0.0, 100.0),
    FeatureSpec("proteins", "proteins", 0.0, 100.0),
    FeatureSpec("sugars", "sugars", 0.0, 100.0),
)

# The nutrients that front-of-pack labels rate.
LABEL_NUTRIENTS = ("fat", "saturated-fat", "sugars", "salt")


def features_named(names: Sequence[str]) -> tuple[FeatureSpec, ...]:
    """The features of nutriments with these names; any but energy is given in grams per 100 g, from 0 to 100."""
    known = {f.source_name: f for f in FEATURES}
    return tuple(known.get(n) or FeatureSpec(n, n.replace("-", "_"), 0.0, 100.0) for n in names)


FEATURE_COLUMNS: tuple[str, ...] = tuple(f.column for f in FEATURES)
WANTED_NAMES: tuple[str, ...] = tuple(f.source_name for f in FEATURES)
KEY = "code"

# Job defaults. Nothing is capped unless a job asks for it; this is the size of a capped model input.
ROW_CAP = 100_000
SEED = 42
MIN_K = 2
MAX_K = 8
MAX_ITER = 50
TOLERANCE = 1e-4
OVERSAMPLING = 1.2


@dataclass(frozen=True)
class PipelineConfig:
    """Settings of the four batch stages; paths are chosen by the caller.

    ``nutrients`` are read, cleaned and kept; clusters are formed on the columns
    in ``features``, by default on all of them.
    """

    source_path: str
    work_dir: str
    row_cap: int | None = None
    seed: int = SEED
    min_k: int = MIN_K
    max_k: int = MAX_K
    max_iter: int = MAX_ITER
    tolerance: float = TOLERANCE
    nutrients: tuple[FeatureSpec, ...] = FEATURES
    features: tuple[str, ...] | None = None

    @property
    def raw_table(self) -> str:
        return f"{self.work_dir}/product_raw"

    @property
    def model_input_path(self) -> str:
        return f"{self.work_dir}/model_input"

    @property
    def model_path(self) -> str:
        return f"{self.work_dir}/model"

    @property
    def metrics_path(self) -> str:
        return f"{self.work_dir}/metrics"

    @property
    def predictions_path(self) -> str:
        return f"{self.work_dir}/model_output"

    @property
    def clusters_table(self) -> str:
        return f"{self.work_dir}/product_clusters"
