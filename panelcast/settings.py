"""Forecast timeline and model configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

DAYS_PER_WEEK = 7
N_FOLDS = 5


class SettingsError(ValueError):
    """Raised when settings are inconsistent or incompatible with the saved state being resumed."""


@dataclass(frozen=True)
class Timeline:
    """Day boundaries for a single-day forecast.

    The day before ``forecast_day`` is the lag day, whose labels feed the previous-day features.
    History ends one day earlier, so a row's label never leaks into its own profile.
    The weekday features use the weekday ``anchor_offset`` days before the forecast day.
    """

    forecast_day: int = 49
    recent_days: int = 8
    anchor_offset: int = 1

    @property
    def lag_day(self) -> int:
        return self.forecast_day - 1

    @property
    def cutoff_day(self) -> int:
        return self.forecast_day - 2

    @property
    def first_recent_day(self) -> int:
        return self.cutoff_day - self.recent_days + 1

    @property
    def anchor_weekday(self) -> int:
        return (self.forecast_day - self.anchor_offset - 1) % DAYS_PER_WEEK


@dataclass(frozen=True)
class Booster:
    """Hyperparameters for a gradient-boosted tree regressor.

    Training stops ``patience`` rounds after the best validation error; None disables early
    stopping.
    """

    max_depth: int = 8
    max_bins: int = 255
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 15
    learning_rate: float = 0.025
    max_rounds: int = 6000
    patience: int | None = 400
    seed: int = 42

    def __post_init__(self) -> None:
        if self.patience is not None and not 0 < self.patience < self.max_rounds:
            raise SettingsError("patience must be positive and below max_rounds")
        if not 0 < self.learning_rate <= 1:
            raise SettingsError("learning_rate must be above 0 and at most 1")


def _default_boosters() -> dict[str, Booster]:
    return {
        "full": Booster(),
        "column_sampled": Booster(max_depth=7, feature_share=0.8),
        "row_column_sampled": Booster(row_share=0.8, feature_share=0.8),
    }


def _default_refit_weights() -> dict[str, float]:
    return {"full": 0.55, "column_sampled": 0.45}


@dataclass(frozen=True)
class ForecastSettings:
    """Configuration for a model run.

    ``refit_weights`` maps the boosters refitted during self-training to their weights in its
    forecast; ``pseudo_share`` is the weight of that forecast in the final blend. ``parallel_fits``
    caps the number of fold models trained concurrently. ``rows_per_task`` bounds the partition
    size of the training data. It affects the model, because MLlib fits only a single partition.
    """

    timeline: Timeline = Timeline()
    n_folds: int = N_FOLDS
    boosters: Mapping[str, Booster] = field(default_factory=_default_boosters)
    ridge_penalty: float = 1.0
    refit_weights: Mapping[str, float] = field(default_factory=_default_refit_weights)
    pseudo_share: float = 0.4
    parallel_fits: int = 15
    rows_per_task: tuple[int, int] = (50_000, 1_000_000)

    def __post_init__(self) -> None:
        if self.n_folds < 2:
            raise SettingsError("cross-fitting needs at least two folds")
        if not self.refit_weights.keys() <= self.boosters.keys():
            raise SettingsError("refit_weights must name some of the boosters")

    def with_budget(self, **overrides: float | None) -> ForecastSettings:
        """Return a copy with the given ``Booster`` fields overridden in every booster."""
        boosters = {
            name: replace(booster, **overrides)
            for name, booster in self.boosters.items()
        }
        return replace(self, boosters=boosters)

    def only(self, name: str) -> ForecastSettings:
        """Return a copy that uses only the named booster."""
        return replace(
            self, boosters={name: self.boosters[name]}, refit_weights={name: 1.0}
        )

    def recipe(self) -> dict[str, Any]:
        """Return the settings that affect the models, normalized by a JSON round trip."""
        fields = {
            name: value
            for name, value in asdict(self).items()
            if name != "parallel_fits"
        }
        return json.loads(json.dumps(fields))


DEFAULT_TIMELINE = Timeline()

# Thousands of rounds at a low learning rate. Each tree level is a Spark job, so this takes many
# hours.
THOROUGH = ForecastSettings()

# The default for any data size: the same trees with a higher learning rate and short patience.
STANDARD = THOROUGH.with_budget(learning_rate=0.4, patience=3)

# A few shallow trees, for tests and trial runs.
QUICK = THOROUGH.with_budget(max_rounds=5, patience=2, max_depth=5, learning_rate=0.6)

PRESETS = {"quick": QUICK, "standard": STANDARD, "thorough": THOROUGH}
