"""Configuration and presets for the training jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from typing import Any

from cohortcast.learners import (
    BoostedTrees,
    ExtraTrees,
    Learner,
    NeuralNet,
    RandomForest,
)


@dataclass(frozen=True)
class Settings:
    """Training settings, defaulting to the full training budget. Any learner can replace a model's default one."""

    n_folds: int = 5
    fold_seed: int = 0
    app_row_limit: int | None = None

    boosted_activity: Learner = BoostedTrees(
        depth=6, rate=0.01, l1_penalty=1.0, max_rounds=100_000, patience=60
    )
    boosted_handset: Learner = BoostedTrees(
        depth=4, rate=0.01, l1_penalty=1.0, max_rounds=10_000, patience=60
    )
    net_activity: Learner = NeuralNet(
        hidden_layers=(1200, 1000), batch_size=128, max_epochs=20, n_bags=20
    )
    net_handset: Learner = NeuralNet(
        hidden_layers=(1200, 1000), batch_size=34, max_epochs=20, n_bags=20
    )
    extra_trees: Learner = ExtraTrees(n_trees=600, depth=7, feature_share=0.5)
    random_forest: Learner = RandomForest(n_trees=600, depth=7, feature_share=0.4)

    stack_boosted: Learner = BoostedTrees(
        depth=7, rate=0.01, min_split_gain=0.1, max_rounds=100_000, patience=50
    )
    stack_net: Learner = NeuralNet(
        hidden_layers=(1200, 1000), batch_size=34, max_epochs=20, n_bags=1
    )

    def changed(self, name: str, value: Any) -> Settings:
        """A copy with one setting changed. A learner's setting is named like ``extra_trees.n_trees``."""
        return _replace_nested(self, name.split("."), value)


def _replace_nested(settings: Any, field_path: list[str], value: Any) -> Any:
    name, *subpath = field_path
    field_names = [field.name for field in fields(settings)]
    if name not in field_names:
        raise ValueError(
            f"Unknown setting {name!r}; choose from {', '.join(field_names)}."
        )
    return replace(
        settings,
        **{
            name: (
                _replace_nested(getattr(settings, name), subpath, value)
                if subpath
                else value
            )
        },
    )


FULL = Settings()

_QUICK_BOOSTER_PARAMS = {"depth": 2, "rate": 0.8, "max_rounds": 6}
_QUICK_NET_PARAMS = {"hidden_layers": (64, 256), "max_epochs": 5}

# Trains the same models on all rows in seconds rather than hours. Intended for smoke tests and regression runs.
QUICK = Settings(
    boosted_activity=replace(FULL.boosted_activity, **_QUICK_BOOSTER_PARAMS),
    boosted_handset=replace(FULL.boosted_handset, rate=0.6, max_rounds=10),
    net_activity=replace(FULL.net_activity, **_QUICK_NET_PARAMS, n_bags=2),
    net_handset=replace(FULL.net_handset, **_QUICK_NET_PARAMS, batch_size=64, n_bags=2),
    extra_trees=replace(FULL.extra_trees, n_trees=20),
    random_forest=replace(FULL.random_forest, n_trees=20),
    stack_boosted=replace(FULL.stack_boosted, **_QUICK_BOOSTER_PARAMS),
    stack_net=replace(FULL.stack_net, **_QUICK_NET_PARAMS),
)

PRESETS = {"full": FULL, "quick": QUICK}
