"""Model registry: store named model versions and track the active version for each area and horizon.

``model_versions`` is append-only. ``model_registry`` has one row per area and horizon and is updated
atomically, after the models are saved and the change is recorded in ``model_releases``. If a release
fails at any point, the active versions can therefore still be loaded, and a retry completes it.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridcast.arguments import validate_choice
from gridcast.checkpoints import materialize
from gridcast.functions.clock import timestamp_lit
from gridcast.operators.columns import alias_columns
from gridcast.operators.merge import find_new_rows
from gridcast.operators.picking import last_per_key
from gridcast.plans.features import MIN_TRAINING_READINGS
from gridcast.schemas import MODEL_KEYS
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import insert_new, upsert_into

log = logging.getLogger(__name__)

VERSIONS = "model_versions"
REGISTRY = "model_registry"
RELEASES = "model_releases"


def roll_back(warehouse: Warehouse, now: datetime, models: DataFrame) -> DataFrame:
    """Revert the areas and horizons in ``models`` to the version before their last release, without retraining.

    A rollback is not itself rolled back, so the operation is idempotent. Returns the changes to the registry.
    """
    entries = warehouse.read(REGISTRY).join(
        models.select(*MODEL_KEYS), list(MODEL_KEYS), "left_semi"
    )
    targets = entries.filter("previous_version IS NOT NULL").selectExpr(
        *MODEL_KEYS, "previous_version AS to_version"
    )
    return _activate_versions(warehouse, now, targets, "rollback")


def find_regressed_models(warehouse: Warehouse) -> DataFrame:
    """Return the areas and horizons whose active version has a higher test RMSE than the previous version."""
    entries = warehouse.read(REGISTRY)
    for role in ("active", "previous"):
        errors = warehouse.read(VERSIONS).selectExpr(
            *MODEL_KEYS, f"model_version {role}_version", f"run_rmse {role}"
        )
        entries = entries.join(errors, [*MODEL_KEYS, f"{role}_version"])
    return entries.filter("active > previous").select(*MODEL_KEYS)


def get_active_models(warehouse: Warehouse) -> DataFrame:
    active = warehouse.read(REGISTRY).selectExpr(
        *MODEL_KEYS, "active_version AS model_version"
    )
    return warehouse.read(VERSIONS).join(active, active.columns, "left_semi")


def _activate_versions(
    warehouse: Warehouse, now: datetime, targets: DataFrame, action: str
) -> DataFrame:
    registry = warehouse.table(REGISTRY)
    history = warehouse.table(RELEASES)
    current = registry.read().selectExpr(*MODEL_KEYS, "active_version AS from_version")
    changes = targets.join(current, list(MODEL_KEYS), "left").filter(
        "NOT from_version <=> to_version"
    )
    changes = materialize(
        changes.withColumns({"action": lit(action), "changed_at": timestamp_lit(now)})
    )

    # A failure between the two writes leaves the history ahead of the registry, so skip changes already recorded.
    latest_releases = last_per_key(history.read(), MODEL_KEYS, "release_id")
    count = history.append(
        find_new_rows(changes, latest_releases, [*MODEL_KEYS, "to_version"])
    ).count
    previous = col("from_version") if action == "activate" else lit(None)
    version_columns = alias_columns(
        active_version=col("to_version"), previous_version=previous
    )
    upsert_into(registry, changes.select(*MODEL_KEYS, *version_columns, "changed_at"))
    log.info("%s: %d models", action, count)
    return changes
