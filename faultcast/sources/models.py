"""Save and load detectors as small Parquet tables that any SQL engine can query."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from faultcast.errors import InvalidInputError, MissingInputError
from faultcast.forest.model import Detector, Forest
from faultcast.forest.trees import LEAF, NODE
from faultcast.operators.scaling import Scaler
from faultcast.settings import MAX_MODEL_ROWS, VALIDATED
from faultcast.sources.files import Location
from faultcast.sources.store import Store
from faultcast.sources.tables import read_table, get_schema_ddl, table_path
from faultcast.workspace import run_concurrently

# Maps each TrainingSettings field to its name in the settings table.
_SETTING_NAMES = {
    "window": "window_n",
    "percentile": "percentile",
    "min_points": "min_points",
    "trees": "trees",
    "tree_rows": "tree_rows",
    "seed": "seed",
}
_FEATURES = "model_features"
_NODES = "model_nodes"
_SETTINGS = "model_settings"
_MODEL = "model"


def save_model(
    spark: SparkSession,
    detector: Detector,
    folder: str,
    instances: DataFrame | None = None,
) -> None:
    """Save a detector and its training instances, atomically replacing the model in ``folder``."""
    store = Store(spark, folder)
    stage_model(store, detector, instances)
    store.commit()


def stage_model(
    store: Store,
    detector: Detector,
    instances: DataFrame | None = None,
    name: str = _MODEL,
) -> None:
    """Stage a detector for the next commit. If the store has several, its ``model`` note identifies the current one."""
    effective_settings = replace(detector.settings, tree_rows=detector.forest.tree_rows)
    setting_values = {
        name: float(getattr(effective_settings, field))
        for field, name in _SETTING_NAMES.items()
    }
    setting_values["threshold"] = detector.threshold
    settings = pa.table(
        {"setting": list(setting_values), "amount": list(setting_values.values())}
    )
    tables = _to_dataframes(
        store.spark, {**_forest_to_arrow(detector.forest), _SETTINGS: settings}
    )
    if instances is not None:
        tables["model_instances"] = instances
    _write_tables(store.spark, tables, store.new_path(name))


def write_forest(spark: SparkSession, forest: Forest, folder: str) -> None:
    """Write only ``model_features`` and ``model_nodes`` to a new directory."""
    _write_tables(spark, _to_dataframes(spark, _forest_to_arrow(forest)), folder)


def load_model(spark: SparkSession, folder: str) -> Detector:
    """Load a detector from tables directly under ``folder``, or else from the latest version saved there."""
    features, nodes, settings_table = _read_arrow_tables(
        spark, resolve_model_folder(spark, folder), _FEATURES, _NODES, _SETTINGS
    )
    setting_values = {
        row["setting"]: row["amount"] for row in settings_table.to_pylist()
    }
    missing = [name for name in ("threshold", "window_n") if name not in setting_values]
    if missing:
        raise MissingInputError(f"The model in {folder} lacks the settings {missing}.")
    overrides = {
        field: setting_values[name]
        for field, name in _SETTING_NAMES.items()
        if name in setting_values
    }
    settings = replace(
        VALIDATED,
        **{
            field: x if field == "percentile" else int(x)
            for field, x in overrides.items()
        },
    )
    return Detector(
        _forest_from_arrow(features, nodes, settings.tree_rows),
        setting_values["threshold"],
        settings,
    )


def resolve_model_folder(spark: SparkSession, folder: str) -> str:
    """Return the directory containing the current model's tables."""
    if any(
        Location(spark, table_path(folder, name)).exists()
        for name in (_FEATURES, _NODES, _SETTINGS)
    ):
        return str(folder)
    store = Store(spark, folder)
    model_path = store.path_of(store.notes.get(_MODEL, _MODEL))
    if model_path is None:
        raise MissingInputError(f"There is no model in {folder}. Run training first.")
    return model_path


def read_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Read only the model's scaler, preserving the saved feature order."""
    return _scaler_from_arrow(
        *_read_arrow_tables(spark, resolve_model_folder(spark, folder), _FEATURES)
    )


def read_forest(
    spark: SparkSession, folder: str, tree_rows: int = VALIDATED.tree_rows
) -> Forest:
    """Read only the model's scaler and trees."""
    return _forest_from_arrow(
        *_read_arrow_tables(
            spark, resolve_model_folder(spark, folder), _FEATURES, _NODES
        ),
        tree_rows,
    )


def _read_arrow_tables(spark: SparkSession, folder: str, *names: str) -> list[pa.Table]:
    def collect_table(name: str) -> pa.Table:
        table = (
            read_table(spark, folder, name)
            .coalesce(1)
            .limit(MAX_MODEL_ROWS + 1)
            .toArrow()
        )
        if not len(table):
            raise MissingInputError(
                f"The table {name} in {folder} is empty. Run training first."
            )
        if len(table) > MAX_MODEL_ROWS:
            raise InvalidInputError(
                f"The table {name} in {folder} has more than {MAX_MODEL_ROWS} rows."
            )
        return table

    return run_concurrently(spark, *(partial(collect_table, name) for name in names))


def _scaler_from_arrow(features: pa.Table) -> Scaler:
    sorted_features = features.sort_by(
        [("feature_no", "ascending"), ("feature_name", "ascending")]
    )
    return Scaler(
        *(
            tuple(sorted_features[name].to_pylist())
            for name in ("feature_name", "center", "spread")
        )
    )


def _forest_from_arrow(
    features: pa.Table, node_table: pa.Table, tree_rows: int
) -> Forest:
    """Build a forest, reindexing trees from 0 in ID order. A node with a null feature or split threshold is a leaf."""
    scaler = _scaler_from_arrow(features)
    is_split = pc.and_(
        node_table["feature_name"].is_valid(), node_table["cut"].is_valid()
    )
    feature_idx = pc.if_else(
        is_split, pc.index_in(node_table["feature_name"], pa.array(scaler.names)), LEAF
    )
    if feature_idx.null_count:
        raise InvalidInputError(
            "The model's trees split on features that it does not list."
        )
    tree_ids, tree_idx = np.unique(
        node_table["tree_id"].to_numpy(), return_inverse=True
    )
    slots_per_tree = 1 << pc.max(node_table["node_no"]).as_py().bit_length()
    if len(tree_ids) * slots_per_tree > MAX_MODEL_ROWS:
        raise InvalidInputError(
            "The model's trees are too many or too deep to broadcast."
        )

    nodes = np.zeros(len(node_table), NODE)
    nodes["tree"], nodes["node"], nodes["feature"] = (
        tree_idx,
        node_table["node_no"].to_numpy(),
        feature_idx.to_numpy(),
    )
    nodes["n_rows"], nodes["cut"] = (
        node_table["n_rows"].to_numpy(),
        node_table["cut"].fill_null(0.0).to_numpy(),
    )
    node_exists = np.zeros((len(tree_ids), 2 * slots_per_tree), bool)
    node_exists[nodes["tree"], nodes["node"]] = True
    splits = nodes[nodes["feature"] != LEAF]
    has_children = (
        node_exists[splits["tree"], 2 * splits["node"]]
        & node_exists[splits["tree"], 2 * splits["node"] + 1]
    )
    if not (node_exists[:, 1].all() and has_children.all()):
        raise InvalidInputError(
            "One of the model's trees lacks its root or the child of a split."
        )
    return Forest(scaler, nodes, tree_rows)


def _forest_to_arrow(forest: Forest) -> dict[str, pa.Table]:
    scaler, nodes = forest.scaler, forest.nodes
    names = pa.array(scaler.names)
    is_leaf = nodes["feature"] == LEAF
    feature_columns = {
        "feature_name": names,
        "feature_no": np.arange(len(names)),
        "center": list(scaler.centers),
        "spread": list(scaler.spreads),
    }
    node_columns = {
        "tree_id": nodes["tree"].astype(np.int64),
        "node_no": nodes["node"].astype(np.int64),
        "feature_name": names.take(
            pa.array(nodes["feature"].astype(np.int64), mask=is_leaf)
        ),
        "cut": pa.array(nodes["cut"].astype(np.float64), mask=is_leaf),
        "n_rows": nodes["n_rows"].astype(np.int64),
    }
    return {_FEATURES: pa.table(feature_columns), _NODES: pa.table(node_columns)}


def _to_dataframes(
    spark: SparkSession, tables: Mapping[str, pa.Table]
) -> dict[str, DataFrame]:
    return {
        name: spark.createDataFrame(table, get_schema_ddl(name)).coalesce(1)
        for name, table in tables.items()
    }


def _write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, table_path(folder, name))
            for name, df in tables.items()
        ),
    )
