"""Persistence for fitted models, so a model trained on one corpus can be applied to others.

A model is a directory with Parquet for tables that grow with the corpus and ``model.json`` for bounded-size values.
The JSON manifest is written last, so a directory without it is incomplete. Nothing is pickled or overwritten.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from tracetide.sources.filesystem import FileSystem


def write_model(
    spark: SparkSession, path: str, kind: type, values: dict, **tables: DataFrame
) -> None:
    """Save a model of class ``kind``. NumPy arrays and scalars in ``values`` are read back as Python built-ins."""
    fs = FileSystem(spark, path, editable=True)
    manifest_path = f"{path}/model.json"
    if fs.exists(manifest_path):
        raise FileExistsError(manifest_path)
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    manifest = {"kind": kind.__name__, "tables": list(tables), "values": values}
    fs.publish_text(
        manifest_path, json.dumps(manifest, default=lambda array: array.tolist())
    )


def read_model(spark: SparkSession, path: str, kind: type) -> dict:
    """Load a saved model's values and tables, keyed by name. Raises ``ValueError`` if its class is not ``kind``."""
    fs = FileSystem(spark, path, editable=True)
    manifest_path = f"{path}/model.json"
    if not fs.exists(manifest_path):
        raise FileNotFoundError(f"{path} holds no finished model")
    manifest = json.loads(fs.read_text(manifest_path))
    if manifest["kind"] != kind.__name__:
        raise ValueError(f"{path} holds a {manifest['kind']}, not a {kind.__name__}")
    return manifest["values"] | {
        name: spark.read.parquet(f"{path}/{name}") for name in manifest["tables"]
    }
