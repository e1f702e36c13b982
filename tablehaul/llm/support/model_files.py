"""Persist trained models in shared storage as sharded Parquet tables plus one file of bounded-size broadcast arrays."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from tablehaul.llm.support.workspace import save
from tablehaul.storage import Storage

_SCHEMA_KEY_PREFIX = "schema_of_"


def save_model(
    spark: SparkSession,
    path: str,
    model_type: str,
    values: Mapping[str, ArrayLike],
    **tables: DataFrame,
) -> None:
    """Write a model to a new or empty directory.

    ``tables`` stay partitioned by ``part``. ``values`` are written last, so an interrupted save cannot be loaded.
    """
    storage = Storage(spark)
    if storage.names(path):
        raise FileExistsError(f"{path} is not empty")
    for name, table in tables.items():
        save(table, f"{path}/{name}", "part")
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **values,
        **{
            _SCHEMA_KEY_PREFIX + name: table.schema.toDDL()
            for name, table in tables.items()
        },
    )
    storage.write_bytes(f"{path}/{model_type}.npz", buffer.getvalue())


def load_model(spark: SparkSession, path: str, model_type: str) -> dict:
    """Load the values and tables written by ``save_model``, by name. Pickle is disabled to prevent code execution."""
    storage, model = Storage(spark), {}
    if not storage.exists(f"{path}/{model_type}.npz"):
        raise FileNotFoundError(f"{path} holds no complete {model_type} model")
    with np.load(
        io.BytesIO(storage.read_bytes(f"{path}/{model_type}.npz")), allow_pickle=False
    ) as arrays:
        for name, value in arrays.items():
            if name.startswith(_SCHEMA_KEY_PREFIX):
                table_name = name.removeprefix(_SCHEMA_KEY_PREFIX)
                model[table_name] = spark.read.schema(value.item()).parquet(
                    f"{path}/{table_name}"
                )
            else:
                model[name] = value if value.ndim else value.item()
    return model
