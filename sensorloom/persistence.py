"""Saves fitted state (scalers, models, the output of a job step) so that another process can load it.

State is a tree of dataclasses marked ``@persistent``. Plain values and numpy arrays are serialized to one JSON file;
Spark writes DataFrames and ML models alongside it. Loading never unpickles, so it cannot execute untrusted code.
"""

import dataclasses
import importlib
import json
import uuid
from typing import Any, TypeVar

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorloom.storage import Files

_STATE_FILE = "state.json"
_CLASSES: dict[str, type] = {}

Class = TypeVar("Class", bound=type)


def persistent(cls: Class) -> Class:
    """Register a dataclass by class name so that it can be saved and loaded."""
    registered = _CLASSES.get(cls.__name__, cls)
    if registered.__module__ != cls.__module__:
        raise ValueError(
            f"{registered.__module__} already has a persistent class named {cls.__name__}"
        )
    _CLASSES[cls.__name__] = cls
    return cls


def is_saved(spark: SparkSession, folder: str) -> bool:
    return Files(spark).exists(f"{folder}/{_STATE_FILE}")


def save(spark: SparkSession, state: Any, folder: str) -> None:
    """Write ``state`` to ``folder``. The JSON file is written last, so an interrupted save is safe to retry."""

    def encode(value: Any) -> Any:
        if isinstance(value, DataFrame):
            name = f"table-{uuid.uuid4().hex}"
            value.write.parquet(f"{folder}/{name}")
            return {"table": name, "schema": value.schema.jsonValue()}
        if isinstance(value, MLWritable):
            name = f"model-{uuid.uuid4().hex}"
            value.save(f"{folder}/{name}")
            module = type(value).__module__.removeprefix("pyspark.ml.")
            return {"model": name, "module": module, "class": type(value).__name__}
        if dataclasses.is_dataclass(value):
            if type(value).__name__ not in _CLASSES:
                raise TypeError(
                    f"Mark {type(value).__name__} as @persistent to save it"
                )
            fields = {
                field.name: encode(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {"class": type(value).__name__, "fields": fields}
        if isinstance(value, np.ndarray):
            return {
                "array": value.ravel().tolist(),
                "shape": value.shape,
                "type": value.dtype.name,
            }
        if isinstance(value, dict):
            return {"entries": {key: encode(entry) for key, entry in value.items()}}
        if isinstance(value, list | tuple):
            return [encode(entry) for entry in value]
        return value.item() if isinstance(value, np.generic) else value

    Files(spark).create(f"{folder}/{_STATE_FILE}", json.dumps(encode(state)))


def load(spark: SparkSession, folder: str) -> Any:
    """Load the state written by ``save``. Tuples are deserialized as lists."""

    def decode(value: Any) -> Any:
        if isinstance(value, list):
            return [decode(entry) for entry in value]
        if not isinstance(value, dict):
            return value
        if "table" in value:
            return spark.read.schema(StructType.fromJson(value["schema"])).parquet(
                f"{folder}/{value['table']}"
            )
        if "model" in value:
            module = importlib.import_module(f"pyspark.ml.{value['module']}")
            return getattr(module, value["class"]).load(f"{folder}/{value['model']}")
        if "array" in value:
            return np.array(value["array"], dtype=value["type"]).reshape(value["shape"])
        if "entries" in value:
            return {key: decode(entry) for key, entry in value["entries"].items()}
        if value["class"] not in _CLASSES:
            raise ValueError(
                f"Import the module that defines {value['class']} before loading {folder}"
            )
        return _CLASSES[value["class"]](
            **{name: decode(entry) for name, entry in value["fields"].items()}
        )

    return decode(json.loads(Files(spark).read(f"{folder}/{_STATE_FILE}")))
