"""Create and read stores from configuration settings."""

import inspect
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sensorloom import storage
from sensorloom.sources.documents import DocumentStore, MongoStore
from sensorloom.sources.folders import FILE_FORMATS, CatalogStore, FolderStore
from sensorloom.sources.jdbc import DIALECTS, JdbcStore
from sensorloom.sources.store import Store
from sensorloom.sources.versioned import VersionedStore
from sensorloom.validation import require_one_of, require_non_empty

STORE_TYPES = {
    **{name: partial(FolderStore, file_format=name) for name in FILE_FORMATS},
    **{name: partial(JdbcStore, kind=name) for name in DIALECTS},
    "versioned": VersionedStore,
    "catalog": CatalogStore,
    "documents": DocumentStore,
    "mongodb": MongoStore,
}


def open_store(spark: SparkSession, settings: Mapping[str, Any] | None) -> Store:
    """Create the store named by the ``type`` setting, passing the remaining settings to its constructor."""
    store_kwargs = dict(require_non_empty(settings, "store"))
    store_type = require_one_of(
        str(store_kwargs.pop("type", None)).lower(), STORE_TYPES, "store type"
    )
    try:
        inspect.signature(STORE_TYPES[store_type]).bind(spark, **store_kwargs)
    except TypeError as exc:
        raise ValueError(f"Invalid settings for a {store_type} store: {exc}") from None
    return STORE_TYPES[store_type](spark, **store_kwargs)


def read_source(
    spark: SparkSession,
    store: Mapping[str, Any] | None = None,
    query: str | Mapping[str, Any] | None = None,
    table: str | None = None,
    snapshot: bool = False,
) -> DataFrame:
    """Read a full ``table`` or the result of a ``query`` from a store.

    Jobs scan their input several times. With ``snapshot``, the source is read only once. This is worthwhile for
    databases and for queries that join or aggregate, and isolates the job from concurrent writes to the source.
    """
    source = open_store(spark, require_non_empty(store, "source"))
    df = (
        source.read(table)
        if table and not query
        else source.query(require_non_empty(query, "query"))
    )
    return storage.snapshot(df, "source") if snapshot else df
