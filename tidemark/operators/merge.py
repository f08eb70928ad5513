"""Keyed merges expressed as joins: upsert, insert-if-absent, ordered merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidemark.operators.dedup import latest_per_key


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``source``, insert the rest, delete nothing.

    Source keys must be unique.  Keys compare with plain equality, so a NULL
    key never matches: such target rows stay and such source rows are added.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is absent from ``target`` (many rows may share a key)."""
    keys = list(keys)
    return source.join(target.select(*keys), on=keys, how="left_anti")


def merge_by_sequence(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Ordered upsert: per key keep whichever of stored and incoming rows sorts first.

    With ``order`` = (event time desc, batch desc) an older event arriving in
    a later batch cannot overwrite a newer one, and equal times go to the later batch.
    """
    return latest_per_key(stored.unionByName(incoming), keys, order)
