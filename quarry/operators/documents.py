"""Document collections as DataFrames of nested rows.

A collection is a DataFrame with an ``_id`` column and any nested fields.
Conditions are Spark ``Column`` predicates; "one" means the match with the
lowest ``_id``. Every operation returns the new collection lazily.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root

ID = "_id"
# Operation names of an ordered change batch.
INSERT, REPLACE, UPDATE, UPSERT, DELETE = "insert", "replace", "update", "upsert", "delete"


def with_ids(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Gives each document a unique 64-bit ``_id``.

    Ids depend on the physical order of the input, so a collection should be
    stored once with its ids and read back, not recomputed.
    """
    cols = list(fields) if fields else df.columns
    return df.select(F.monotonically_increasing_id().alias(ID), *cols)


def find(df: DataFrame, condition: Column | None = None, one: bool = False) -> DataFrame:
    """All documents matching ``condition`` (all when None), or only the one with the lowest id."""
    out = df if condition is None else df.where(F.coalesce(condition, F.lit(False)))
    if one:
        return out.orderBy(ID).limit(1) if ID in df.columns else out.limit(1)
    return out


def aggregate(df: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Applies pipeline stages (each a DataFrame -> DataFrame function) in order."""
    out = df
    for stage in stages:
        out = out.transform(stage)
    return out


def insert_documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds documents whose fields may differ from the collection's; missing fields are NULL."""
    return df.unionByName(docs, allowMissingColumns=True)


def replace_one(df: DataFrame, condition: Column, doc: dict) -> DataFrame:
    """Replaces the whole first matching document by ``doc``, keeping its id."""
    target = df.where(F.coalesce(condition, F.lit(False))).agg(F.min(ID).alias("__target"))
    marked = df.crossJoin(F.broadcast(target))
    hit = F.col(ID) == F.col("__target")
    cols = [
        F.when(hit, F.lit(doc.get(c)).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c != ID else F.col(c)
        for c in df.columns
    ]
    return marked.select(*cols)


def update_documents(df: DataFrame, condition: Column, sets: dict[str, Column], many: bool = True) -> DataFrame:
    """Sets fields (top-level or ``a.b`` nested) on all matches, or on the first match only."""
    match = F.coalesce(condition, F.lit(False))
    base = df
    if not many:
        target = df.where(match).agg(F.min(ID).alias("__target"))
        base = df.crossJoin(F.broadcast(target))
        match = F.col(ID) == F.col("__target")
    out = base
    for path, value in sets.items():
        if "." in path:
            top, rest = path.split(".", 1)
            out = out.withColumn(top, F.when(match, F.col(top).withField(rest, value)).otherwise(F.col(top)))
        else:
            out = out.withColumn(path, F.when(match, value).otherwise(F.col(path)))
    return out.select(*df.columns)


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies an ordered batch of changes to a collection, as if one after the other.

    ``changes`` has ``_id``, ``seq`` (the order, unique per id), ``op``, ``doc``
    (a struct with the collection's fields) and ``fields`` (the fields an update
    sets). An ``upsert`` sets the document, a ``delete`` removes it, an
    ``insert`` counts only while the id is absent, a ``replace`` or ``update``
    only while it is there.

    The last upsert or delete of an id settles whether it exists at that point.
    From there on the first insert may create it, the last replacement after
    its creation gives the document, and later updates set single fields.

    Everything is grouped aggregation per id, so no id's change list is ever
    gathered in one place. Only documents whose id appears in the batch are
    joined with it; the others pass through. The batch is stored once in the
    shared checkpoint folder, as it is read several times.
    """
    fields = [c for c in df.columns if c != ID]
    shared_root(df.sparkSession)
    changes = changes.checkpoint()
    change, op, seq = F.struct("seq", "doc"), F.col("op"), F.col("seq")
    settled = changes.groupBy(ID).agg(
        F.max_by(F.struct("seq", "op", "doc"), F.when(op.isin(UPSERT, DELETE), seq)).alias("__set"),
        F.max_by(change, F.when(op == REPLACE, seq)).alias("__replaced"),
    )
    untouched = df.join(settled.select(ID), ID, "left_anti")
    existing = df.join(settled.select(ID), ID, "left_semi").select(
        ID, F.lit(True).alias("__existed"), F.struct(*fields).alias("__old"))
    created = changes.where(op == INSERT).join(settled.select(ID, F.col("__set.seq").alias("__from")), ID).where(
        F.col("__from").isNull() | (seq > F.col("__from"))
    ).groupBy(ID).agg(F.min_by(change, seq).alias("__created"))
    state = settled.join(created, ID, "left").join(existing, ID, "left")

    was_set = F.col("__set.op") == UPSERT
    stood = F.coalesce(was_set, F.col("__existed"), F.lit(False))
    before_all = F.lit(-(1 << 63)).cast("bigint")
    born = state.select(
        ID, "__replaced",
        F.when(stood, F.coalesce("__set.seq", before_all)).otherwise(F.col("__created.seq")).alias("__since"),
        F.when(was_set, F.col("__set.doc")).when(stood, F.col("__old")).otherwise(F.col("__created.doc")).alias("__doc"),
    ).where(F.col("__since").isNotNull())
    base = born.select(
        ID, F.greatest("__since", "__replaced.seq").alias("__since"),
        F.when(F.col("__replaced.seq") > F.col("__since"), F.col("__replaced.doc")).otherwise(F.col("__doc")).alias("__doc"),
    )
    updates = changes.where(op == UPDATE).join(base.select(ID, "__since"), ID).where(seq > F.col("__since"))
    per_field = []
    for f in fields:
        in_update = F.array_contains(F.col("fields"), f)
        per_field.append(F.max_by(F.col(f"doc.{f}"), F.when(in_update, F.col("seq"))).alias(f"__v_{f}"))
        per_field.append(F.max(F.when(in_update, F.lit(True))).alias(f"__has_{f}"))
    latest = updates.groupBy(ID).agg(*per_field)
    merged = base.join(latest, ID, "left")
    changed = merged.select(
        ID,
        *[F.when(F.coalesce(F.col(f"__has_{f}"), F.lit(False)), F.col(f"__v_{f}")).otherwise(F.col(f"__doc.{f}")).alias(f)
          for f in fields],
    )
    return untouched.select(ID, *fields).unionByName(changed)


def export_json_lines(df: DataFrame, fields: Sequence[str], path: str, condition: Column | None = None) -> None:
    """Writes matching documents as one compact JSON object per line (NULL fields left out)."""
    find(df, condition).select(F.to_json(F.struct(*fields)).alias("value")).write.mode("errorifexists").text(path)
