"""The category registry: the cumulative set of service names.

Existing names come from list objects: the registry object itself and the
hourly lists written by the categorize job. Bodies are split on any white
space with empty tokens dropped. New names come from categorized log lines
and are kept whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.logs import hour_of_path
from rivulet.functions.text import whitespace_tokens
from rivulet.operators.logs import categorized

# Object names of the registry and of the hourly category lists.
REGISTRY_OBJECT = "categories/registry.txt"
LIST_PREFIX = "categories/categories-"


def list_objects(objects: DataFrame, registry_object: str = REGISTRY_OBJECT, list_prefix: str = LIST_PREFIX) -> DataFrame:
    """The objects (``object_name, body``) that hold names; notes under the same prefix are ignored."""
    return objects.where(
        (F.col("object_name") == F.lit(registry_object)) | F.col("object_name").startswith(list_prefix)
    )


def existing_names(objects: DataFrame, registry_object: str = REGISTRY_OBJECT, list_prefix: str = LIST_PREFIX) -> DataFrame:
    """Distinct names (``category``) held by the registry and list objects."""
    return (
        list_objects(objects, registry_object, list_prefix)
        .select(F.explode(whitespace_tokens(F.col("body"))).alias("category"))
        .distinct()
    )


def merge_names(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct union of two ``category`` frames: idempotent and only growing."""
    return existing.select("category").unionByName(new.select("category")).distinct()


def unregistered(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of ``counts`` (keyed by ``category``) whose name is not registered."""
    return counts.join(registry.select("category"), "category", "left_anti")


def idle(registry: DataFrame, classified: DataFrame) -> DataFrame:
    """Registered names that no categorized line carries."""
    seen = categorized(classified).select("category").distinct()
    return registry.select("category").distinct().join(seen, "category", "left_anti")


def first_hours(classified: DataFrame) -> DataFrame:
    """``category, first_hour``: the first hour of receipt holding each service."""
    return categorized(classified).groupBy("category").agg(
        F.min(hour_of_path(F.col("file_path"))).alias("first_hour"))


def history(existing: DataFrame, classified: DataFrame) -> DataFrame:
    """The registry after replaying every hour in order, with the hour each name joined.

    Replaying hours in ascending order and adding each hour's names is the
    same as giving every new name the smallest hour that holds it; names that
    were already registered keep a null ``first_hour``.
    """
    base = existing.select("category").distinct().withColumn("first_hour", F.lit(None).cast("string"))
    joined = first_hours(classified).join(base.select("category"), "category", "left_anti")
    return base.unionByName(joined)


def retired_lists(objects: DataFrame, known: DataFrame | None = None, registry_object: str = REGISTRY_OBJECT,
                  list_prefix: str = LIST_PREFIX) -> DataFrame:
    """Merge the hourly lists, oldest first, and report what each brought: ``object_name, num_names, num_new``.

    A name is new in the first list that holds it, if neither the registry
    object nor ``known`` (``category``), the registry as last published, does.
    An object without names is reported with zeros.
    """
    place = F.struct(~(F.col("object_name") == registry_object), "updated_at", "object_name")
    held = list_objects(objects, registry_object, list_prefix).select(
        "object_name", place.alias("place"),
        F.explode_outer(F.array_distinct(whitespace_tokens(F.col("body")))).alias("category"))
    first = F.min("place").over(Window.partitionBy("category"))
    held = held.withColumn("first", first)
    if known is not None:
        old = known.select("category", F.lit(True).alias("old")).distinct()
        held = held.join(old, "category", "left").withColumn("first", F.when(F.col("old").isNull(), F.col("first")))
    return (
        held.where(F.col("object_name") != registry_object)
        .groupBy("object_name").agg(
            F.count("category").alias("num_names"),
            F.count_if(F.col("category").isNotNull() & (F.col("first") == F.col("place"))).alias("num_new"))
    )


def version_additions(files: DataFrame) -> DataFrame:
    """Each published version with the names that the published version before it lacks.

    ``files`` has ``object_name, version, names, written_at``; a version is
    published if it holds a ``_PUBLISHED`` object. Returns ``version,
    published_at, category``; a version that adds nothing has a null name.
    """
    marks = files.where(F.col("object_name").endswith("/_PUBLISHED"))
    published = marks.groupBy("version").agg(F.min("written_at").alias("published_at"))
    # One row per version: the history of a registry, not of the data.
    published = published.withColumn("before", F.lag("version").over(Window.orderBy("version")))
    held = files.select("version", F.explode("names").alias("category")).where(F.col("category").isNotNull()).distinct()
    earlier = held.select(F.col("version").alias("before"), "category")
    added = held.join(published, "version").join(earlier, ["before", "category"], "left_anti")
    return published.select("version", "published_at").join(added.select("version", "category"), "version", "left")
