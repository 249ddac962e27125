"""Process a change feed of whole-file updates: ``update_id, file_name, change_kind, text, changed_at``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_KINDS = ("put", "delete")


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid updates."""
    is_known_kind = F.coalesce(F.col("change_kind").isin(*CHANGE_KINDS), F.lit(False))
    reason = (
        F.when(F.col("file_name").isNull(), "no file name")
        .when(F.col("changed_at").isNull(), "no change time")
        .when(~is_known_kind, "unknown change kind")
    )
    return updates.withColumn("reason", reason)


def update_version() -> Column:
    """Return the sort key for a file's updates, which is independent of arrival order."""
    return F.struct("changed_at", "update_id")


def get_latest_contents(updates: DataFrame) -> DataFrame:
    """Return ``changed_at, update_id, text`` from each file's latest valid update; ``text`` is null for deletes."""
    content = F.when(F.col("change_kind") == "put", F.col("text"))
    latest_update = F.max(F.struct("changed_at", "update_id", content.alias("text")))
    return (
        updates.groupBy("file_name")
        .agg(latest_update.alias("newest"))
        .select("file_name", "newest.*")
    )
