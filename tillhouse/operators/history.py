"""Build and update type 2 slowly changing dimensions (SCD2)."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.columns import align_to_schema


def versions(
    snapshots: DataFrame, key_col: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD2 history, starting a new version on each day that a tracked column changes.

    ``snapshots`` has one row per key and day, so the number of days bounds each window partition.
    """
    window = Window.partitionBy(key_col).orderBy(date_col)
    state = F.struct(*tracked_cols)
    end_date = F.date_sub(F.lead(date_col).over(window), 1)
    return (
        snapshots.withColumn("_opens", ~state.eqNullSafe(F.lag(state).over(window)))
        .filter("_opens")
        .select(
            key_col,
            F.row_number().over(window).alias("version"),
            *tracked_cols,
            F.col(date_col).alias("start_date"),
            end_date.alias("end_date"),
        )
        .withColumn("current_flag", F.isnull("end_date"))
    )


def apply_scd2_changes(
    history: DataFrame, snapshot: DataFrame, key_col: str, effective_date: date
) -> DataFrame:
    """Merge ``snapshot``, which holds each key's values on ``effective_date``, into ``history``.

    When values differ from the current version, it is closed on the previous day and a new version
    is inserted, with nulls in columns missing from ``snapshot``. A version starting on
    ``effective_date`` is updated in place, and one starting later is left unchanged.
    """
    tracked_cols = [name for name in snapshot.columns if name != key_col]
    updates = align_to_schema(
        snapshot, history.select(*snapshot.columns).schema
    ).select(
        key_col,
        F.lit(True).alias("current_flag"),
        F.struct(*tracked_cols).alias("_new"),
    )
    has_changed = F.col("_new").isNotNull() & (F.col("_new") != F.struct(*tracked_cols))
    should_close = has_changed & (F.col("start_date") < effective_date)
    is_correction = has_changed & (F.col("start_date") == effective_date)
    is_new_key = F.isnull("start_date")

    def build_version(**overrides: Column) -> Column:
        return F.struct(
            *[
                overrides.get(field.name, F.col(field.name))
                .cast(field.dataType)
                .alias(field.name)
                for field in history.schema
            ]
        )

    new_values = {name: F.col(f"_new.{name}") for name in tracked_cols}
    null_defaults = {
        name: F.lit(None)
        for name in history.columns
        if name not in (key_col, "current_flag")
    }
    closed_version = build_version(
        end_date=F.lit(effective_date - timedelta(days=1)), current_flag=F.lit(False)
    )
    existing_version = (
        F.when(should_close, closed_version)
        .when(is_correction, build_version(**new_values))
        .when(~is_new_key, build_version())
    )
    new_version = F.when(
        should_close | is_new_key,
        build_version(
            **null_defaults | new_values | {"start_date": F.lit(effective_date)}
        ),
    )
    return (
        history.join(updates, [key_col, "current_flag"], "full")
        .select(F.inline(F.array(existing_version, new_version)))
        .filter(F.col(key_col).isNotNull())
    )
