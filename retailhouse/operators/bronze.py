"""Bronze: the append-only history of raw records.

A record lands in bronze when no earlier load carried its ``row_id``
(compared as exact text). Records of one load never block each other, a
null ``row_id`` equals nothing and always lands, and a record re-sent in a
later load is ignored even when its values changed: the first load wins.

Applying loads one at a time in ascending ``load_id`` has a closed form,
which lets any number of pending loads be applied in one distributed job:
a keyed record lands exactly when its load is the first load, among the
pending ones, that carries its row id, and no already-stored record has it.
The first load per row id is a hash aggregate with map-side combining, so a
row id repeated across many records costs one partial row per task.

Few row ids occur more than once, so whole records are compared with a table of those
alone. Operators that make such a small table take a function ``keep`` that may store it
and return it as read back: Spark then knows that it is small and leaves the records where
they are (see :func:`retailhouse.plans.store.side_tables`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.functions import is_blank
from retailhouse.schemas import BRONZE_COLUMNS


#: Stands for the load of every stored record.
_BEFORE_ALL = -(2**63)

Keep = Callable[[DataFrame], DataFrame]


def as_planned(table: DataFrame) -> DataFrame:
    """Keeps nothing: the table stays a part of the plan that uses it."""
    return table


def landed_records(new_lines: DataFrame, stored: DataFrame | None = None, keep: Keep = as_planned) -> DataFrame:
    """Records of ``new_lines`` that land in bronze, applying its loads in ascending order.

    ``stored`` is the bronze already written (any DataFrame with a ``row_id``
    column); its row ids block re-sent records. All loads in ``new_lines``
    must come after every stored load.
    """
    ids = new_lines.select("row_id", "load_id")
    if stored is not None:
        ids = ids.unionByName(stored.select("row_id", F.lit(_BEFORE_ALL).alias("load_id")))
    resent = keep(
        ids.where(F.col("row_id").isNotNull())
        .groupBy("row_id")
        .agg(F.min("load_id").alias("first_load"), F.max("load_id").alias("last_load"))
        .where(F.col("first_load") < F.col("last_load"))
        .select("row_id", "first_load")
    )
    first = F.col("first_load").isNull() | (F.col("load_id") == F.col("first_load"))
    return new_lines.join(resent, "row_id", "left").where(first).select(*BRONZE_COLUMNS)


def repeated_ids(bronze: DataFrame, keep: Keep = as_planned) -> DataFrame:
    """Row ids, blank ones left out, that several records carry, each with the (load_id, line_no) of the newest.

    Ids are counted first, which needs no sort; only records of those found are then compared.
    """
    keyed = bronze.where(~is_blank(F.col("row_id"))).select("row_id", "load_id", "line_no")
    several = keep(keyed.groupBy("row_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("row_id"))
    return keyed.join(several, "row_id", "left_semi").groupBy("row_id").agg(F.max(F.struct("load_id", "line_no")).alias("newest"))


def latest_records(
    bronze: DataFrame, fields: list[str] = BRONZE_COLUMNS, repeated: DataFrame | None = None
) -> DataFrame:
    """Keep, per exact ``row_id`` text, the record with the greatest (load_id, line_no).

    Records whose row id is null or blank after trimming spaces are dropped.
    The pick is a max over a struct led by (load_id, line_no): an aggregate
    that combines partially on each task, so it needs no window buffer per
    row id and stays cheap when one row id is very frequent. Only ``fields`` are kept
    and shuffled, besides row_id, load_id and line_no. Given the :func:`repeated_ids`
    of ``bronze``, only their records take part in the pick and all others stay as they are.
    """
    others = [c for c in fields if c not in ("row_id", "load_id", "line_no")]
    columns = [c for c in BRONZE_COLUMNS if c in ("row_id", "load_id", "line_no", *others)]
    keyed = bronze.where(~is_blank(F.col("row_id"))).select(*columns)
    several = keyed if repeated is None else keyed.join(repeated, "row_id", "left_semi")
    newest = F.max(F.struct("load_id", "line_no", *others)).alias("r")
    picked = several.groupBy("row_id").agg(newest).select("row_id", "r.*").select(*columns)
    return picked if repeated is None else keyed.join(repeated, "row_id", "left_anti").unionByName(picked)


def load_audit(order_lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per load: records received, appended to bronze, skipped, and without a row id."""
    received = order_lines.groupBy("load_id").agg(
        F.max("loaded_at").alias("LoadedAt"),
        F.count(F.lit(1)).alias("Received"),
        F.count_if(is_blank(F.col("row_id"))).alias("NoRowId"),
    )
    appended = bronze.groupBy("load_id").agg(F.count(F.lit(1)).alias("Appended"))
    return (
        received.join(appended, "load_id", "left")
        .select(
            F.col("load_id").alias("LoadId"),
            "LoadedAt",
            "Received",
            F.coalesce("Appended", F.lit(0)).cast("bigint").alias("Appended"),
            (F.col("Received") - F.coalesce("Appended", F.lit(0))).cast("bigint").alias("Skipped"),
            "NoRowId",
        )
    )
