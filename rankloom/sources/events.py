"""Member activity: interaction events and weekly impression lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.tokens import has_bad_token, strict_id_array
from rankloom.sources.tables import quarantine_frame

INTERACTION_COLUMNS = ["user_id", "item_id", "interaction_type", "ts"]
# Interaction types: 1 click, 2 bookmark, 3 reply, 4 delete.
KNOWN_TYPES = [1, 2, 3, 4]
POSITIVE_TYPES = [1, 2, 3]


def interaction_problem(df: DataFrame):
    """Why an interaction row is invalid, or NULL when it is valid."""
    missing = F.lit(False)
    for c in INTERACTION_COLUMNS:
        missing = missing | F.col(c).isNull()
    return (F.when(missing, F.lit("missing"))
            .when(~F.col("interaction_type").isin(KNOWN_TYPES), F.lit("bad_type")))


def valid_interactions(raw: DataFrame) -> DataFrame:
    """Rows with all four fields set and a known type, unchanged; repeats stay.

    Repeated events are kept on purpose: every later frequency job counts them.
    """
    return raw.select(*INTERACTION_COLUMNS).where(interaction_problem(raw).isNull())


def interaction_quarantine(raw: DataFrame) -> DataFrame:
    """Rejected interaction rows with the reason ``missing`` or ``bad_type``."""
    flagged = raw.select(*INTERACTION_COLUMNS, interaction_problem(raw).alias("reason"))
    return quarantine_frame(flagged.where(F.col("reason").isNotNull()), "interactions",
                            ["user_id", "item_id"], "reason", INTERACTION_COLUMNS)


def positive_interactions(raw: DataFrame) -> DataFrame:
    """Valid clicks, bookmarks and replies as ``user_id, item_id`` (deletes dropped)."""
    valid = valid_interactions(raw)
    return valid.where(F.col("interaction_type").isin(POSITIVE_TYPES)).select("user_id", "item_id")


def _impression_lists(raw: DataFrame) -> DataFrame:
    arr = strict_id_array(F.col("items"))
    problem = (F.when(F.size(arr) == 0, F.lit("empty_list"))
               .when(has_bad_token(arr), F.lit("bad_token")))
    return raw.select("user_id", "year", "week", "items", arr.alias("item_ids"),
                      problem.alias("reason"))


def shown_items(raw: DataFrame) -> DataFrame:
    """One row per item shown: ``user_id, year, week, position, item_id``.

    Empty tokens are dropped and take no position. Repeated items within a list
    and repeated rows all stay. Rows without a usable item are left out (see
    :func:`impression_quarantine`).
    """
    lists = _impression_lists(raw).where(F.col("reason").isNull())
    return (lists.select("user_id", "year", "week", F.posexplode("item_ids").alias("pos", "item_id"))
            .select("user_id", "year", "week", (F.col("pos") + 1).cast("int").alias("position"),
                    "item_id"))


def impression_quarantine(raw: DataFrame) -> DataFrame:
    """Impression rows with no kept token (``empty_list``) or a non-integer token (``bad_token``)."""
    lists = _impression_lists(raw).where(F.col("reason").isNotNull())
    return quarantine_frame(lists, "impressions", ["user_id", "year", "week"], "reason",
                            ["user_id", "year", "week", "items"])


def shown_pairs(raw: DataFrame) -> DataFrame:
    """``user_id, item_id`` for every item occurrence shown (repeats kept)."""
    return shown_items(raw).select("user_id", "item_id")
