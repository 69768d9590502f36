"""Matching members to postings by shared tags, without pairing every member with every posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators.topk import top_k, top_k_by_score
from rankloom.session import materialize

#: A tag is common from this share of all postings on.
COMMON_SHARE = 0.02


def tag_affinity(met: DataFrame, tagged: DataFrame, k: int = 30, common_share: float = COMMON_SHARE) -> DataFrame:
    """Each member's ``k`` postings with the highest sum of counts over shared tags: ``user_id, item_id, rank, score``.

    ``met`` is ``user_id, tag, count`` with positive whole counts, ``tagged``
    is ``item_id, tag``; neither repeats a pair. Ties go to the smaller item id.

    Rare tags are joined to their postings, which are few. Postings with the
    same common tags form a class, and a member's common tags are summed once
    per class instead of once per posting. Of a class only its ``k`` smallest
    ids can be among a member's best unless rare tags lift a posting further,
    and such postings come from the first join with their whole sum. Nor can
    more than ``k`` classes matter. So the result is exact, and a tag that
    stands on most postings costs a row per class.
    """
    tagged = materialize(tagged)
    postings = tagged.select("item_id").distinct().count()
    # At most (tags of an average posting) / common_share tags are common.
    common = tagged.groupBy("tag").count().where(F.col("count") > common_share * postings).select("tag")
    common = materialize(common)
    rare_met, rare_tagged = (df.join(F.broadcast(common), "tag", "left_anti") for df in (met, tagged))
    common_met, common_tagged = (df.join(F.broadcast(common), "tag", "left_semi") for df in (met, tagged))

    class_of = materialize(common_tagged.groupBy("item_id").agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    first = top_k(class_of, ["tags"], k, [F.col("item_id")], "place")
    classes = class_of.groupBy("tags").agg(F.min("item_id").alias("smallest")).withColumn("tag", F.explode("tags"))
    sums = materialize(common_met.join(classes, "tag").groupBy("user_id", "tags", "smallest").agg(F.sum("count").alias("score")))
    best = top_k(sums, ["user_id"], k, [F.col("score").desc(), F.col("smallest")])
    from_classes = best.select("user_id", "tags", "score").join(first.select("tags", "item_id"), "tags").select(
        "user_id", "item_id", "score")

    rare = rare_met.join(rare_tagged, "tag").groupBy("user_id", "item_id").agg(F.sum("count").alias("rare"))
    from_rare = (rare.join(class_of, "item_id", "left").join(sums.select("user_id", "tags", "score"), ["user_id", "tags"], "left")
                 .select("user_id", "item_id", (F.col("rare") + F.coalesce("score", F.lit(0))).alias("score")))
    # A posting found both ways has its whole sum in the second.
    found = from_classes.unionByName(from_rare).groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    return top_k_by_score(found, k).select("user_id", "item_id", "rank", "score")
