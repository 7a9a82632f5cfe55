"""What buyers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.analytics import distinct_review_pairs

#: A run of letters, with the marks that combine with them.
WORD = r"[\p{L}\p{M}]+"


def complaint_words(reviews: DataFrame, items: DataFrame, products: DataFrame, worst_score: int = 2) -> DataFrame:
    """Per product category, how many negative comments hold each word, and its share of them and of the others.

    A comment counts once for each category among its order's known products,
    and a word once for each comment. Both are made distinct before anything is
    shuffled by word.
    """
    comments = distinct_review_pairs(reviews).where(F.col("review_comment_message").isNotNull()).select(
        "order_id", F.coalesce(F.col("review_score") <= worst_score, F.lit(False)).alias("negative"),
        F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0))).alias("words"))
    bought = items.select("order_id", "product_id").join(products.select("product_id", "product_category_name"), "product_id")
    filed = comments.join(bought.select("order_id", "product_category_name").distinct(), "order_id")
    counts = (F.count_if("negative").alias("negative"), F.count_if(~F.col("negative")).alias("other"))
    totals = filed.groupBy("product_category_name").agg(*counts).select(
        "product_category_name", F.col("negative").alias("all_negative"), F.col("other").alias("all_other"))
    words = filed.select("product_category_name", "negative", F.explode("words").alias("word")).groupBy("product_category_name", "word").agg(*counts)
    return words.where("negative > 0").join(totals, "product_category_name").select(
        "product_category_name", "word", F.col("negative").alias("negative_comments"), (F.col("negative") / F.col("all_negative")).alias("negative_share"),
        F.when(F.col("all_other") > 0, F.col("other") / F.col("all_other")).alias("other_share"))
