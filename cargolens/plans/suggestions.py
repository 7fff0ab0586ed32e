"""HS codes suggested from descriptions, for bills whose own code is missing or beyond repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.text import normalize_text, tokens
from cargolens.plans.repairs import repaired_code
from cargolens.session import cut_lineage
from cargolens.sources.tables import PROVIDER_COLUMNS, read_shipments

# Bills that each code is thought to have seen beforehand, with words as in all bills.
SMOOTHING = 2.0
ANY_CHAPTER = ""


def suggest_codes(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Suggest a code for each row of ``asked``, learned from the rows of ``known``.

    ``known`` has ``code`` and ``terms`` (distinct words), ``asked`` has ``id``, ``chapter``
    and ``terms``. Codes compete within the chapter, or all of them if the chapter is
    null or has no known code. Each is judged by naive Bayes: how common it is and how
    much more often than usual the words go with it. Returns ``id``, ``suggested`` and
    ``confidence``, the code's share of all candidates' probability. Ties go to the
    smaller code. Without known rows nothing is suggested and no row returned.
    """
    # There are at most 10,000 four-digit codes, twice for their own chapter and for all.
    chapters = F.explode(F.array(F.substring("code", 1, 2), F.lit(ANY_CHAPTER))).alias("chapter")
    codes = cut_lineage(known.groupBy("code").agg(F.count("*").alias("bills")).select("code", "bills", chapters))
    pairs = cut_lineage(known.select("code", F.explode("terms").alias("term")).groupBy("code", "term").agg(F.count("*").alias("n")))
    usual = pairs.groupBy("term").agg((F.sum("n") / F.lit(max(known.count(), 1))).alias("usual"))
    gains = pairs.join(usual, "term").select("code", "term", F.log1p(F.col("n") / (SMOOTHING * F.col("usual"))).alias("gain"), chapters)

    learned = F.broadcast(codes.select(F.col("chapter").alias("learned")).distinct())
    asked = asked.join(learned, F.col("chapter") == F.col("learned"), "left").select(
        "id", F.coalesce("learned", F.lit(ANY_CHAPTER)).alias("chapter"), F.array_sort("terms").alias("terms")
    )
    # Rows with the same chapter and words are one question.
    asked = cut_lineage(asked.withColumn("question", F.xxhash64("chapter", "terms")))
    questions = asked.groupBy("question").agg(F.first("chapter").alias("chapter"), F.first("terms").alias("terms"))
    questions = cut_lineage(questions.withColumn("size", F.size("terms")))

    found = questions.select("question", "chapter", "size", F.explode("terms").alias("term")).join(gains, ["chapter", "term"])
    commonest = codes.groupBy("chapter").agg(F.max_by("code", F.struct("bills", "code")).alias("code"))
    plain = questions.join(F.broadcast(commonest), "chapter").select("question", "chapter", "size", "code", F.lit(0.0).alias("gain"))
    candidates = found.select("question", "chapter", "size", "code", "gain").union(plain).groupBy("question", "chapter", "size", "code")
    judged = candidates.agg(F.sum("gain").alias("gain")).join(F.broadcast(codes), ["chapter", "code"])
    score = F.log("bills") + F.col("gain") + F.col("size") * F.log(SMOOTHING / (F.col("bills") + SMOOTHING))
    ranked = judged.groupBy("question").agg(F.array_agg(F.struct((-score).alias("cost"), "code")).alias("codes"))
    ranked = ranked.withColumn("best", F.array_min("codes"))
    total = F.aggregate("codes", F.lit(0.0), lambda sum_, c: sum_ + F.exp(F.col("best.cost") - c["cost"]))
    answers = ranked.select("question", F.col("best.code").alias("suggested"), (1 / total).alias("confidence"))
    return asked.join(answers, "question").select("id", "suggested", "confidence")


def suggest_hs_codes(spark: SparkSession, data_dir: str, held_out: int = 5) -> DataFrame:
    """A code for each bill that lacks a usable one, and as a check for one in ``held_out`` of the others.

    Bills held out teach nothing; copies of a bill are held out together.
    """
    chapter = F.coalesce("hscode_02", "hschapter")
    bills = cut_lineage(read_shipments(spark, data_dir).select(
        "record_id", chapter.alias("chapter"), repaired_code(F.col("hscode_04"), chapter).alias("code"),
        F.array_distinct(tokens(normalize_text("container_description_text"))).alias("terms"),
        (F.pmod(F.xxhash64(*PROVIDER_COLUMNS), F.lit(held_out)) == 0).alias("drawn"),
    ))
    asked = bills.where("code IS NULL OR drawn")
    answers = suggest_codes(bills.where("code IS NOT NULL AND NOT drawn"), asked.withColumnRenamed("record_id", "id"))
    return asked.join(answers, F.col("record_id") == F.col("id")).select(
        "record_id", F.col("code").isNotNull().alias("held_out"), "code", "suggested", "confidence"
    )
