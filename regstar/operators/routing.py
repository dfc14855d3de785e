"""Routing of free-text chat questions to canned queries by keyword scores.

Each intent scores the number of its keywords found as substrings of the
lower-cased question. The highest score wins, ties go to the intent declared
first, and no hit (or an empty or NULL question) falls back to the overview.
Routing is a projection of built-in expressions: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstar import domain as d
from regstar.functions.numbers import pct
from regstar.functions.text import row_text


def intent_columns(text: Column,
                   intents: Sequence[tuple[str, Sequence[str]]] = d.INTENT_KEYWORDS,
                   fallback: str = d.DEFAULT_INTENT) -> tuple[Column, Column]:
    """(intent, score) expressions for a text column."""
    lowered = F.lower(text)
    n = len(intents)
    candidates = []
    for i, (name, keywords) in enumerate(intents):
        score = None
        for kw in keywords:
            hit = F.when(lowered.contains(kw), F.lit(1)).otherwise(F.lit(0))
            score = hit if score is None else score + hit
        candidates.append(F.struct(score.cast("bigint").alias("score"),
                                   F.lit(n - i).alias("priority"), F.lit(name).alias("intent")))
    best = F.greatest(*candidates) if len(candidates) > 1 else candidates[0]
    intent = F.when(best["score"] > 0, best["intent"]).otherwise(F.lit(fallback))
    return intent, best["score"]


def route_questions(questions: DataFrame, text_col: str = "question",
                    id_col: str = "question_id") -> DataFrame:
    """One row per question: its id, routed intent and winning score."""
    intent, score = intent_columns(F.col(text_col))
    return questions.select(F.col(id_col), intent.alias("intent"), score.alias("score"))


def intent_counts(questions: DataFrame, text_col: str = "question") -> DataFrame:
    """Routed questions per calendar day and intent, with distinct sessions."""
    intent, _ = intent_columns(F.col(text_col))
    routed = questions.select(F.to_date("asked_at").alias("day"), intent.alias("intent"),
                              "session_id")
    return routed.groupBy("day", "intent").agg(
        F.count(F.lit(1)).cast("bigint").alias("questions"),
        F.count_distinct("session_id").cast("bigint").alias("sessions"))


def question_followups(questions: DataFrame) -> DataFrame:
    """How often one intent follows another within a chat session, and whether it was suggested.

    A session's questions are ordered by time, then id. They are paired within each day
    first; then each day's last question is paired with the next day's first, so no
    task sorts more than a session's day, however long a session lasts.
    """
    intent, _ = intent_columns(F.col("question"))
    asked = questions.where(F.col("session_id").isNotNull()).select(
        "session_id", F.to_date("asked_at").alias("day"), "asked_at", "question_id", intent.alias("intent"))
    in_day = Window.partitionBy("session_id", "day").orderBy("asked_at", "question_id")
    within = asked.select("session_id", "intent", F.lead("intent").over(in_day).alias("next_intent"))
    at = F.struct("asked_at", "question_id")
    days = asked.groupBy("session_id", "day").agg(F.min_by("intent", at).alias("first"),
                                                  F.max_by("intent", at).alias("last"))
    later = F.lead("first").over(Window.partitionBy("session_id").orderBy("day"))
    across = days.select("session_id", F.col("last").alias("intent"), later.alias("next_intent"))
    pairs = (within.unionByName(across).where(F.col("next_intent").isNotNull())
                   .groupBy("intent", "next_intent")
                   .agg(F.count(F.lit(1)).alias("followups"), F.count_distinct("session_id").alias("sessions")))
    every = F.sum("followups").over(Window.partitionBy("intent"))
    suggested = F.struct("intent", "next_intent").isin(
        *[F.struct(F.lit(a).alias("intent"), F.lit(b).alias("next_intent"))
          for a, following in d.SUGGESTED_FOLLOWUPS.items() for b in following])
    return pairs.select("intent", "next_intent", "followups", "sessions",
                        pct(F.col("followups"), every).alias("pct_of_intent"), suggested.alias("suggested"))


def answer_questions(questions: DataFrame, answers: dict[str, DataFrame]) -> DataFrame:
    """Every question with each row of its intent's answer, as text: (question_id, intent, answer).

    ``answers`` has the canned query's result by intent. Each is computed once, whatever
    the number of questions. An answer without rows gives one row with a NULL answer.
    """
    rows = None
    for name, answer in answers.items():
        told = answer.select(F.lit(name).alias("_intent"), row_text(answer).alias("answer"))
        rows = told if rows is None else rows.unionByName(told)
    routed = route_questions(questions).select("question_id", "intent")
    return routed.join(rows, F.col("intent") == F.col("_intent"), "left").select("question_id", "intent", "answer")
