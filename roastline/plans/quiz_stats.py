"""Statistics of the quiz site: players, questions, and ratings of both on one scale."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import quiz as qz
from roastline.operators.ratings import rate
from roastline.plans.quiz import game_results
from roastline.session import work_dir
from roastline.sources.tables import read_table, stored


def quiz_player_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games, right answers and playing time per player, and over all games in a row without a player."""
    games = game_results(spark, base_dir)
    stats = games.rollup("user_fk").agg(
        F.grouping("user_fk").alias("total"), F.count("*").alias("games"), F.count("duration_seconds").alias("finished"), F.count_if("perfect").alias("perfect"),
        F.sum("questions").cast("bigint").alias("questions"), F.sum("right_answers").cast("bigint").alias("right_answers"), F.avg("duration_seconds").alias("mean_seconds"))
    return (stats.where("user_fk is not null or total = 1")
            .select("user_fk", "games", "finished", "perfect", "questions", "right_answers",
                    F.try_divide("right_answers", "questions").alias("right_share"), "mean_seconds"))


def _questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each test's questions; of elements that repeat a question's id, the first."""
    found = qz.questions_table(read_table(spark, base_dir, "quiz_tests")).where("question_id is not null")
    return (found.groupBy("test_id", "question_id").agg(F.min_by(F.struct("question_type_fk", "right_variants"), "position").alias("q"))
            .select("test_id", "question_id", "q.question_type_fk", "q.right_variants"))


def quiz_question_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each question of each test was answered, answered rightly and skipped."""
    questions = _questions(spark, base_dir)
    graded = (qz.graded_answers(read_table(spark, base_dir, "quiz_answers"), questions)
              .groupBy(F.col("test_fk").alias("test_id"), F.col("question_fk").alias("question_id"))
              .agg(F.count("*").alias("answers"), F.count_if("result").alias("right_answers"), F.count_if(F.col("user_answer").isNull()).alias("skipped")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("answers", "right_answers", "skipped")]
    return (questions.join(graded, ["test_id", "question_id"], "left")
            .select(F.col("test_id").alias("test_fk"), "question_id", "question_type_fk", *counts, (F.col("right_answers") / F.col("answers")).alias("right_share")))


def rate_players_and_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players by skill and questions by difficulty on one scale, from all graded answers."""
    graded = (qz.graded_answers(read_table(spark, base_dir, "quiz_answers"), _questions(spark, base_dir)).where("user_fk is not null")
              .groupBy(F.col("user_fk").alias("left"), F.struct("test_fk", "question_fk").alias("right"))
              .agg(F.count("*").alias("n"), F.count_if("result").alias("wins")))
    graded = stored(graded, os.path.join(work_dir(spark, "graded"), "matches"))
    # A game asks one player the questions of one test.
    players, questions = rate(graded, near="right.test_fk")

    def counted(side: str) -> DataFrame:
        return graded.groupBy(side).agg(F.sum("n").alias("answers"), F.sum("wins").alias("right_answers"))
    rows = players.join(counted("left"), "left").select(F.lit("player").alias("kind"), F.lit(None).cast("bigint").alias("test_fk"), F.col("left").alias("id"), "answers", "right_answers", "rating")
    return rows.unionByName(questions.join(counted("right"), "right").select(
        F.lit("question").alias("kind"), "right.test_fk", F.col("right.question_fk").alias("id"), "answers", "right_answers", "rating"))
