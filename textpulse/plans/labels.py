"""Jobs over human sentiment labels: majorities, agreement and scorer evaluation."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.report import label_sentiment, score4
from textpulse.operators import labels as L
from textpulse.operators.annotators import estimate_labels
from textpulse.operators.delivery import first_message_per_id
from textpulse.operators.evaluation import calibrate, precision_and_recall
from textpulse.operators.learning import naive_bayes_balance, predict_naive_bayes, token_valences, train_naive_bayes
from textpulse.operators.lexicon_versions import LexiconVersions, propose_update
from textpulse.operators.records import with_sentiment as add_score
from textpulse.operators.sequences import number_rows
from textpulse.plans.context import Tables
from textpulse.session import run_folder


def _votes(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.votes(Tables(spark, base_dir).table("post_labels"))


def majority_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled post's votes resolved into one majority label."""
    return L.majority(_votes(spark, base_dir))


def label_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts on which annotators disagree, for review."""
    return L.disagreements(_votes(spark, base_dir))


def annotator_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each annotator agrees with the majority label."""
    return L.annotator_agreement(_votes(spark, base_dir))


def _evaluated(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    labelled = L.labelled_posts(t.table("post_records"), t.table("post_labels"))
    scored = add_score(labelled, t.scorer)
    return scored.withColumn("predicted", label_sentiment("sentiment_score"))


def scorer_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the scorer's label against the human majority."""
    return L.confusion(_evaluated(spark, base_dir))


def evaluate_scorer_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the scorer against human labels, per platform."""
    return L.accuracy_by(_evaluated(spark, base_dir), "platform")


def tune_label_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The neutral-band threshold that best matches human labels."""
    return L.best_threshold(_evaluated(spark, base_dir))


def calibrate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely annotators are to call a post positive, for each sentiment score."""
    return calibrate(_evaluated(spark, base_dir))


def naive_bayes_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """A token-count naive Bayes classifier trained on human labels, applied to every post."""
    t = Tables(spark, base_dir)
    posts = t.table("post_records")
    training = L.labelled_posts(posts, t.table("post_labels"))
    model, priors = train_naive_bayes(training)
    return predict_naive_bayes(L.latest_post_rows(posts, extra=()), model, priors)


def learn_token_valences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-token valences learned from human labels, beside the current lexicon's."""
    t = Tables(spark, base_dir)
    training = L.labelled_posts(t.table("post_records"), t.table("post_labels"))
    return token_valences(training, t.lexicon())


def sample_posts_for_labeling(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A one-percent random sample of distinct posts per predicted label."""
    t = Tables(spark, base_dir)
    posts = add_score(first_message_per_id(t.parsed()), t.scorer).withColumn("label", label_sentiment("sentiment_score"))
    fractions = {lab: fraction for lab in ("positive", "negative", "neutral")}
    return posts.sampleBy("label", fractions, seed).select("id", "text", "label")


def label_queue_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """All posts without human labels, those first on which the lexicon scorer and naive Bayes differ most."""
    t = Tables(spark, base_dir)
    posts, labels = t.table("post_records"), t.table("post_labels")
    model, priors = train_naive_bayes(L.labelled_posts(posts, labels))
    voted = L.votes(labels).select(F.col("post_id").alias("id"))
    unlabelled = L.latest_post_rows(posts.join(voted, "id", "left_anti"), extra=())
    both = add_score(unlabelled, t.scorer).join(naive_bayes_balance(unlabelled, model, priors), "id")
    both = both.select("id", "text", score4("sentiment_score").alias("scorer_score"), "bayes_score")
    both = both.withColumn("disagreement", F.abs(F.col("scorer_score") - F.col("bayes_score")))
    queue = number_rows(both, [F.desc("disagreement"), F.asc("id")])
    return queue.select((F.col("seq") + 1).alias("rank"), *both.columns)


def estimate_true_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled post's likeliest label, trusting annotators as far as their votes prove reliable."""
    return estimate_labels(_votes(spark, base_dir))


TEST_START = datetime(2026, 5, 22, tzinfo=timezone.utc)


def validate_retrained_model(spark: SparkSession, base_dir: str, test_start: datetime = TEST_START) -> DataFrame:
    """Naive Bayes trained on older labelled posts beside the lexicon scorer, both tested on newer ones."""
    t = Tables(spark, base_dir)
    time = F.col("timestamp")
    labelled = L.labelled_posts(t.table("post_records"), t.table("post_labels"), extra=("timestamp",))
    labelled = labelled.where(time.isNotNull() & (F.abs(time) < float("inf")))  # NaN is above infinity
    model, priors = train_naive_bayes(labelled.where(time < test_start.timestamp()))
    newer = labelled.where(time >= test_start.timestamp()).select("id", "text", "human")
    learned = newer.select("id", "human").join(predict_naive_bayes(newer, model, priors), "id").select(F.lit("naive_bayes").alias("model"), "human", "predicted")
    ruled = add_score(newer, t.scorer).select(F.lit("lexicon").alias("model"), "human", label_sentiment("sentiment_score").alias("predicted"))
    return precision_and_recall(learned.union(ruled), ["naive_bayes", "lexicon"])


def lexicon_update_proposal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes a new lexicon version with valences learned from human labels, and returns every token's change."""
    t = Tables(spark, base_dir)
    training = L.labelled_posts(t.table("post_records"), t.table("post_labels"))
    proposal = propose_update(token_valences(training, t.lexicon()), t.lexicon(), t.modifiers())
    run = run_folder(spark, "lexicon_update_proposal")
    proposal.write.parquet(os.path.join(run, "proposal"))
    proposal = spark.read.schema(proposal.schema).parquet(os.path.join(run, "proposal"))
    new = proposal.where("new_valence is not null").select("token", F.col("new_valence").alias("valence"))
    LexiconVersions(spark, os.path.join(run, "lexicon")).publish(new)
    return proposal
