"""Models learned from human labels: naive Bayes and token valences.

Training and prediction are grouped aggregations and equi-joins over
(document, token) rows; nothing is collected to the driver except the three
class totals.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.report import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from textpulse.operators.joins import small_side
from textpulse.operators.tokens import message_tokens

# Order in which equal naive Bayes scores are resolved.
TIE_ORDER = (NEUTRAL, POSITIVE, NEGATIVE)


def train_naive_bayes(training: DataFrame, text: str = "text", label: str = "human") -> tuple[DataFrame, dict]:
    """Multinomial naive Bayes with add-one smoothing.

    Returns the model as a table (token, one log P(token|class) column per
    class) and the log priors per class.
    """
    toks = message_tokens(training, text, keep=(label,))
    per_class = toks.groupBy("token").pivot(label, list(LABELS)).agg(F.count(F.lit(1)))
    class_rows = training.groupBy(label).agg(F.count(F.lit(1)).alias("docs")).collect()
    docs = {r[label]: r["docs"] for r in class_rows}
    total_docs = sum(docs.values())
    # Vocabulary size and tokens per class in one pass over the per-token counts.
    totals = per_class.agg(F.count(F.lit(1)).alias("_v"), *[F.sum(c).alias(c) for c in LABELS]).first()
    vocab = totals["_v"]
    tokens_in = {c: (totals[c] or 0) for c in LABELS}
    cols = []
    for c in LABELS:
        denom = float(tokens_in.get(c, 0) + vocab)
        cols.append(F.log((F.coalesce(F.col(c), F.lit(0)) + 1) / F.lit(denom)).alias(f"lp_{c}"))
    model = per_class.select("token", *cols)
    priors = {c: (docs[c] / total_docs) for c in LABELS if docs.get(c)}
    return model, priors


def naive_bayes_scores(posts: DataFrame, model: DataFrame, priors: dict, key: str = "id", text: str = "text") -> DataFrame:
    """For every post the log score ``sc_<class>`` of each class that has training posts."""
    toks = message_tokens(posts, text, keep=(key,)).join(small_side(model), "token")
    sums = toks.groupBy(key).agg(*[F.sum(f"lp_{c}").alias(f"ll_{c}") for c in LABELS])
    score = {c: F.lit(math.log(priors[c])) + F.coalesce(F.col(f"ll_{c}"), F.lit(0.0)) for c in TIE_ORDER if c in priors}
    return posts.select(key).join(sums, key, "left").select(key, *[s.alias(f"sc_{c}") for c, s in score.items()])


def naive_bayes_balance(posts: DataFrame, model: DataFrame, priors: dict, key: str = "id", text: str = "text") -> DataFrame:
    """For every post how much likelier positive is than negative: ``bayes_score`` from -1 to 1, 0 without training posts."""
    if not priors:
        return posts.select(key, F.lit(0.0).alias("bayes_score"))
    scores = [F.col(f"sc_{c}") for c in priors]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    share = {c: F.exp(F.col(f"sc_{c}") - best) if c in priors else F.lit(0.0) for c in LABELS}
    balance = (share[POSITIVE] - share[NEGATIVE]) / sum(share.values())
    return naive_bayes_scores(posts, model, priors, key, text).select(key, balance.alias("bayes_score"))


def predict_naive_bayes(posts: DataFrame, model: DataFrame, priors: dict, key: str = "id", text: str = "text") -> DataFrame:
    """Predicted class and confidence for every post; tokens outside the
    vocabulary are ignored and a post without known tokens gets the priors.
    Without any training posts everything is neutral, with no confidence."""
    if not priors:
        return posts.select(key, F.lit(NEUTRAL).alias("predicted"), F.lit(None).cast("double").alias("confidence"))

    scored = naive_bayes_scores(posts, model, priors, key, text)
    classes = [c for c in TIE_ORDER if c in priors]
    best = F.greatest(*[F.col(f"sc_{c}") for c in classes]) if len(classes) > 1 else F.col(f"sc_{classes[0]}")
    predicted = F.coalesce(*[F.when(F.col(f"sc_{c}") == best, F.lit(c)) for c in classes])
    norm = sum(F.exp(F.col(f"sc_{c}") - best) for c in classes)
    return scored.select(key, predicted.alias("predicted"), (F.lit(1.0) / norm).alias("confidence"))


def token_valences(
    labelled: DataFrame,
    lexicon: DataFrame,
    text: str = "text",
    label: str = "human",
    min_posts: int = 1,
    prior_posts: float = 2.0,
    scale: float = 4.0,
) -> DataFrame:
    """Per-token valence learned from the human labels of the posts using it.

    A post counts +1 when positive, -1 when negative and 0 when neutral. A
    token's valence is the mean over its posts, shrunk towards 0 by
    ``prior_posts`` pseudo-posts and scaled to the lexicon's range. The current
    lexicon valence is shown beside it for review.
    """
    y = F.when(F.col(label) == POSITIVE, 1.0).when(F.col(label) == NEGATIVE, -1.0).otherwise(0.0)
    toks = message_tokens(labelled.withColumn("_y", y), text, keep=("_y", label), distinct=True)
    stats = toks.groupBy("token").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("_y").alias("_ysum"),
        *[F.count_if(F.col(label) == c).alias(c) for c in LABELS],
    )
    learned = F.lit(scale) * F.col("_ysum") / (F.col("posts") + F.lit(prior_posts))
    return (
        stats.where(F.col("posts") >= min_posts)
        .withColumn("learned_valence", F.round(learned, 4))
        .join(small_side(lexicon.select("token", F.col("valence").alias("lexicon_valence"))), "token", "left")
        .select("token", "posts", *LABELS, "learned_valence", "lexicon_valence")
    )
