"""Token statistics over post texts, computed in the JVM.

Tokens follow the scorer's rules (see :mod:`textpulse.functions.text`) and
are lower-cased. Token rows are exploded straight from each message's token
array and aggregated with map-side partial aggregation, so a token that occurs
in most messages is combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.rules import BOOSTER, DAMPENER, NEGATOR
from textpulse.functions.text import lower_tokens
from textpulse.operators.joins import bounded_values, small_side
from textpulse.operators.summaries import top_per_group

HAS_LETTER = "\\p{L}"
LETTER_OR_DIGIT = "[\\p{L}\\p{Nd}]"


def message_tokens(df: DataFrame, text: str = "text", keep: tuple[str, ...] = (), distinct: bool = False) -> DataFrame:
    """One row per token occurrence of each message (or per distinct token)."""
    toks = lower_tokens(text)
    return df.select(*keep, F.explode(F.array_distinct(toks) if distinct else toks).alias("token"))


def occurrences_and_posts(df: DataFrame, text: str = "text", carry: str | None = None) -> DataFrame:
    """Rows (token, occ, post[, carry]) from one explode: every occurrence gives
    occ=1, and each distinct token of a message also gives post=1 carrying the
    message's ``carry`` value. Summing per token yields both counts in one pass."""
    # The token array is computed once, then read by both transforms.
    with_toks = df.select(lower_tokens(text).alias("_toks"), *([carry] if carry else []))
    toks = F.col("_toks")
    value = F.col(carry) if carry else F.lit(None)
    occ = F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("post"), F.lit(None).cast("double").alias("v")))
    post = F.transform(
        F.array_distinct(toks),
        lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("post"), value.cast("double").alias("v")),
    )
    return with_toks.select(F.inline(F.concat(occ, post)))


def token_frequency(df: DataFrame, text: str = "text") -> DataFrame:
    """Total occurrences and number of messages containing each token."""
    return (
        occurrences_and_posts(df, text)
        .groupBy("token")
        .agg(F.sum("occ").cast("long").alias("occurrences"), F.sum("post").cast("long").alias("posts"))
    )


def top_tokens(freq: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens (ties by token), as a distributed top-k."""
    return freq.orderBy(F.desc("occurrences"), F.asc("token")).limit(k).select("token", "occurrences")


def rising_words(posts: DataFrame, k: int = 20, days: int = 7) -> DataFrame:
    """The ``k`` tokens of each day whose share of posts rose most against the ``days`` before.

    ``posts`` has ``day`` and ``text``; a token counts once per post. Looking back works on one row
    per token and day, so a frequent token is no larger than a rare one. A day without posts in the
    days before has nothing to compare with and gives no rows.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = Window.orderBy(number).rangeBetween(-days, -1)
    totals = posts.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    totals = totals.withColumn("_all_before", F.sum("_all").over(before)).where("_all_before > 0")  # one row per day
    words = message_tokens(posts, "text", keep=("day",), distinct=True).groupBy("day", "token").agg(F.count(F.lit(1)).alias("posts"))
    used_before = F.coalesce(F.sum("posts").over(before.partitionBy("token")), F.lit(0))
    shares = words.withColumn("_before", used_before).join(F.broadcast(totals), "day").select(
        "day", "token", "posts", (F.col("posts") / F.col("_all")).alias("share"), (F.col("_before") / F.col("_all_before")).alias("usual_share")
    )
    rising = shares.withColumn("_rise", F.round(F.col("share") - F.col("usual_share"), 9)).where("_rise > 0")
    top = top_per_group(rising, "day", [F.desc("_rise"), F.asc("token")], k)
    return top.select("day", F.col("rank").cast("int"), "token", "posts", "share", "usual_share")


def coverage_by(df: DataFrame, lexicon: DataFrame, key: Column, name: str, text: str = "text") -> DataFrame:
    """Per group: token occurrences, those the lexicon knows, and their share."""
    toks = message_tokens(df.withColumn(name, key), text, keep=(name,))
    known = small_side(lexicon.select("token", F.lit(True).alias("_known")))
    return (
        toks.join(known, "token", "left")
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count_if(F.col("_known").isNotNull()).cast("long").alias("matched"),
        )
        .withColumn("coverage", F.col("matched") / F.col("tokens"))
    )


def unknown_tokens(scored: DataFrame, lexicon: DataFrame, modifiers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lettered tokens that neither the lexicon nor the
    modifier list knows, with the mean score of the messages using them."""
    toks = occurrences_and_posts(scored.withColumn("_s", F.round(F.col("sentiment_score").cast("double"), 4)), carry="_s")
    known = small_side(lexicon.select("token").union(modifiers.select("token")).distinct())
    cand = (
        toks.where(F.regexp(F.col("token"), F.lit(HAS_LETTER)) & (F.col("token") != "but"))
        .join(known, "token", "left_anti")
        .groupBy("token")
        .agg(
            F.sum("occ").cast("long").alias("occurrences"),
            F.sum("post").cast("long").alias("posts"),
            F.avg("v").alias("mean_score"),
        )
    )
    top = cand.orderBy(F.desc("occurrences"), F.asc("token")).limit(k)
    from pyspark.sql import Window

    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("token")))
    ).select("rank", "token", "occurrences", "posts", "mean_score")


def unused_entries(df: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Lexicon entries that no message's tokens ever equal."""
    lex_tokens = small_side(lexicon.select("token"))
    used = message_tokens(df, text, distinct=True).join(lex_tokens, "token", "left_semi").distinct()
    return lexicon.join(used, "token", "left_anti")


def symbol_usage(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For lexicon symbols (no letter or digit): messages using them and their mean score."""
    symbols = small_side(lexicon.where(~F.regexp(F.col("token"), F.lit(LETTER_OR_DIGIT))).select("token"))
    toks = message_tokens(scored.withColumn("_s", F.round(F.col("sentiment_score").cast("double"), 4)), keep=("_s",), distinct=True)
    return (
        toks.join(symbols, "token", "left_semi")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("_s").alias("mean_score"))
    )


def modifier_usage(parsed: DataFrame, modifiers: DataFrame, key: str = "platform") -> DataFrame:
    """Per group: messages, and those using negation, boosters, dampeners, 'but' and '!'."""
    kinds = {kind: bounded_values(modifiers.where(F.col("kind") == kind), "token") for kind in (NEGATOR, BOOSTER, DAMPENER)}
    toks = F.col("_toks")

    def uses(kind: str) -> Column:
        words = kinds[kind]
        if kind == NEGATOR:
            return F.exists(toks, lambda t: t.isin(*words) | t.endswith("n't")) if words else F.exists(toks, lambda t: t.endswith("n't"))
        return F.exists(toks, lambda t: t.isin(*words)) if words else F.lit(False)

    has_text = F.col("text").isNotNull()
    flags = {
        "with_negator": uses(NEGATOR),
        "with_booster": uses(BOOSTER),
        "with_dampener": uses(DAMPENER),
        "with_but": F.array_contains(toks, "but"),
        "with_exclamation": F.col("text").contains("!"),
    }
    return parsed.withColumn("_toks", lower_tokens("text")).groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(has_text & cond).cast("long").alias(name) for name, cond in flags.items()],
    )


def propagate_valences(
    df: DataFrame,
    lexicon: DataFrame,
    message_key: tuple[str, ...] = ("partition", "offset"),
    min_posts: int = 1,
    text: str = "text",
) -> DataFrame:
    """Valence estimates for unknown tokens from the known tokens they co-occur with.

    A token's estimate is the co-occurrence-weighted mean valence of known
    tokens in the same messages. It is computed without forming token pairs:
    each message carries the sum and count of its known valences, and an
    unknown token adds those up over the messages that contain it.
    """
    lex = small_side(lexicon.select("token", "valence"))
    keys = list(message_key)
    toks = message_tokens(df, text, keep=tuple(keys)).join(lex, "token", "left")
    per_msg = toks.groupBy(*keys).agg(F.sum("valence").alias("_vsum"), F.count("valence").alias("_vcount"))
    unknown = (
        message_tokens(df, text, keep=tuple(keys), distinct=True)
        .where(F.regexp(F.col("token"), F.lit(HAS_LETTER)))
        .join(lex.select("token"), "token", "left_anti")
    )
    return (
        unknown.join(per_msg, keys)
        .groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("_vcount").alias("known_neighbours"),
            (F.sum("_vsum") / F.sum("_vcount")).alias("valence"),
        )
        .where((F.col("posts") >= min_posts) & (F.col("known_neighbours") > 0))
        .select("token", "valence", "posts", "known_neighbours")
    )
