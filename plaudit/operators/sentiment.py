"""Lexicon sentiment of review text, as joins against a word-valence table.

Texts are split on white space with case kept, each token is looked up in the
lexicon (case-insensitively, then with edge punctuation stripped), and the
valences are summed per review.  The lexicon and modifier tables are small and
fixed in size; their row counts are checked before they are broadcast, so a
token lookup is a map-side hash join and per-review sums need no extra
shuffle beyond the de-duplication by review id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions import text
from plaudit.operators.reviews import distinct_reviews
from plaudit.session import broadcast_if_small

# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
COMPOUND_ALPHA = 15.0


def compound(valence_sum: Column, alpha: float = COMPOUND_ALPHA) -> Column:
    return valence_sum / F.sqrt(valence_sum * valence_sum + F.lit(alpha))


def lexicon_by_lower_token(lexicon: DataFrame) -> DataFrame:
    """One valence per lower-cased token (entries that collide are averaged)."""
    return lexicon.groupBy(F.lower("token").alias("key")).agg(F.avg("valence").alias("valence"))


def _matched(tokens: DataFrame, table: DataFrame, values: list[str]) -> DataFrame:
    """Add ``values`` of ``table`` to (…, token) rows by its lower-case ``key``: match as written, else edge-stripped."""
    table = broadcast_if_small(table)
    keyed = tokens.withColumns({
        "_k1": F.lower("token"),
        "_k2": F.lower(text.strip_edge_punctuation(F.col("token"))),
    })
    for n in (1, 2):
        side = table.select(F.col("key").alias(f"_k{n}"), F.struct(*values).alias(f"_m{n}"))
        keyed = keyed.join(side, f"_k{n}", "left")
    found = F.coalesce("_m1", "_m2")
    return keyed.withColumns({v: found[v] for v in values}).drop("_k1", "_k2", "_m1", "_m2")


def _token_valences(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    return _matched(tokens, lexicon_by_lower_token(lexicon), ["valence"])


def lexicon_valence(reviews: DataFrame, lexicon: DataFrame, alpha: float = COMPOUND_ALPHA,
                    carry: dict[str, Column] | None = None) -> DataFrame:
    """Matched tokens, summed valence and compound score of each distinct review.

    ``carry`` adds per-review columns (computed from the raw row) to the result.
    """
    carry = carry or {}
    docs = distinct_reviews(reviews, {"tokens": text.whitespace_tokens(F.col("review_text")), **carry})
    tokens = docs.select("review_id", *carry, F.explode_outer("tokens").alias("token"))
    scored = _token_valences(tokens, lexicon)
    per_review = scored.groupBy("review_id", *carry).agg(
        F.count("valence").alias("matched"),
        F.coalesce(F.sum("valence"), F.lit(0.0)).alias("valence_sum"),
    )
    return per_review.withColumn("compound", compound(F.col("valence_sum"), alpha))


@dataclass(frozen=True)
class SentimentRule:
    """Weights of the rule-based sentiment scorer (after Hutto and Gilbert, 2014)."""

    alpha: float = COMPOUND_ALPHA
    caps_boost: float = 0.733        # an all-caps sentiment word in mixed-case text
    exclaim_boost: float = 0.292     # per '!' in the review, up to exclaim_cap marks
    exclaim_cap: int = 4
    window: int = 3                  # modifiers within this many tokens before a word


DEFAULT_SENTIMENT = SentimentRule()

SENTIMENT_COLUMNS = ("neg", "neu", "pos", "compound")


def sentiment_scores(docs: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                     rule: SentimentRule = DEFAULT_SENTIMENT, text_col: str = "text") -> DataFrame:
    """neg, neu, pos and compound scores of each (review_id, text) row.

    A lexicon word's valence is raised by boosters and lowered by dampeners
    among the ``window`` tokens before it, raised when it is written in
    capitals inside mixed-case text, multiplied by each negation there, and
    weighted by the nearest contrast word anywhere before it, such as "but".
    The summed valence is pushed away from zero by exclamation marks and
    normalised to ``compound``.  ``pos`` and ``neg`` weigh positive and
    negative words by their valence and one more, ``neu`` counts the other
    tokens; the three are shares of their sum.  A text without tokens has zeros.
    """
    mods = modifiers.groupBy(F.lower("token").alias("key")).agg(F.min(F.struct("kind", "weight")).alias("m"))
    body = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        "review_id",
        F.least(F.regexp_count(body, F.lit("!")), F.lit(rule.exclaim_cap)).alias("bangs"),
        F.regexp_like(body, F.lit("[a-z]")).alias("mixed_case"),
        text.whitespace_tokens(F.col(text_col)).alias("tokens"),
    )
    tokens = split.select("review_id", "bangs", "mixed_case", F.size("tokens").alias("size"), F.posexplode_outer("tokens").alias("at", "token"))
    scored = _matched(_token_valences(tokens, lexicon), mods.select("key", "m.*"), ["kind", "weight"])
    # Other words only count.  The first token of a text stays, with the number of all, so that every text has a row.
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    scored = scored.where(first | F.col("valence").isNotNull() | F.col("kind").isNotNull()).withColumn(
        "size", F.when(first & F.col("token").isNotNull(), F.col("size")).otherwise(0))

    in_order = Window.partitionBy("review_id").orderBy("at")
    weight_of = lambda *kinds: F.when(F.col("kind").isin(*kinds), F.col("weight"))
    # The tokens of the window that matter are among as many rows before.
    before = lambda weight, d: F.when(F.col("at") - F.lag("at", d).over(in_order) <= rule.window, F.lag(weight, d).over(in_order))
    boost, negation = F.lit(0.0), F.lit(1.0)
    for d in range(1, rule.window + 1):
        boost = boost + F.coalesce(before(weight_of("booster", "dampener"), d), F.lit(0.0))
        negation = negation * F.coalesce(before(weight_of("negation"), d), F.lit(1.0))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    contrast = F.coalesce(F.last(weight_of("contrast"), ignorenulls=True).over(earlier), F.lit(1.0))
    in_caps = F.col("mixed_case") & F.regexp_like("token", F.lit("[A-Z]")) & ~F.regexp_like("token", F.lit("[a-z]"))
    x = F.col("valence")
    raised = x + F.signum(x) * (boost + F.when(in_caps, rule.caps_boost).otherwise(0.0))
    v = F.col("v")
    sums = scored.select("review_id", "bangs", "size", F.round(raised * negation * contrast, 6).alias("v")).groupBy(
        "review_id"
    ).agg(
        F.round(F.coalesce(F.sum(v), F.lit(0.0)), 6).alias("t"),
        F.coalesce(F.sum(F.when(v > 0, v + 1)), F.lit(0.0)).alias("p"),
        F.coalesce(F.sum(F.when(v < 0, 1 - v)), F.lit(0.0)).alias("n"),
        (F.sum("size") - F.count_if(v != 0)).alias("u"),
        F.max("bangs").alias("bangs"),
    )
    total = F.col("p") + F.col("n") + F.col("u")
    share = lambda part: F.coalesce(F.try_divide(F.col(part).cast("double"), total), F.lit(0.0))
    return sums.select(
        "review_id", share("n").alias("neg"), share("u").alias("neu"), share("p").alias("pos"),
        compound(F.col("t") + F.signum("t") * F.col("bangs") * rule.exclaim_boost, rule.alpha).alias("compound"),
    )
