"""Column expressions for sentences, tokens and lexicon scoring.

Everything here is a built-in Spark expression evaluated inside the row, so
scoring needs no shuffle and no Python worker: sentences come from
``regexp_extract_all``, the longest sentence from ``aggregate`` and the
lexicon sum from ``transform``/``aggregate`` over the token array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sentence starts at a character that is not a space, tab, CR or LF and runs,
# as short as possible, to a run of . ! ? followed by white space or the end,
# to a line feed, or to the end of the text. "3.5%" stays in one sentence.
SENTENCE_PATTERN = r"[^ \t\r\n][^\n]*?(?:[.!?]+(?:[ \t\r\n]|\z)|\n|\z)"
# Trailing white space removed from every sentence.
TRAILING_BLANKS = r"[ \t\r\n]+\z"
# Tokens are maximal runs of ASCII letters and digits in lower-cased text.
TOKEN_PATTERN = r"[a-z0-9]+"
# Text made only of these characters (or nothing) cannot be scored.
BLANK_PATTERN = r"\A[ \t\r\n]*\z"

# Sentiment classes run from 0 (most negative) through 2 (neutral) to 4.
NEUTRAL_CLASS = 2
MIN_CLASS = 0
MAX_CLASS = 4


def sentences(text: Column) -> Column:
    """Ordered sentences of ``text`` with trailing white space removed; null for null text."""
    found = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    return F.transform(found, lambda s: F.regexp_replace(s, TRAILING_BLANKS, ""))


def longest(sentence_array: Column) -> Column:
    """The longest element in code points; the earliest wins a tie; null when empty."""
    return F.aggregate(
        sentence_array,
        F.try_element_at(sentence_array, F.lit(1)),
        lambda best, s: F.when(F.length(s) > F.length(best), s).otherwise(best),
    )


def tokens(text: Column) -> Column:
    """Ordered lower-case tokens: maximal runs of ``[a-z0-9]`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def reject_reason(text: Column) -> Column:
    """Why a text cannot be scored, or null when it can."""
    return (
        F.when(text.isNull(), F.lit("null_text"))
        .when(text == F.lit(""), F.lit("empty_text"))
        .when(text.rlike(BLANK_PATTERN), F.lit("blank_text"))
    )


def add_up(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def clamp_class(total: Column) -> Column:
    return F.greatest(F.lit(MIN_CLASS), F.least(F.lit(MAX_CLASS), total + F.lit(NEUTRAL_CLASS)))


@dataclass(frozen=True)
class Lexicon:
    """A sentiment word list: term weights and negators.

    A word list grows with the language and not with the posts, so it travels
    inside the plan and each row is scored without a join: the terms of each
    weight form one ``isin`` set, which the optimizer turns into a hash-set
    lookup.
    """

    weights: tuple[tuple[str, int], ...]
    negators: tuple[str, ...]

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        rows = (
            lexicon.where(F.col("term").isNotNull())
            .select(F.lower("term").alias("term"), "weight", "is_negator")
            .collect()
        )
        weights = tuple(sorted((r.term, int(r.weight)) for r in rows if r.weight))
        negators = tuple(sorted(r.term for r in rows if r.is_negator))
        return cls(weights, negators)

    def weight_of(self, token: Column) -> Column:
        """Weight of one token: its lexicon weight, or 0."""
        by_weight: dict[int, list[str]] = {}
        for term, w in self.weights:
            by_weight.setdefault(w, []).append(term)
        expr = None
        for w, terms in sorted(by_weight.items()):
            cond = token.isin(terms)
            expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
        return F.lit(0) if expr is None else expr.otherwise(F.lit(0))

    def signed_weights(self, token_array: Column) -> Column:
        """Weight of each token, negated when the token before it is a negator."""
        negators = list(self.negators)

        def signed(token: Column, i: Column) -> Column:
            w = self.weight_of(token)
            if not negators:
                return w
            prev_is_negator = (i > 0) & F.coalesce(F.try_element_at(token_array, i).isin(negators), F.lit(False))
            return F.when(prev_is_negator, -w).otherwise(w)

        return F.transform(token_array, signed)

    def token_sum(self, token_array: Column) -> Column:
        """Sum of the signed weights of all tokens."""
        return add_up(self.signed_weights(token_array)) if self.weights else F.lit(0)

    def sentence_class(self, sentence: Column) -> Column:
        """Class 0-4 of one sentence: 2 plus its token weight sum, clamped.

        The token array is referenced inside the lambda; callers scoring a
        large table should materialize it as a column first (see
        :meth:`add_class`) so it is extracted once per row.
        """
        return clamp_class(self.token_sum(tokens(sentence))).cast("int")

    def add_class(self, df: DataFrame, sentence: str, out: str = "class") -> DataFrame:
        """Add the class of column ``sentence``, extracting its tokens once per row."""
        toks = f"_{out}_tokens"
        return (
            df.withColumn(toks, tokens(F.col(sentence)))
            .withColumn(out, F.when(F.col(sentence).isNotNull(), clamp_class(self.token_sum(F.col(toks))).cast("int")))
            .drop(toks)
        )


def label(class_col: Column) -> Column:
    """NEGATIVE for classes 0-1, NEUTRAL for 2, POSITIVE for 3-4, null otherwise."""
    return (
        F.when(class_col.isin(0, 1), F.lit("NEGATIVE"))
        .when(class_col == 2, F.lit("NEUTRAL"))
        .when(class_col.isin(3, 4), F.lit("POSITIVE"))
    )
