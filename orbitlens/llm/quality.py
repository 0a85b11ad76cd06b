"""Document quality by weak supervision: rules vote, a label model weighs them.

Every rule looks at one measure of a text and votes good (1), bad (0) or
abstains (null).  No rule decides alone: expectation-maximisation over the vote
patterns of the whole corpus estimates how often each rule's votes are right on
good and on bad documents, and a document is kept if the posterior probability
that it is good reaches one half.

Everything runs in built-in SQL expressions.  The model needs only the count of
each vote pattern, at most 3 to the power of the number of rules rows, however
large the corpus is.

Defined results: a null text has no words and counts as an empty text, whose
rules all abstain; other columns, null or not, pass through untouched, and
equal rows get equal verdicts.  An empty table gives an empty table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlens.session import ensure_checkpoint_dir

#: ASCII white space: the blank and the control characters 9 to 13.
SPACE = " \t\n\x0b\f\r"
WINDOW = 5


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _removed_length(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated_words(w: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""
    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = bind(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, k: F.get(s, k - 1)["h"].eqNullSafe(e["h"]) | F.get(s, k + 1)["h"].eqNullSafe(e["h"])),
            lambda e: e["i"])))
        # Each start adds the words that the start before it has not covered.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
            lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")),
            lambda a: a["n"])

    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                         lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW)]))
    return F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(
        bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
             .otherwise(covered(h))))


def measures(text: Column) -> Column:
    """One struct with all that the rules look at, from a single pass over the words."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return bind(words(text), lambda w: bind(lines, lambda ls: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _removed_length(body, r"[#*$%&|<>]+").alias("n_symbols"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        _removed_length(body, r"\p{Lu}+").alias("n_upper"),
        _removed_length(body, r"\p{L}+").alias("n_letters"),
        _removed_length(body, r"!+").alias("n_exclamations"),
        F.size(ls).cast("long").alias("n_lines"),
    )))


@dataclass(frozen=True)
class Rule:
    """Votes good where ``value`` is at most ``good``, bad where it is at least ``bad``; else it abstains.

    ``trust`` is how often its votes are taken to be right before any are seen.
    """

    name: str
    value: Column
    good: float | None = None
    bad: float | None = None
    trust: float = 0.9

    def vote(self) -> Column:
        vote = F.lit(None).cast("int")
        if self.bad is not None:
            vote = F.when(self.value >= self.bad, 0).otherwise(vote)
        if self.good is not None:
            vote = F.when(self.value <= self.good, 1).otherwise(vote)
        return vote


def _share(part: str, whole: str, m: Column) -> Column:
    return F.try_divide(m[part].cast("double"), m[whole].cast("double"))


def default_rules(m: Column) -> list[Rule]:
    """Rules for prose over a struct of measures.  Each kind of junk shows in two or more measures, so votes can confirm each other."""
    other = 1 - _share("n_letters", "word_chars", m)
    return [
        Rule("symbols_per_word", _share("n_symbols", "n_words", m), bad=0.15),
        Rule("symbols_per_character", _share("n_symbols", "word_chars", m), bad=0.04),
        Rule("other_than_letters", other, bad=0.5),
        Rule("upper_case", _share("n_upper", "n_letters", m), bad=0.5),
        Rule("exclamations", _share("n_exclamations", "n_words", m), bad=0.3),
        Rule("repeated_lines", _share("n_dup_lines", "n_lines", m), bad=0.3),
        Rule("repeated_words", _share("n_repeat_words", "n_words", m), bad=0.15),
        Rule("mostly_letters", other, good=0.08, trust=0.6),
        Rule("full_length", -m["n_words"].cast("double"), good=-50.0, trust=0.6),
    ]


@dataclass(frozen=True)
class LabelModel:
    """How often the votes of each rule are right."""

    accuracy: dict[str, float]

    def posterior(self, votes: Column) -> Column:
        """Probability that a document with this struct of votes is good; one half if every rule abstains."""
        odds = F.lit(0.0)
        for name, right in self.accuracy.items():
            weight = math.log(right / (1 - right))
            odds = odds + F.when(votes[name] == 1, weight).when(votes[name] == 0, -weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def vote(rules: list[Rule]) -> Column:
    return F.struct(*[r.vote().alias(r.name) for r in rules])


def fit_label_model(votes: DataFrame, rules: list[Rule], rounds: int = 30, tolerance: float = 1e-4,
                    prior_weight: float = 0.1) -> LabelModel:
    """Estimate the accuracy of each rule from a table with one column ``votes``, a row per document.

    Good and bad start out equally likely, and the trust in a rule counts as
    ``prior_weight`` times its votes, so the model is the same at any size.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    names = [r.name for r in rules]
    patterns = votes.groupBy("votes").agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    model = LabelModel({r.name: r.trust for r in rules})
    for _ in range(rounds):
        right = [F.try_divide(F.sum(F.when(F.col(f"votes.{n}") == 1, F.col("n") * F.col("p"))
                                    .when(F.col(f"votes.{n}") == 0, F.col("n") * (1 - F.col("p")))),
                              F.sum(F.when(F.col(f"votes.{n}").isNotNull(), F.col("n")))).alias(n) for n in names]
        got = patterns.withColumn("p", model.posterior(F.col("votes"))).agg(*right).first()
        new = LabelModel({r.name: r.trust if got[r.name] is None else
                          (got[r.name] + prior_weight * r.trust) / (1 + prior_weight) for r in rules})
        moved = max(abs(new.accuracy[n] - model.accuracy[n]) for n in names)
        model = new
        if moved < tolerance:
            break
    return model


def base_failed(m: Column, min_words: int = 10, max_repeated_percent: int = 20) -> Column:
    """Too short, or too many words in repeated five-word windows."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_percent * m["n_words"])


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (posterior) and ``kept`` to rows with a column ``measures``."""
    m = F.col("measures")
    rules = default_rules(m)
    model = fit_label_model(measured.select(vote(rules).alias("votes")), rules)
    return (measured.withColumn("base_failed", base_failed(m)).withColumn("quality", model.posterior(vote(rules)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the quality model keeps, with their columns as they were."""
    found = measures(F.col(f"`{text}`"))
    votes = docs.select(bind(found, lambda m: vote(default_rules(m))).alias("votes"))
    model = fit_label_model(votes, default_rules(F.col("measures")))
    return docs.filter(bind(found, lambda m: ~base_failed(m) & (model.posterior(vote(default_rules(m))) >= threshold)))
