"""Quality rules: a threshold table compiled into one projection.

Every measure is a built-in Spark expression over the words and lines of a
text, so a scan, the measures and the verdict run as one stage without a
shuffle and without user functions.

Words are runs of characters other than ASCII white space. A null text has no
words and fails; an empty table gives an empty table; extra columns pass
through, and a column that has the name of a measure is replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "it", "for", "was", "on", "as", "are",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "von", "mit", "für", "auf", "sich",
    "le", "la", "les", "des", "et", "est", "un", "une", "du", "dans", "que", "pour", "pas", "sur",
    "el", "los", "las", "de", "y", "en", "es", "una", "por", "con", "para", "no", "se",
)


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; a missing bound is open."""

    name: str
    measure: Column
    low: float | None = None
    high: float | None = None

    def fails(self) -> Column:
        failed = F.lit(False)
        if self.low is not None:
            failed = failed | (self.measure < F.lit(self.low))
        if self.high is not None:
            failed = failed | (self.measure > F.lit(self.high))
        return F.coalesce(failed, F.lit(True))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def base_rules() -> list[Rule]:
    """Rules that always apply: at least ten words, at most a fifth of them in repeated passages."""
    return [
        Rule("few_words", F.col("n_words"), low=10),
        Rule("repeated_words", 100 * F.col("n_repeat_words") - 20 * F.col("n_words"), high=0),
    ]


def prose_rules() -> list[Rule]:
    """Thresholds that running prose meets in any of the stop-word languages.

    One stop word is granted to every text, so that a sentence is not rejected
    for lacking them by chance.
    """
    return [
        Rule("word_length", _share("word_chars", "n_words"), low=2, high=15),
        Rule("symbols", _share("n_symbols", "n_words"), high=0.1),
        Rule("stop_words", (F.col("n_stop_words") + 1) / F.greatest(F.col("n_words"), F.lit(1)), low=0.04),
        Rule("repeated_lines", _share("n_dup_lines", "n_lines"), high=0.5),
    ]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs more than once in the text.

    Most texts repeat no window, which a count of distinct hashes settles. In
    the others the hashes are sorted with their positions, so equal ones are
    neighbours, and the covered words are added up from left to right.
    """

    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        )

    def covered(ranked: Column) -> Column:
        repeated = F.filter(
            ranked,
            lambda x, j: F.coalesce(x["h"] == F.get(ranked, j - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(ranked, j + 1)["h"], F.lit(False)),
        )
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
            lambda acc: acc["n"],
        )

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(ranked, covered)).otherwise(0)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), count))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, all as long integers."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, SPACES), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stops = [form for w in STOP_WORDS for form in (w, w.capitalize())]
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(stops))).alias("n_stop_words"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    by_line = _let(
        lines,
        lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")),
    )
    symbols = F.char_length(body) - F.char_length(F.regexp_replace(body, r"[#*$%&|<>]", ""))
    found = docs.withColumns({"__words": counts, "__lines": by_line, "n_symbols": symbols.cast("long")})
    names = {"__words": ("n_words", "word_chars", "n_stop_words", "n_repeat_words"), "__lines": ("n_lines", "n_dup_lines")}
    return found.withColumns(
        {name: F.col(group)[name].cast("long") for group, members in names.items() for name in members}
    ).drop(*names)


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """Measure every text and judge it.

    Adds the counts, ``base_failed``, ``failed_rules`` (names of all failed
    rules, in table order) and ``kept``, true when no rule failed.
    """
    base, rest = base_rules(), prose_rules() if rules is None else rules
    named = [F.when(r.fails(), F.lit(r.name)) for r in [*base, *rest]]
    base_failed = base[0].fails()
    for rule in base[1:]:
        base_failed = base_failed | rule.fails()
    return (
        measure(docs, text)
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", F.array_compact(F.array(*named)))
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def keep_good(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their own columns.

    The row number holds the filter above the measures. Pushed below them, it
    would evaluate each measure once for every rule that mentions it.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__own")
    judged = apply_rules(docs.select(F.col(text).alias("text"), own), rules).withColumn("__row", F.monotonically_increasing_id())
    return judged.where("kept and __row >= 0").select("__own.*")
