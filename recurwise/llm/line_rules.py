"""Quality rules that judge lines first and documents by what is left of them.

A line fails when it reads as navigation, carries marks instead of sentences,
or is boilerplate.  Failing lines are removed, and a document that loses too
large a share of its text goes as a whole.  Two rules look at whole
documents: too few words, and too many words in repeated three-word windows.

Built-in functions only: every figure comes from the document's own row, so
nothing is shuffled and a row is never seen twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

#: Separators of menus and link lists, standing alone between entries.
SEPARATOR = r"[\x20\x09][|»›•·>/-](?=[\x20\x09]|\z)"
#: Marks of a sentence, in Latin, Greek, Arabic, Indic and East Asian writing.
SENTENCE_MARK = r"[.!?…;:؟۔।。！？]"
#: Runs of marks as in "NOW!!" and "free$$$".
MARK_RUN = r"[!?#*$%&~=_+]{2,}"
#: What short lines around an article say on web pages.
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookies?\b|javascript|subscribe to|newsletter|"
    r"click here|sign (?:in|up)\b|log ?in\b|share (?:this|on)|read more|skip to content|lorem ipsum"
)


@dataclass(frozen=True)
class Limits:
    min_words: int = 50
    repeat_percent: int = 50  # words in repeated windows
    lost_percent: int = 30  # characters of failing lines
    separators: int = 3  # of a navigation line, which also has one in thirty characters
    mark_runs: int = 3  # likewise
    boilerplate_chars: int = 200  # longer lines only mention such phrases


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _dense(line: Column, pattern: str, least: int) -> Column:
    """True where the pattern comes at least ``least`` times, and at least once in thirty characters."""
    return F.regexp_count(line, F.lit(pattern)) >= F.greatest(F.lit(least), F.ceil(F.length(line) / 30))


def failing_line(line: Column, limits: Limits = Limits()) -> Column:
    """True for a line that a rule removes; lines without a word pass."""
    return line.rlike(WORD) & (
        ~line.rlike(SENTENCE_MARK)
        | _dense(line, SEPARATOR, limits.separators)
        | _dense(line, MARK_RUN, limits.mark_runs)
        | ((F.length(line) <= limits.boilerplate_chars) & line.rlike(BOILERPLATE))
    )


def _repeated_words(rows: DataFrame) -> DataFrame:
    """``n_repeat_words`` from ``__words``: how many words lie in windows that come twice or more."""
    words, size = F.col("__words"), F.size("__words")
    window = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    hashed = rows.withColumn("__windows", F.slice(window, F.lit(1), F.greatest(size - (WINDOW - 1), F.lit(0))))
    windows = F.col("__windows")
    placed = F.sort_array(F.arrays_zip(windows.alias("h"), F.sequence(F.lit(0), F.size(windows) - 1).alias("i")))
    unique = F.size(F.array_distinct(windows)) == F.size(windows)
    ordered = hashed.withColumn("__placed", F.when(~unique, placed))
    placed = F.col("__placed")
    again = F.filter(placed, lambda x, i: (x.h == F.get(placed, i + 1).h) | ((i > 0) & (x.h == F.get(placed, F.greatest(i - 1, F.lit(0))).h)))
    starts = F.sort_array(F.transform(again, lambda x: x.i))
    # Each window adds the words that the one before it didn't reach.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n")),
        lambda a: a.n,
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__windows", "__placed")


def measure(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the figures behind the rules, ``base_failed``, ``lost_chars`` and ``kept`` for every row.

    A null text counts as an empty one, which has too few words.  Repeated
    rows and rows without an id are judged one by one.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text.alias("__text"))
    rows = rows.select("*", F.regexp_extract_all("__text", F.lit(WORD), F.lit(0)).alias("__words"), F.split("__text", "\n", -1).alias("__lines"))
    text, lines = F.col("__text"), F.filter("__lines", lambda x: x.rlike(WORD))
    lost = F.aggregate(F.filter("__lines", lambda x: failing_line(x, limits)), F.lit(0), lambda n, x: n + F.length(x) + 1)
    # Through a generator, so that a later filter on a figure isn't moved down into these expressions and run per element.
    figures = F.struct(
        F.size("__words").cast("long").alias("n_words"),
        _length_without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - _length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        lost.cast("long").alias("lost_chars"),
        F.length(text).cast("long").alias("__chars"),
    )
    figures = _repeated_words(rows).select("doc_id", F.inline(F.array(figures)))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.repeat_percent * F.col("n_words"))
    keeps_enough = 100 * F.col("lost_chars") <= limits.lost_percent * F.col("__chars")
    return figures.select("*", failed.alias("base_failed"), (~failed & keeps_enough).alias("kept")).drop("__chars")


def clean_text(text: Column, limits: Limits = Limits()) -> Column:
    """The text without its failing lines; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda x: ~failing_line(x, limits)), "\n")
