"""Document quality rules, judged line by line first.

Lines that look like navigation, strings of symbols or page boilerplate are taken out, and
so are menus that give each entry a line of its own; a document that loses too much of its
text that way is rejected, as are very short and very repetitive ones. Everything is Spark's own expressions over one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import bind, free_name

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
PUNCTUATION = r"[^\p{L}\p{M}\p{N}\s]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of the words
MAX_LOST_SHARE = 0.5  # of the text, in characters of words
MAX_SYMBOL_SHARE = 0.1  # of a line's characters
# Menus set their entries apart with these; this many in one line, and one for every few
# words, make it a menu.
MENU_SEPARATOR = r"\s[|›»•·]\s"
MENU_SEPARATORS, MENU_WORDS = 2, 5
# A menu may also stand one entry to a line: this many lines in a row, blank ones aside, of
# so few words and without a mark at the end that sentences, verses and lists have.
MENU_LINES, MENU_LINE_WORDS = 8, 3
SENTENCE_END = r"[.!?,;:\u2026][\"'\u201D\u2019\u00BB)]*[\x20\x09-\x0D]*$"
# What pages say about themselves rather than about their subject. Only short lines are
# taken for boilerplate: prose may mention a cookie policy too.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "we use cookies", "cookie policy", "privacy policy",
    "terms of use", "terms of service", "enable javascript", "subscribe to our newsletter",
    "sign up for our newsletter", "share this article", "follow us on", "skip to content", "back to top",
)
BOILERPLATE_WORDS = 15


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more."""

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(starts, lambda i: F.struct(
            F.concat_ws(" ", w[i], w[i + 1], w[i + 2]).alias("window"), i.alias("start")))

    def repeated_starts(ordered: Column) -> Column:  # equal windows stand side by side
        twice = F.filter(ordered, lambda x, i: (x["window"] == F.get(ordered, i - 1)["window"])
                         | (x["window"] == F.get(ordered, i + 1)["window"]))
        return F.sort_array(F.transform(twice, lambda x: x["start"]))

    def covered(starts: Column) -> Column:  # each window adds the words the last one lacks
        added = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(s - F.get(starts, i - 1), F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    ordered = bind(words, lambda w: F.sort_array(windows(w)))
    return F.when(F.size(words) < 4, 0).otherwise(bind(bind(ordered, repeated_starts), covered))


def at_most_words(line: Column, n: int) -> Column:
    """Whether ``line`` has no more than ``n`` words; reads no further than these."""
    return line.rlike(rf"^[\x20\x09-\x0D]*+(?:{WORD}++{WHITE_SPACE}+){{0,{n - 1}}}+{WORD}*+[\x20\x09-\x0D]*+$")


def line_fails(line: Column) -> Column:
    """Whether a line is a menu, mostly symbols or other punctuation, or page boilerplate."""
    separators = F.regexp_count(line, F.lit(MENU_SEPARATOR))
    menu = (separators >= MENU_SEPARATORS) & (separators * MENU_WORDS >= F.size(words_of(line)))
    symbols = F.regexp_count(line, F.lit(SYMBOL)) > F.length(line) * MAX_SYMBOL_SHARE
    punctuation = 2 * F.regexp_count(line, F.lit(PUNCTUATION)) > F.length(line)
    boilerplate = at_most_words(line, BOILERPLATE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return boilerplate | menu | symbols | punctuation


def menu_lines(lines: Column) -> Column:
    """For each line, whether it belongs to a menu of one entry a line."""
    kind = F.array_join(F.transform(lines, lambda line: F.when(~line.rlike(WORD), " ").when(
        at_most_words(line, MENU_LINE_WORDS) & ~line.rlike(SENTENCE_END), "m").otherwise(".")), "")

    def run(kinds: Column) -> Column:  # the lines up to the next one of prose, and that line
        entries = F.length(F.replace(kinds, F.lit(" "), F.lit("")))
        return F.concat(F.array_repeat(entries >= MENU_LINES, F.length(kinds)), F.array(F.lit(False)))

    return F.flatten(F.transform(F.split(kind, "[.]"), run))


def without_failing_lines(lines: Column) -> Column:
    return bind(menu_lines(lines), lambda in_menu: F.array_join(
        F.filter(lines, lambda line, i: ~F.get(in_menu, i) & ~line_fails(line)), "\n"))


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, WHITE_SPACE, ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one more column, the last: a struct of the document's counts, its
    text without failing lines (``cleaned``), ``base_failed`` and ``kept``."""
    name, words = free_name(docs, "quality"), free_name(docs, "words")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n")
    worded = F.filter(lines, lambda line: line.rlike(WORD))
    counted = docs.withColumn(words, words_of(F.col(text))).withColumn(name, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        bind(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col(words)).cast("long").alias("n_repeat_words"),
        bind(lines, without_failing_lines).alias("cleaned"),
    )).drop(words)
    q = F.col(name)
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    lost = (q["word_chars"] - _word_chars(q["cleaned"])) > MAX_LOST_SHARE * q["word_chars"]
    return counted.withColumn(name, q.withField("base_failed", failed).withField("kept", ~failed & ~lost))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``kept`` and the
    text without failing lines (``cleaned``).

    A null or empty text has no words and fails; repeated rows are judged each; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return measure(docs.select("doc_id", "text")).select("doc_id", "quality.*")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``.
    ``n_chars``, where there is one, is counted anew for texts that lost lines."""
    measured = measure(docs)
    q = F.col(measured.columns[-1])
    shorter = F.length(q["cleaned"]) < F.length("text")
    new = {"text": q["cleaned"]}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(shorter, F.length(q["cleaned"])).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType)
    return measured.where(q["kept"]).withColumns(new).select(*docs.columns)
