"""Line-first cleaning of documents, with built-in Spark functions only.

Every line is judged on its own: lines made of symbols or shouting, navigation
bars and known boilerplate go. A document that loses too much of its text that
way is rejected, as is one that is very short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document stays when at least this share of its characters is in lines that pass.
MIN_KEPT_PERCENT = 60

# Words that end in two or more marks, or carry a symbol that prose does not use.
MARKED_WORD = r"[!?#*$%&~^=_<>]{2,}(?=\s|$)|\s[#*$%&|<>{}\\~^=]+(?=\s)"
SEPARATOR = r"\s[|»›•·>]+(?=\s)"
# Phrases of page furniture; a line with one of them and fewer characters than this is boilerplate.
SHORT_LINE = 160
BOILERPLATE = (r"(?i)\b(accept (all )?cookies|uses cookies|cookie policy|privacy policy|terms of (use|service)|"
               r"all rights reserved|enable javascript|sign up for our newsletter|skip to (main )?content|"
               r"back to top|click here to|share on (facebook|twitter)|lorem ipsum)\b")


def word_array(text: Column) -> Column:
    """Words between white space; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def line_fails(line: Column) -> Column:
    """Does one line break the punctuation, navigation or boilerplate rule?

    The first two allow one marked word or separator in about five words, at six characters a word.
    """
    size = F.char_length(line)
    return ((30 * F.regexp_count(line, F.lit(MARKED_WORD)) > size)
            | (F.regexp_like(line, F.lit(r"\s[|»›•·]")) & (36 * F.regexp_count(line, F.lit(SEPARATOR)) > size))
            | ((size < SHORT_LINE) & F.regexp_like(line, F.lit(BOILERPLATE))))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words in windows of five that occur more than once. Equal windows are neighbours in the order of their hashes."""
    def covered(at):
        gaps = F.transform(at, lambda a, j: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, j + 1) - a, F.lit(REPEAT_WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n)

    def same(windows, i, j):
        return F.coalesce(F.get(windows, i)["g"] == F.get(windows, j)["g"], F.lit(False))

    def places(windows):
        twice = F.filter(windows, lambda x, j: same(windows, j, j + 1) | ((j > 0) & same(windows, F.greatest(j - 1, F.lit(0)), j)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def count(hashes):
        pairs = F.transform(hashes, lambda g, i: F.struct(g.alias("g"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      _let(F.sort_array(pairs), lambda s: _let(places(s), covered))).otherwise(F.lit(0).cast("long"))

    def hashes(w):
        return F.transform(F.sequence(F.lit(0), F.size(w) - REPEAT_WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(REPEAT_WINDOW)]))

    return _let(words, lambda w: F.when(F.size(w) >= REPEAT_WINDOW, _let(hashes(w), count)).otherwise(F.lit(0).cast("long")))


def _judge(docs: DataFrame, text_col: str, carried: list[str]) -> DataFrame:
    """The ``carried`` columns of each document as ``row``, with its counts, verdict and cleaned text."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), text.alias("text")).select(
        "row", "text", word_array(F.col("text")).alias("w"), F.split("text", "\n", -1).alias("lines"))
    full = F.filter("lines", lambda l: F.char_length(F.btrim(l, F.lit(WHITE_SPACE))) > 0)
    counted = read.select(
        "row", F.char_length("text").alias("n_chars"), F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(full, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("w")).alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda l: ~line_fails(l)), "\n").alias("clean_text"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = 100 * F.char_length("clean_text") >= MIN_KEPT_PERCENT * F.col("n_chars")
    return counted.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed.alias("base_failed"), (~base_failed & enough).alias("kept"), "clean_text")


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts, the verdict and the cleaned text of every document, repeated rows included.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words (words in windows of five
    that occur again in the text), base_failed, kept, clean_text (the lines
    that pass, in order). A null or blank text has no words and is rejected.
    Other columns are not read. Windows are compared by 64-bit hashes.
    """
    judged = _judge(docs, text_col, [id_col])
    return judged.select(F.col("row").getField(id_col).alias(id_col), *judged.columns[1:])


def keep_clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines taken out; other columns stay as they are."""
    passed = _judge(docs, text_col, docs.columns).where("kept")
    return passed.select(*[F.col("clean_text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
