"""Quality rules: text statistics, and how far a document's letters and common words
lie from those of its language.

Every document is measured once, inside its row and with Spark SQL functions only.  The
measures are saved without the texts; language references (a few numbers per language)
and verdicts are made from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.privacy import PATTERNS
from roastline.llm.store import saved

# Frequent function words by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "sich", "mit", "des", "auf", "für", "ist", "im", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "en", "des", "un", "du", "une", "que", "est", "pour", "par", "dans", "qui"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "las", "se", "del", "un", "por", "con", "no", "una", "para"],
}
SLOTS = 17  # all other words, then sixteen common words
N_CLASSES = 5  # lower-case and other letters, capitals, digits, sentence marks, symbols
BLANKS = " \t\n\x0b\x0c\r"
# Secrets and long numbers, and a quick look for texts that can hold one.
LONG_CODES = "(?U)" + "|".join(PATTERNS[kind] for kind in ("secret", "ip", "phone", "card"))
MAYBE_CODES = r"\p{Nd}[\p{Nd}() .-]{5}|[0-9a-fA-F]{32}"


def _total(counts: str | Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)


def _shares(parts: str) -> Column:
    return F.transform(parts, lambda c: c / F.greatest(_total(parts), F.lit(1e-9)))


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; null and blank texts have none."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Repeated three-word windows are found by sorting numbers that hold a window's hash above
    its position, so the cost grows with n log n in very long texts as well.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    out = (docs.withColumn("_words", words_of(F.col(text)))
           .withColumn("_lines", lines)
           .withColumn("n_words", F.size("_words").cast("long"))
           .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
           .withColumn("n_symbols", F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"))
           .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
           .withColumn("_room", F.expr("shiftleft(1L, length(bin(n_words)))"))
           .withColumn("_mask", F.lit(2**63 - 1) - F.col("_room") + 1))
    hashed = F.transform("_words", lambda w, i: F.xxhash64(w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2))
                         .bitwiseAND(F.col("_mask")).bitwiseOR(i.cast("long")))
    out = out.withColumn("_windows", F.sort_array(F.slice(hashed, 1, F.greatest(F.size("_words") - 2, F.lit(0)))))

    def same(x, j):
        return x.bitwiseXOR(F.get(F.col("_windows"), j)) < F.col("_room")
    twice = F.filter("_windows", lambda x, i: same(x, i + 1) | same(x, i - 1))
    out = out.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("_room") - 1))))
    three = F.lit(3).cast("long")
    covered = F.transform("_starts", lambda s, i: F.least(three, F.coalesce(F.get(F.col("_starts"), i + 1) - s, three)))
    return (out.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b))
            .drop("_lines", "_room", "_mask", "_windows", "_starts"))


def _profiles(measured: DataFrame, text: str, lang: str) -> DataFrame:
    """Add ``_chars`` and ``_common``: a document's shares of character classes and common words.

    A secret, card, phone or IP number counts as one digit: in a short text its characters would outweigh the prose.
    """
    lists = measured.sparkSession.createDataFrame(list(COMMON_WORDS.items()), "_of string, _listed array<string>")
    whole = F.coalesce(F.col(text), F.lit(""))
    shorter = F.length("_plain") < F.length(whole)
    # One letter per word says which common word it is, so counting is plain string work.
    out = (measured.join(F.broadcast(lists), F.col(lang) == F.col("_of"), "left")
           .withColumn("_codes", F.array_join(F.transform(
               "_words", lambda w: F.char(65 + F.coalesce(F.array_position("_listed", F.lower(w)), F.lit(0)))), ""))
           .withColumn("_plain", F.when(whole.rlike(MAYBE_CODES), F.regexp_replace(whole, LONG_CODES, "0")).otherwise(whole))
           .withColumn("_solid", F.when(shorter, F.length(F.array_join(words_of(F.col("_plain")), ""))).otherwise(F.col("word_chars")))
           .withColumn("_marks", F.regexp_replace("_plain", r"[\p{L}\p{M}\s]+", ""))
           .withColumn("_upper", F.length(F.regexp_replace("_plain", r"\P{Lu}+", "")))
           .withColumn("_digits", F.length(F.regexp_replace("_marks", r"\P{Nd}+", "")))
           .withColumn("_stops", F.length(F.regexp_replace("_marks", r"[^.,;:?!'\"()-]+", ""))))
    common = [F.octet_length("_codes") - F.octet_length(F.replace("_codes", F.lit(chr(65 + i)), F.lit(""))) for i in range(SLOTS)]
    chars = [F.col("_solid") - F.length("_marks") - F.col("_upper"), F.col("_upper"), F.col("_digits"), F.col("_stops"),
             F.length("_marks") - F.col("_digits") - F.col("_stops")]
    return (out.withColumn("_common", F.array(*[c / F.greatest("n_words", F.lit(1)) for c in common]))
            .withColumn("_chars", F.array(*[F.greatest(c, F.lit(0)) / F.greatest("_solid", F.lit(1)) for c in chars]))
            .drop("_of", "_listed", "_codes", "_plain", "_solid", "_marks", "_upper", "_digits", "_stops", "_words"))


def _medians(column: str, n: int) -> Column:
    return F.array(*[F.percentile_approx(F.get(F.col(column), F.lit(i)), 0.5, 1000) for i in range(n)])


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two share arrays of equal length."""
    def half(a, b):
        return F.when(a > 0, a * F.log2(F.lit(2.0) * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), _total(F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))) / 2))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", min_words: int = 50,
          max_char_distance: float = 0.17, max_word_distance: float = 0.45) -> DataFrame:
    """Judge every document; all columns but the text are kept.

    Adds the text statistics, ``base_failed`` (under ``min_words`` words, or more than half of
    them in repeated three-word windows), ``char_distance`` and ``word_distance`` (Jensen-Shannon
    distance from the typical shares of the document's language; null below ``min_words`` words,
    where histograms mean little) and ``kept``.  Typical shares are medians over all long enough
    documents of a language, which a minority of junk cannot shift.  Null texts count as empty
    and fail; documents without a language form a group of their own; repeated rows are judged
    alike; an empty table gives an empty result.  Input columns named like an added one are
    replaced.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "char_distance", "word_distance", "kept"]
    measured = saved(_profiles(text_statistics(docs.drop(*own), text), text, lang).drop(text), "measures")
    long_enough = F.col("n_words") >= min_words
    refs = (measured.where(long_enough).groupBy(F.col(lang).alias("_lang"))
            .agg(_medians("_chars", N_CLASSES).alias("_ref_chars"), _medians("_common", SLOTS).alias("_ref_common"))
            .select("_lang", _shares("_ref_chars").alias("_ref_chars"), _shares("_ref_common").alias("_ref_common")))
    return (measured.join(refs, measured[lang].eqNullSafe(refs["_lang"]), "left")
            .withColumn("base_failed", ~long_enough | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("char_distance", F.when(long_enough, jensen_shannon(F.col("_chars"), F.col("_ref_chars"))))
            .withColumn("word_distance", F.when(long_enough, jensen_shannon(F.col("_common"), F.col("_ref_common"))))
            .withColumn("kept", ~F.col("base_failed") & (F.col("char_distance") <= max_char_distance)
                        & (F.col("word_distance") <= max_word_distance))
            .drop("_chars", "_common", "_lang", "_ref_chars", "_ref_common"))


def keep_good(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """The documents that pass ``judge``, unchanged.  Rows are told apart by id and text."""
    key = [F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash")]
    judged = judge(docs.select("*", *key), text, **rules).where("kept").select("_id", "_hash").distinct()
    keyed = docs.select("*", F.xxhash64(text).alias("_own"))
    return keyed.join(judged, keyed[doc_id].eqNullSafe(judged["_id"]) & (F.col("_own") == F.col("_hash")), "left_semi").drop("_own")
