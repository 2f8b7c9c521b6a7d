"""Snowball stemmers for Russian and English words as Spark column expressions.

Each step looks for the longest suffix of a list and rewrites it under the step's condition.  The suffix
lists are those of the published Snowball algorithms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Perfective gerund endings; the first group must follow а or я.
RU_GERUND_1 = ("в", "вши", "вшись")
RU_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
RU_ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его",
                "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
# Participle endings; the first group must follow а or я.
RU_PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
RU_PARTICIPLE_2 = ("ивш", "ывш", "ующ")
RU_REFLEXIVE = ("ся", "сь")
# Verb endings; the first group must follow а or я.
RU_VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно")
RU_VERB_2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
             "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю")
RU_NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й",
           "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я")
RU_SUPERLATIVE = ("ейш", "ейше")
RU_DERIVATIONAL = ("ост", "ость")

RU_VOWELS, EN_VOWELS = "аеиоуыэюя", "aeiouy"
# Whole-word exceptions of the algorithm.
EN_EXCEPTIONS = {"skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl",
                 "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
                 "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos",
                 "bias": "bias", "andes": "andes"}
EN_AFTER_1A = frozenset(("inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"))
EN_STEP2 = (("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
            ("entli", "ent"), ("izer", "ize"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
            ("alism", "al"), ("aliti", "al"), ("alli", "al"), ("fulness", "ful"), ("ousli", "ous"),
            ("ousness", "ous"), ("iveness", "ive"), ("iviti", "ive"), ("biliti", "ble"), ("bli", "ble"),
            ("fulli", "ful"), ("lessli", "less"), ("ogi", "og"), ("li", ""))
EN_STEP3 = (("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
            ("ical", "ic"), ("ful", ""), ("ness", ""), ("ative", ""))
EN_STEP4 = ("ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous", "ive",
            "ize", "ion", "al", "er", "ic")
SHORT_SYLLABLE = f"^[{EN_VOWELS}][^{EN_VOWELS}]$|[^{EN_VOWELS}][{EN_VOWELS}][^{EN_VOWELS}wxY]$"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _suffix(word: Column, suffixes) -> Column:
    """The longest of the suffixes that ``word`` ends in, or an empty text."""
    return F.regexp_extract(word, f"(?:{'|'.join(suffixes)})$", 0)


def _without(word: Column, suffix: Column) -> Column:
    return F.substr(word, F.lit(1), F.length(word) - F.length(suffix))


def _among(word: Column, plain: tuple[str, ...], after_a: tuple[str, ...] = ()) -> Column:
    """``word`` without its longest listed suffix, or null; suffixes in ``after_a`` also need а or я before them."""
    return _let(_suffix(word, plain + after_a), lambda found: F.when(
        (found != "") & (found.isin(*plain) | _without(word, found).rlike("[ая]$")), _without(word, found)))


def stem_russian(term: Column) -> Column:
    """Snowball Russian stem of a lower-cased word (ё is read as е)."""
    def first_step(rest: Column) -> Column:
        other = _let(F.coalesce(_among(rest, RU_REFLEXIVE), rest), lambda t: _let(_among(t, RU_ADJECTIVE), lambda adjective: (
            F.when(adjective.isNotNull(), F.coalesce(_among(adjective, RU_PARTICIPLE_2, RU_PARTICIPLE_1), adjective))
            .otherwise(F.coalesce(_among(t, RU_VERB_2, RU_VERB_1), _among(t, RU_NOUN), t)))))
        return F.coalesce(_among(rest, RU_GERUND_2, RU_GERUND_1), other)

    def last_step(rest: Column) -> Column:
        return _let(_among(rest, RU_SUPERLATIVE), lambda plain: (
            F.when(plain.isNotNull(), F.regexp_replace(plain, "нн$", "н")).when(rest.rlike("нн$"), F.regexp_replace(rest, "нн$", "н"))
            .otherwise(F.regexp_replace(rest, "ь$", ""))))

    def stemmed(word: Column) -> Column:
        # Only what follows the first vowel changes; derivational endings must also lie after the second syllable.
        head = F.regexp_extract(word, f"^[^{RU_VOWELS}]*[{RU_VOWELS}]", 0)
        second = F.length(F.regexp_extract(word, f"^(?:.*?[{RU_VOWELS}][^{RU_VOWELS}]){{2}}", 0))
        rest = F.regexp_replace(first_step(F.substr(word, F.length(head) + 1)), "и$", "")
        shorter = _let(rest, lambda t: _let(_suffix(t, RU_DERIVATIONAL), lambda found: F.when(
            (second > 0) & (F.length(head) + F.length(t) - F.length(found) >= second), _without(t, found)).otherwise(t)))
        return F.when(head == "", word).otherwise(F.concat(head, _let(shorter, last_step)))
    return _let(F.translate(term, "ё", "е"), stemmed)


def _rewritten(word: Column, pairs, start: Column, special: dict[str, Column]) -> Column:
    """``word`` with its longest listed suffix replaced, if that begins at ``start`` or later and its special condition holds."""
    endings = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    allowed = F.lit(True)
    for suffix, condition in special.items():
        allowed = F.when(_suffix(word, [p[0] for p in pairs]) == suffix, condition).otherwise(allowed)
    return _let(_suffix(word, [p[0] for p in pairs]), lambda found: F.when(
        (found != "") & (F.length(word) - F.length(found) >= start) & allowed,
        F.concat(_without(word, found), F.try_element_at(endings, found))).otherwise(word))


def _plural(w: Column) -> Column:
    return (F.when(w.rlike("sses$"), F.regexp_replace(w, "es$", "")).when(w.rlike("ie[ds]$"), F.regexp_replace(w, "^(.+.i)e[ds]$|(ie)[ds]$", "$1$2"))
            .when(w.rlike("(?:us|ss)$"), w).when(w.rlike(f"[{EN_VOWELS}].+s$"), F.regexp_replace(w, "s$", "")).otherwise(w))


def _past(w: Column, first: Column) -> Column:
    def cut(found: Column) -> Column:
        stem = _without(w, found)
        mended = (F.when(stem.rlike("(?:at|bl|iz)$"), F.concat(stem, F.lit("e"))).when(stem.rlike(r"([bdfgmnprt])\1$"), F.regexp_replace(stem, ".$", ""))
                  .when((first >= F.length(stem)) & stem.rlike(SHORT_SYLLABLE), F.concat(stem, F.lit("e"))).otherwise(stem))
        return (F.when(found == "", w).when(found.startswith("eed"), F.when(F.length(stem) >= first, F.concat(stem, F.lit("ee"))).otherwise(w))
                .when(stem.rlike(f"[{EN_VOWELS}]"), mended).otherwise(w))
    return _let(_suffix(w, ("eedly", "eed", "ingly", "edly", "ing", "ed")), cut)


def stem_english(term: Column) -> Column:
    """Snowball English (Porter2) stem of a lower-cased word."""
    syllable = f".*?[{EN_VOWELS}][^{EN_VOWELS}]"

    def after(word: Column, begin: Column, pattern: str) -> Column:
        """Where the region ends that ``pattern`` matches from ``begin``; the word's end without a match."""
        return _let(F.regexp_extract(F.substr(word, begin + 1), f"^(?:{pattern})", 0), lambda m: F.when(m == "", F.length(word)).otherwise(begin + F.length(m)))

    def later_steps(w: Column, first: Column, second: Column) -> Column:
        w = _let(_past(w, first), lambda x: F.regexp_replace(x, f"^(.+[^{EN_VOWELS}])[yY]$", "$1i"))
        w = _let(w, lambda x: _rewritten(x, EN_STEP2, first, {"ogi": x.rlike("logi$"), "li": x.rlike("[cdeghkmnrt]li$")}))
        w = _let(w, lambda x: _rewritten(x, EN_STEP3, first, {"ative": F.length(x) - 5 >= second}))
        w = _let(w, lambda x: _rewritten(x, [(s, "") for s in EN_STEP4], second, {"ion": x.rlike("[st]ion$")}))
        return _let(w, lambda x: F.when(
            x.endswith("e") & ((F.length(x) - 1 >= second) | ((F.length(x) - 1 >= first) & ~F.regexp_replace(x, "e$", "").rlike(SHORT_SYLLABLE)))
            | x.endswith("ll") & (F.length(x) - 1 >= second), F.regexp_replace(x, ".$", "")).otherwise(x))

    def stemmed(word: Column) -> Column:
        return _let(after(word, F.lit(0), f"gener|commun|arsen|{syllable}"), lambda first: _let(after(word, first, syllable), lambda second: _let(
            _plural(word), lambda w: F.when(w.isin(*EN_AFTER_1A), w).otherwise(F.translate(later_steps(w, first, second), "Y", "y")))))
    marked = F.regexp_replace(F.regexp_replace(term, "^y", "Y"), f"(?<=[{EN_VOWELS}])y", "Y")
    exceptions = F.create_map(*[F.lit(x) for pair in EN_EXCEPTIONS.items() for x in pair])
    return F.when(F.length(term) <= 2, term).otherwise(F.coalesce(F.try_element_at(exceptions, term), _let(marked, stemmed)))


def stem(term: Column) -> Column:
    """Reduce a lower-cased word of letters and digits: Cyrillic with the Russian rules, Latin with the English ones."""
    return F.when(term.rlike("[Ѐ-ӿ]"), stem_russian(term)).when(term.rlike("[a-z]"), stem_english(term)).otherwise(term)
