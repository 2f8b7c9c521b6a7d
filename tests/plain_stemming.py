"""Snowball stemmers for Russian and English words, as small per-word helpers.

The search jobs apply them to the distinct vocabulary only (through an
Arrow-batched pandas UDF), never per occurrence, so the Python work grows
with the number of distinct words, not with the text volume.  The suffix
lists below are those of the published Snowball algorithms.
"""

from __future__ import annotations

import re

# ---------------------------------------------------------------------------- Russian

RU_VOWELS = frozenset("аеиоуыэюя")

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


def _regions(word: str, vowels) -> tuple[int, int, int]:
    """RV (after the first vowel), R1 and R2 as start offsets."""
    n = len(word)
    rv = next((i + 1 for i, ch in enumerate(word) if ch in vowels), n)

    def after(start: int) -> int:
        for i in range(start + 1, n):
            if word[i] not in vowels and word[i - 1] in vowels:
                return i + 1
        return n
    r1 = after(0)
    r2 = after(r1) if r1 < n else n
    return rv, r1, r2


def _among(word: str, limit: int, plain: tuple[str, ...], after_a: tuple[str, ...] = ()) -> str | None:
    """Longest listed suffix inside ``word[limit:]``; the ``after_a`` group also needs а/я before it.

    Returns the word without the suffix, or None when nothing applies.
    """
    best, conditional = "", False
    for group, cond in ((plain, False), (after_a, True)):
        for suf in group:
            if len(suf) > len(best) and word.endswith(suf) and len(word) - len(suf) >= limit:
                best, conditional = suf, cond
    if not best:
        return None
    start = len(word) - len(best)
    if conditional and not (start - 1 >= limit and word[start - 1] in "ая"):
        return None
    return word[:start]


def stem_russian(word: str) -> str:
    """Snowball Russian stem of one lower-cased word (ё is read as е)."""
    word = word.replace("ё", "е")
    rv, _, r2 = _regions(word, RU_VOWELS)
    if rv >= len(word):
        return word
    # Step 1
    cut = _among(word, rv, RU_GERUND_2, RU_GERUND_1)
    if cut is not None:
        word = cut
    else:
        cut = _among(word, rv, RU_REFLEXIVE)
        if cut is not None:
            word = cut
        cut = _among(word, rv, RU_ADJECTIVE)
        if cut is not None:
            word = cut
            part = _among(word, rv, RU_PARTICIPLE_2, RU_PARTICIPLE_1)
            if part is not None:
                word = part
        else:
            cut = _among(word, rv, RU_VERB_2, RU_VERB_1)
            if cut is None:
                cut = _among(word, rv, RU_NOUN)
            if cut is not None:
                word = cut
    # Step 2
    if word.endswith("и") and len(word) - 1 >= rv:
        word = word[:-1]
    # Step 3
    cut = _among(word, max(rv, r2), RU_DERIVATIONAL)
    if cut is not None:
        word = cut
    # Step 4
    cut = _among(word, rv, RU_SUPERLATIVE)
    if cut is not None:
        word = cut
        if word.endswith("нн") and len(word) - 2 >= rv:
            word = word[:-1]
    elif word.endswith("нн") and len(word) - 2 >= rv:
        word = word[:-1]
    elif word.endswith("ь") and len(word) - 1 >= rv:
        word = word[:-1]
    return word


# ---------------------------------------------------------------------------- English (Porter2)

EN_VOWELS = frozenset("aeiouy")
EN_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
EN_LI_ENDING = frozenset("cdeghkmnrt")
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


def _en_regions(w: str) -> tuple[int, int]:
    for prefix in ("gener", "commun", "arsen"):
        if w.startswith(prefix):
            r1 = len(prefix)
            break
    else:
        r1 = next((i + 1 for i in range(1, len(w)) if w[i] not in EN_VOWELS and w[i - 1] in EN_VOWELS), len(w))
    r2 = next((i + 1 for i in range(r1 + 1, len(w)) if w[i] not in EN_VOWELS and w[i - 1] in EN_VOWELS), len(w))
    return r1, r2


def _short_syllable_end(w: str) -> bool:
    if len(w) == 2:
        return w[0] in EN_VOWELS and w[1] not in EN_VOWELS
    return (len(w) >= 3 and w[-3] not in EN_VOWELS and w[-2] in EN_VOWELS
            and w[-1] not in EN_VOWELS and w[-1] not in "wxY")


def _longest(w: str, pairs):
    best = None
    for suf, rep in pairs:
        if w.endswith(suf) and (best is None or len(suf) > len(best[0])):
            best = (suf, rep)
    return best


def stem_english(word: str) -> str:
    """Snowball English (Porter2) stem of one lower-cased word."""
    if len(word) <= 2:
        return word
    if word in EN_EXCEPTIONS:
        return EN_EXCEPTIONS[word]
    w = word.lstrip("'")
    if w.startswith("y"):
        w = "Y" + w[1:]
    w = "".join("Y" if ch == "y" and i > 0 and w[i - 1] in EN_VOWELS else ch for i, ch in enumerate(w))
    r1, r2 = _en_regions(w)
    # Step 0
    for suf in ("'s'", "'s", "'"):
        if w.endswith(suf):
            w = w[: -len(suf)]
            break
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ied") or w.endswith("ies"):
        w = w[:-2] if len(w) > 4 else w[:-1]
    elif w.endswith("us") or w.endswith("ss"):
        pass
    elif w.endswith("s") and any(ch in EN_VOWELS for ch in w[:-2]):
        w = w[:-1]
    if w in EN_AFTER_1A:
        return w
    # Step 1b
    hit = _longest(w, (("eedly", ""), ("eed", ""), ("ingly", ""), ("edly", ""), ("ing", ""), ("ed", "")))
    if hit:
        suf = hit[0]
        if suf in ("eed", "eedly"):
            if len(w) - len(suf) >= r1:
                w = w[: -len(suf)] + "ee"
        else:
            stem = w[: -len(suf)]
            if any(ch in EN_VOWELS for ch in stem):
                w = stem
                if w.endswith(("at", "bl", "iz")):
                    w += "e"
                elif w.endswith(EN_DOUBLES):
                    w = w[:-1]
                elif r1 >= len(w) and _short_syllable_end(w):
                    w += "e"
    # Step 1c
    if len(w) > 2 and w[-1] in "yY" and w[-2] not in EN_VOWELS:
        w = w[:-1] + "i"
    # Step 2
    hit = _longest(w, EN_STEP2)
    if hit and len(w) - len(hit[0]) >= r1:
        suf, rep = hit
        if suf == "ogi":
            if w[:-3].endswith("l"):
                w = w[:-3] + rep
        elif suf == "li":
            if len(w) > 2 and w[-3] in EN_LI_ENDING:
                w = w[:-2]
        else:
            w = w[: -len(suf)] + rep
    # Step 3
    hit = _longest(w, EN_STEP3)
    if hit and len(w) - len(hit[0]) >= r1:
        suf, rep = hit
        if suf == "ative":
            if len(w) - len(suf) >= r2:
                w = w[: -len(suf)]
        else:
            w = w[: -len(suf)] + rep
    # Step 4
    hit = _longest(w, [(s, "") for s in EN_STEP4])
    if hit and len(w) - len(hit[0]) >= r2:
        suf = hit[0]
        if suf == "ion":
            if w[:-3].endswith(("s", "t")):
                w = w[:-3]
        else:
            w = w[: -len(suf)]
    # Step 5
    if w.endswith("e"):
        stem = w[:-1]
        if len(w) - 1 >= r2 or (len(w) - 1 >= r1 and not _short_syllable_end(stem)):
            w = stem
    elif w.endswith("l") and len(w) - 1 >= r2 and w[:-1].endswith("l"):
        w = w[:-1]
    return w.replace("Y", "y")


_CYRILLIC = re.compile(r"[Ѐ-ӿ]")
_LATIN = re.compile(r"[a-z]")


def stem(token: str) -> str:
    """Reduce one lower-cased token: Cyrillic with the Russian rules, Latin with the English ones."""
    if token is None:
        return None
    if _CYRILLIC.search(token):
        return stem_russian(token)
    if _LATIN.search(token):
        return stem_english(token)
    return token
