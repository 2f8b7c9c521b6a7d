"""Personal data is replaced by surrogates of the same type and format.

The same entity gets the same surrogate everywhere, and different entities get different ones.
All work is done in Spark SQL functions.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.store import saved

# Titles and first names by gender and script; "n" stands for titles of either gender.
TITLES = {
    ("f", "latin"): (["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], ["Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nina", "Sara"]),
    ("m", "latin"): (["Mr", "Herr", "Monsieur", "Señor", "Sr"], ["Adam", "Daniel", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Victor"]),
    ("n", "latin"): (["Dr", "Doctor", "Prof", "Professor"], ["Alex", "Charlie", "Jamie", "Kim", "Morgan", "Noa", "Robin", "Sam"]),
    ("f", "cyrillic"): (["г-жа", "Г-жа", "госпожа", "Госпожа"], ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"]),
    ("m", "cyrillic"): (["г-н", "Г-н", "господин", "Господин"], ["Антон", "Борис", "Виктор", "Глеб", "Иван", "Максим", "Олег", "Павел"]),
}
SYLLABLES = {"latin": "ba de fi go lu ma ne ri so tu va we zi ko pe la".split(), "cyrillic": "ба де фи го лу ма не ри со ту ва ве зи ко пе ла".split()}
_TITLE = "|".join(t for titles, _ in TITLES.values() for t in titles)
PATTERNS = {
    "secret": r"\b[0-9a-fA-F]{32,64}\b",
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
    "ip": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{2,4}(?:[ -]?\d{2,4}){1,3}\b|(?<![\w(])\(\d{3}\) ?\d{3}[ -]\d{4}\b",
    "card": r"\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b",
    "person": rf"(?<![\p{{L}}-])(?:{_TITLE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "(?U)" + "|".join(PATTERNS.values())
# The decimal digits of all scripts, each script's from 0 to 9.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isdecimal())
TITLE_PART = rf"^(?:{_TITLE})\.? "


def kind_of(entity: Column) -> Column:
    """The type of a detected entity."""
    out = F.lit("person")
    for kind in ["card", "phone", "ip", "email", "secret"]:
        out = F.when(entity.rlike(f"(?U)^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(out)
    return out


def canonical(entity: Column) -> Column:
    """What mentions of one entity share: addresses and secrets ignore case, numbers their punctuation, all of them the script of digits.

    A person goes by the surname; first names are entities of their own.
    """
    entity = F.translate(entity, NUMERALS, "0123456789" * (len(NUMERALS) // 10))
    return (F.when(F.col("_kind").isin("email", "secret"), F.lower(entity))
            .when(F.col("_kind").isin("phone", "card"), F.regexp_replace(entity, r"\D", ""))
            .when(F.col("_kind") == "person", F.substring_index(F.regexp_replace(entity, TITLE_PART, ""), " ", -1))
            .otherwise(entity))


def _digit(i: Column, base: int) -> Column:
    """The i-th pseudo-random number below ``base``, drawn from the hexadecimal ``_noise``."""
    return F.pmod(F.conv(F.substr(F.col("_noise"), F.pmod(i * 4, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int"), F.lit(base))


def _pick(choices: list[str], i: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), _digit(i, len(choices)) + 1)


def _by_script_and_gender(name) -> Column:
    cyrillic = F.col("_key").rlike(r"\p{IsCyrillic}")
    out = name("latin", "n")
    for gender, script in TITLES:
        out = F.when((F.col("_gender") == gender) & (cyrillic if script == "cyrillic" else ~cyrillic), name(script, gender)).otherwise(out)
    return out


def _syllables(script: str, n: int) -> Column:
    return F.initcap(F.concat(*[_pick(SYLLABLES[script], F.lit(k)) for k in range(1, n + 1)]))


def _with_check_digit(number: Column) -> Column:
    """Card numbers end in a digit that makes their weighted sum a multiple of ten."""
    body = F.substr(number, F.lit(1), F.length(number) - 1)
    weighted = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.concat(body, F.pmod(-F.aggregate(weighted, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string"))


def _draw(tries: int) -> Column:
    """A surrogate for ``_key`` of type ``_kind``: keyed noise poured into the entity's own format.

    Every further try draws from a larger space, so that a free surrogate is found however many entities there are.
    """
    shaped = F.array_join(F.transform(F.split("_key", ""), lambda c, i: (
        F.when(c.rlike(r"[a-f]") & (F.col("_kind") == "secret"), F.char(97 + _digit(i, 6)))
        .when(c.rlike(r"\d"), _digit(i, 10).cast("string"))
        .when(c.rlike(r"\p{IsCyrillic}"), F.substr(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), _digit(i, 27) + 1, F.lit(1)))
        .when(c.rlike(r"\p{L}"), F.char(97 + _digit(i, 26))).otherwise(c))), "")
    more = F.concat(F.lit(""), *[F.char(97 + _digit(F.lit(30 - k), 26)) for k in range(2 * tries)])
    digits = F.concat(shaped, *[_digit(F.lit(30 - k), 10).cast("string") for k in range(max(0, tries - 2))])
    four = F.concat_ws(".", F.lit("10") if tries == 0 else (_digit(F.lit(3), 223) + 1).cast("string"), *[_digit(F.lit(k), 256).cast("string") for k in range(3)])
    six = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substr("_noise", F.lit(1 + 4 * k), F.lit(4))) for k in range(6)])

    def first(script: str, gender: str) -> Column:
        return _pick(TITLES[(gender, script)][1], F.lit(0)) if tries == 0 else F.concat(_syllables(script, 1 + tries), F.lit({"latin": "a", "cyrillic": "а"}[script] if gender == "f" else ""))

    def last(script: str, gender: str) -> Column:
        return F.concat(_syllables(script, 5 + tries), F.lit({"latin": "n", "cyrillic": "ва" if gender == "f" else "в"}[script]))
    return (F.when(F.col("_kind") == "person", _by_script_and_gender(last)).when(F.col("_kind") == "first", _by_script_and_gender(first))
            .when(F.col("_kind") == "ip", four if tries < 3 else six)
            .when(F.col("_kind") == "email", F.concat(F.substring_index(shaped, "@", 1), more, F.lit("@example.org")))
            .when(F.col("_kind") == "card", _with_check_digit(digits)).when(F.col("_kind") == "phone", digits).otherwise(shaped))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate per distinct (``_kind``, ``_gender``, ``_key``), none of them shared and none equal to
    a real entity (but for first names).  Entities whose draw collides draw again, with the tries so far as part of the key."""
    pending, done, tries = entities, None, 0
    taken = entities.where("_kind <> 'first'").select("_kind", F.col("_key").alias("_new"), F.lit(0).alias("_rank"), F.lit("").alias("_gender"), F.lit("").alias("_key"))
    while True:
        noise = F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), F.lit(f"{tries}.{part}"), "_kind", "_gender", "_key"), 256) for part in "ab"])
        # Exploded, so that the hash is made once per entity and not again for each letter.
        drawn = pending.select("*", F.explode(F.array(noise)).alias("_noise")).withColumn("_new", _draw(tries)).drop("_noise")
        owner = (drawn.withColumn("_rank", F.lit(1)).unionByName(taken).groupBy("_kind", "_new")
                 .agg(F.min(F.struct("_rank", "_gender", "_key")).alias("_owner")))
        mine = F.col("_owner") == F.struct(F.lit(1).alias("_rank"), "_gender", "_key")
        settled = saved(drawn.join(owner, ["_kind", "_new"]).withColumn("_free", mine).drop("_owner"), "surrogates")
        good = settled.where("_free").drop("_free")
        done = good if done is None else done.unionByName(good)
        taken = taken.unionByName(good.select("_kind", "_new", F.lit(0).alias("_rank"), F.lit("").alias("_gender"), F.lit("").alias("_key")))
        pending, tries = settled.where(~F.col("_free")).drop("_free", "_new"), tries + 1
        if pending.isEmpty():
            return done


def _formatted(mention: Column) -> Column:
    """The surrogate written as the mention is: its own punctuation, title and letter case."""
    def digit(c, i):
        new = F.substr(F.col("_new"), F.length(F.regexp_replace(F.substr(mention, F.lit(1), i + 1), r"\P{Nd}", "")), F.lit(1))
        at = F.position(c, F.lit(NUMERALS)) - 1
        return F.when(c.rlike("[0-9]"), new).when(c.rlike(r"\p{Nd}"), F.substr(F.lit(NUMERALS), at - at % 10 + new.cast("int") + 1, F.lit(1))).otherwise(c)
    digits = F.concat(F.array_join(F.transform(F.split(mention, ""), digit), ""), F.substr("_new", F.length("_key") + 1))
    cased = F.array_join(F.zip_with(F.split(mention, ""), F.split("_new", ""), lambda c, new: F.when(c == F.lower(c), new).otherwise(F.upper(new))), "")
    return (F.when(F.col("_kind").isin("phone", "card"), digits)
            .when(F.col("_kind") == "secret", cased)
            .when(F.col("_kind") == "person", F.concat(F.regexp_extract(mention, TITLE_PART, 0), F.coalesce(F.concat("_new_first", F.lit(" ")), F.lit("")), "_new"))
            .when((F.col("_kind") == "email") & (mention == F.upper(mention)), F.upper("_new")).otherwise(F.col("_new")))


def pseudonymize(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace every e-mail and IP address, phone and card number, secret and titled name in ``text``.

    ``key`` keys the surrogates: the same key gives the same ones.  A person named in full and by surname gets the same
    surname.  All columns stay and ``n_entities`` counts the replacements.  Null and empty texts stay; rows that repeat id
    and text are treated alike; an empty table gives an empty result.  Names without a title are not found.
    """
    # A cheap look first: most texts hold nothing that could start an entity.
    maybe = F.contains(F.col(text), F.lit("@")) | F.col(text).rlike(r"\p{Nd}\.?\p{Nd}|[0-9a-fA-F]{32}") | F.col(text).rlike(rf"(?:{_TITLE})\.? ")
    found = F.when(maybe, F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    keyed = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_doc"), F.col(text).alias("_whole"), F.coalesce(found, F.array().cast("array<string>")).alias("_found"))
    clean = keyed.where(F.size("_found") == 0)
    marked = keyed.where(F.size("_found") > 0).withColumn("_hash", F.xxhash64("_whole"))
    gender = F.lit("m")
    for of in "fn":
        gender = F.when(F.col("_mention").rlike(rf"^(?:{'|'.join(t for (g, _), (titles, _) in TITLES.items() if g == of for t in titles)})\b"), of).otherwise(gender)
    mentions = saved(marked.select(F.col("_doc").alias("_id"), F.col("_hash").alias("_text"), F.explode(F.array_distinct("_found")).alias("_mention"))
                     .withColumn("_kind", kind_of(F.col("_mention")))
                     .withColumn("_key", canonical(F.col("_mention")))
                     .withColumn("_called", F.when(F.col("_kind") == "person", gender).otherwise(""))
                     # Only Cyrillic surnames differ by gender.
                     .withColumn("_gender", F.when(F.col("_key").rlike(r"\p{IsCyrillic}"), F.col("_called")).otherwise(""))
                     .withColumn("_first", F.when(F.col("_kind") == "person", F.nullif(F.regexp_extract("_mention", rf"{TITLE_PART}(\S+) ", 1), F.lit("")))), "mentions")
    firsts = mentions.where("_first is not null").select(F.lit("first").alias("_kind"), F.col("_called").alias("_gender"), F.col("_first").alias("_key"))
    names = surrogates(mentions.select("_kind", "_gender", "_key").union(firsts).distinct(), key)
    called = names.where("_kind = 'first'").select(F.col("_gender").alias("_called"), F.col("_key").alias("_first"), F.col("_new").alias("_new_first"))
    written = (mentions.join(names, ["_kind", "_gender", "_key"]).join(called, ["_called", "_first"], "left").withColumn("_new", _formatted(F.col("_mention")))
               .groupBy("_id", "_text").agg(F.map_from_entries(F.collect_set(F.struct("_mention", "_new"))).alias("_names")))
    joined = marked.join(written, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")))
    pieces = F.zip_with(F.split("_whole", ANY), "_found", lambda a, b: F.concat(a, F.coalesce(F.try_element_at(F.col("_names"), b), F.lit(""))))

    def restored(rows: DataFrame, whole: Column) -> DataFrame:
        columns = [whole.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_entities"]
        return rows.select(*columns, F.size("_found").cast("long").alias("n_entities"))
    return restored(joined, F.array_join(pieces, "")).unionByName(restored(clean, F.col("_whole")))
