"""Replace personal data by surrogates that keep type, format, script and gender.

The same entity gets the same surrogate everywhere, however it is written
(``A.B@MAIL.COM`` and ``a.b@mail.com``), and two entities never share one:
surrogates are derived from a keyed digest and checked over the whole corpus.
Names of people are replaced word by word, so that a surname alone still refers to
the same person.  Only the rare entities whose first surrogate is taken need a second
look-up; where a short format has too few surrogates, they grow longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.corpus import bound, written

#: Junk such as ``+1!! (555)!!`` may stand between the groups of a phone number.
GAP = "[^\\p{L}\\p{N}+]{0,6}"
#: Country codes, also where the number goes on without a gap.
COUNTRY = "^\\+(?:\\d{1,3}(?!\\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\\d{3})"
MALE = "Mr|Mister|Sir|Herr|Señor|Sr|Monsieur|г-н|κ"
FEMALE = "Mrs|Ms|Miss|Dame|Frau|Señora|Sra|Dra|Madame|Mme|Mlle|г-жа|κα"
#: Titles that say nothing about gender.
NEUTRAL = "Dr|Doctor|Prof|Professor|Mx"
TITLE = f"(?:{MALE}|{FEMALE}|{NEUTRAL})"
HEX = "[0-9A-Fa-f]{1,4}"
#: Cards in four groups of four, or without gaps, are known by that; others also need a right check digit.
FOURS = "\\d{4}(?<gap>[ -]?)\\d{4}\\k<gap>\\d{4}\\k<gap>\\d{4}"
#: Kinds of entities by how they look; the first that fits names the kind.
PATTERNS = {
    # Starts only where a run of such characters does, so that long words cost no more than short ones.
    "email": "(?<![\\p{L}\\p{N}._%+-])[\\p{L}\\p{N}._%+-]++@[\\p{L}\\p{N}-]++(?:\\.[\\p{L}\\p{N}-]++)++",
    "ip": "(?<![\\d.])\\d{1,3}(?:\\.\\d{1,3}){3}(?![\\d]|\\.\\d)",
    "ip6": f"(?<![\\p{{L}}\\p{{N}}:.])(?=[0-9A-Fa-f:]*\\d)(?:::(?:[Ff]{{4}}:)?\\d{{1,3}}(?:\\.\\d{{1,3}}){{3}}|(?:{HEX}:){{7}}{HEX}"
           f"|(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}(?::{HEX}){{0,6}})?)(?![\\p{{L}}\\p{{N}}:])",
    "card": f"(?<!\\d)(?:62\\d\\d(?<wide>[ -])\\d{{4}}\\k<wide>\\d{{4}}\\k<wide>\\d{{4}}\\k<wide>\\d{{3}}|{FOURS}|[2-6]\\d{{12,18}}"
            "|3\\d{3}[ -]\\d{6}[ -]\\d{4,5}|4\\d{3}(?:[ -]\\d{3}){3})(?!\\d)",
    # International, then national: area code in brackets, three groups, or a leading zero (but no date).
    "phone": f"\\+(?:1(?:{GAP}\\d){{10}}|\\d(?:{GAP}\\d){{6,14}})(?!\\d)"
             "|(?<![\\p{L}\\p{N}])(?:1[-. ]?)?\\(\\d{2,5}\\)(?:[-./ ]{0,3}\\d){5,9}(?!\\d)"
             "|(?<![\\p{L}\\p{N}.+-])(?:1[-. ])?\\d{3}[-. ]\\d{3}[-. ]\\d{4}(?!\\d)"
             "|(?<![\\p{L}\\p{N}.,:/+-])(?!\\d\\d[-./ ]\\d\\d[-./ ]\\d{4}(?!\\d))0[1-9](?:[-/ ]?\\d){7,10}(?!\\d)",
    "person": f"\\b{TITLE}\\b\\.? (?!{TITLE}\\b)\\p{{Lu}}\\p{{L}}+(?: \\p{{Lu}}\\p{{L}}+)?",
}
#: What a name stands for: a surname, or a given name behind a female, neutral or male title.
SURNAME, NAMES = "last", ("last", "f", "n", "m")
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Attempts that keep the length of an entity; each further one adds a letter, digit or syllable.
SAME_LENGTH = 3

#: Letters for made-up names: consonants, vowels, and the endings of male and female given names.
SCRIPTS = {
    "\\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу", "н", "а"),
    "\\p{IsGreek}": ("βγδζκλμνπρστ", "αειου", "ς", "α"),
    "": ("bdfgklmnprstv", "aeiou", "n", "a"),
}


def kind_of(entity: Column) -> Column:
    """The kind of a found entity."""
    out = F.lit("person")
    for kind in ("phone", "card", "ip6", "ip", "email"):
        out = F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(out)
    return out


def is_entity(found: Column) -> Column:
    """Whether what looks like an entity is one: numbers that only may be cards need a right check digit."""
    maybe = found.rlike("^[2-6][0-9 -]{12,}$") & ~found.rlike(f"^{FOURS}$") & found.rlike(f"^(?:{PATTERNS['card']})$")
    return ~maybe | F.call_function("luhn_check", F.regexp_replace(found, "[^0-9]", ""))


def identity(entity: Column, kind: Column) -> Column:
    """What stays the same when an entity is written another way."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return F.concat_ws(":", kind, F.when(kind.isin("phone", "card"), digits).otherwise(F.lower(entity)))


def units_of(entity: Column) -> Column:
    """The ``same, text, kind`` of what gets a surrogate of its own: each name of a person, or else the whole entity."""
    words = F.split(entity, " ")
    title = F.regexp_replace(words[0], "\\.", "")
    given = F.when(title.rlike(f"^(?:{FEMALE})$"), F.lit("f")).when(title.rlike(f"^(?:{NEUTRAL})$"), F.lit("n")).otherwise(F.lit("m"))

    def unit(text: Column, kind: Column) -> Column:
        return F.struct(identity(text, kind).alias("same"), text.alias("text"), kind.alias("kind"))

    names = F.transform(F.slice(words, 2, 2), lambda w, i: unit(w, F.when(i == F.size(words) - 2, F.lit(SURNAME)).otherwise(given)))
    return bound(kind_of(entity), lambda kind: F.when(kind == "person", names).otherwise(F.array(unit(entity, kind))))


def _draw(n: int, *on: Column) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(n)).cast("int")


def _drawn(letters: str, *on: Column) -> Column:
    return F.substr(F.lit(letters), _draw(len(letters), *on) + 1, F.lit(1))


def _numbers(n: Column) -> Column:
    """1 to ``n``; none for 0."""
    return F.slice(F.sequence(F.lit(0), n), F.lit(2), n)


def _name(word: Column, kind: Column, longer: Column, secret: Column) -> Column:
    """A made-up name in the word's script; given names end by gender, surnames do not."""
    out = None
    for script, (consonants, vowels, male, female) in reversed(SCRIPTS.items()):
        syllables = F.transform(_numbers(longer + 3), lambda k: F.concat(
            _drawn(consonants, k, secret), _drawn(vowels, -k, secret)))
        ending = F.when(kind == "f", F.lit(female)).when(kind == "m", F.lit(male)).otherwise(F.lit(""))
        name = F.initcap(F.concat(F.array_join(syllables, ""), ending))
        out = name if out is None else F.when(word.rlike(script), name).otherwise(out)
    return out


def surrogate(text: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity or name: same kind, length, punctuation and case.

    IP addresses stay valid (IPv6 ones move to the range for documentation), mail
    addresses move to the reserved top domain ``example``, phone numbers keep their
    country code.  From the fourth attempt on surrogates grow longer, except IP addresses.
    """
    longer = F.greatest(attempt - (SAME_LENGTH - 1), F.lit(0))

    def made(secret: Column) -> Column:
        def reshaped(c: Column, i: Column) -> Column:
            at = F.when(kind.isin("phone", "card"),
                        F.length(F.regexp_replace(F.substr(text, F.lit(1), i + 1), "[^0-9]", ""))).otherwise(i)
            letter = _drawn("abcdefghijklmnopqrstuvwxyz", at, secret)
            return (F.when(c.rlike("[0-9]"), _draw(10, at, secret).cast("string"))
                    .when(c.rlike("\\p{Lu}"), F.upper(letter)).when(c.rlike("\\p{L}"), letter).otherwise(c))

        def more(letters: str) -> Column:
            return F.array_join(F.transform(_numbers(longer), lambda k: _drawn(letters, -k, secret)), "")

        drawn = F.array_join(F.transform(F.split(text, ""), reshaped), "")
        country = F.regexp_extract(text, COUNTRY, 0)
        phone = F.concat(country, F.substr(drawn, F.length(country) + 1, F.length(text)), more("0123456789"))
        email = F.concat(more("abcdefghijklmnopqrstuvwxyz"), F.regexp_replace(drawn, "\\.[^.@]*$", ""), F.lit(".example"))
        email = F.when(F.upper(text) == text, F.upper(email)).otherwise(email)
        ip = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda k: (_draw(254, k, secret) + 1).cast("string")), ".")
        ip6 = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.lower(F.hex(_draw(65535, F.lit(k), secret) + 1))) for k in range(6)])
        return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "ip6", ip6).when(kind == "phone", phone).when(
            kind == "card", F.concat(drawn, more("0123456789"))).otherwise(_name(text, kind, longer, secret))

    return bound(F.sha2(F.to_json(F.array(F.lit(key), identity(text, kind), attempt.cast("string"))), 256), made)


def taken_twice(units: DataFrame, key: str) -> DataFrame:
    """Attempts for the units whose surrogate is another's or occurs in the corpus: ``same, attempt``.

    All units (``same, text, kind``) try their first surrogate; of those that meet, the
    first keeps it and the others try again, until none meet.  Longer surrogates leave ever
    more room, so that this ends after a few rounds however many share a short format.
    """
    known = written(units.groupBy("same").agg(F.min("text").alias("text"), F.first("kind").alias("kind")), "entities").withColumn(
        "attempt", F.lit(0))
    while True:
        new = surrogate(F.col("text"), F.col("kind"), key, F.col("attempt"))
        tried = written(known.select("same", identity(new, F.col("kind")).alias("new")), "entities-tried")
        firsts = tried.groupBy("new").agg(F.min("same").alias("keeps"), F.count("*").alias("n"))
        clash = tried.join(firsts.where("n > 1"), "new").where("same != keeps").select("same")
        present = tried.join(known.select(F.col("same").alias("new")), "new", "left_semi").select("same")
        again = written(clash.unionAll(present).distinct().withColumn("again", F.lit(1)), "entities-again")
        if again.isEmpty():
            return known.where("attempt > 0").select("same", "attempt")
        known = written(known.join(again, "same", "left").withColumn(
            "attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again"), "entities")


def pseudonymized(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with surrogates in ``text_col`` and the number replaced in ``n_entities``.

    All other columns stay.  Null and empty texts stay as they are, with 0
    entities.  Repeated rows get equal results.  An ``n_entities`` column of
    the input is replaced.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("_row")
    text = F.coalesce(docs[text_col], F.lit(""))
    found = docs.select(row, text.alias("_text")).select(
        "_row", F.regexp_extract_all("_text", F.lit(ANY), F.lit(0)).alias("_found"), F.col("_text"))
    entities = found.select(F.explode("_found").alias("entity")).distinct().where(is_entity(F.col("entity")))
    attempts = written(taken_twice(entities.select(F.inline(units_of(F.col("entity")))), key), "entity-attempts")
    # Few entities share a first surrogate; the planner broadcasts them only while they are small.
    occurring = found.select(F.xxhash64("_text").alias("_hash"), F.explode("_found").alias("entity")).select(
        "_hash", F.explode(units_of(F.col("entity"))["same"]).alias("same"))
    retried = written(occurring.join(attempts, "same").groupBy("_hash").agg(
        F.map_from_entries(F.collect_set(F.struct("same", "attempt"))).alias("_retried")), "entity-retried")
    df = found.withColumn("_hash", F.xxhash64("_text")).join(retried, "_hash", "left")

    def replaced(entity: Column) -> Column:
        def joined(units: Column) -> Column:
            new = F.transform(units, lambda u: surrogate(
                u["text"], u["kind"], key, F.coalesce(F.try_element_at("_retried", u["same"]), F.lit(0))))
            title = F.when(units[0]["kind"].isin(*NAMES), F.concat(F.substring_index(entity, " ", 1), F.lit(" "))).otherwise(F.lit(""))
            return F.concat(title, F.array_join(new, " "))

        return bound(units_of(entity), joined)

    df = df.withColumn("_new", F.transform("_found", lambda e: F.when(is_entity(e), replaced(e)).otherwise(e)))
    df = df.withColumn("_pieces", F.when(F.size("_found") > 0, F.split("_text", ANY)))
    joined = F.array_join(F.zip_with("_pieces", "_new", lambda p, new: F.concat(p, F.coalesce(new, F.lit("")))), "")
    new_text = F.when(F.size("_found") > 0, joined).otherwise(F.col("_row")[text_col])
    kept = [new_text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_entities"]
    return df.select(*kept, F.size(F.filter("_found", is_entity)).cast("long").alias("n_entities"))
