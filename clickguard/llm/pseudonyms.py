"""Surrogates for personal data: keyed, of the same type and format, and distinct.

A detected entity is replaced by a surrogate that depends only on the key and the entity,
so that it stays the same person, address or number in every document. Surrogates keep the
format: punctuation, letter case, the country code of a phone number, the top-level domain
of an address, and for names the script and the gender told by the form of address. Each
part of a name has its own surrogate, so that full names and surnames agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.session import materialize

#: Forms of address by gender.
MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|господин|г-н"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа|г-жа"
ADDRESS = rf"(?:{MALE}|{FEMALE})\.? "
#: A part of a name, perhaps after initials. Another form of address begins another name.
PART = rf"(?:\p{{Lu}}\. ?)*+(?!(?:{MALE}|{FEMALE})(?!\p{{L}}))\p{{Lu}}(?:['’-]?\p{{L}})++"
#: What is looked for, in order of precedence. Groups repeat without going back (``*+``, ``++``), which
#: takes no stack, so that values may have any length.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)++",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![\w+])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?|\d{3}[.-](?=\d{3}[.-]\d{4}))\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    "tax_number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?<![\p{{L}}\d]){ADDRESS}{PART}(?: {PART})*+",
}
ANY = "|".join(KINDS.values())
#: A text without any of these has no entity.
HINT = rf"[@\d]|{ADDRESS}\p{{Lu}}"
#: Parts of made-up names, one for each hexadecimal digit, and their endings for men and women.
LATIN = "ba be bi bo da de di do la le li lo ma me mi mo".split()
CYRILLIC = "ба бе би бо да де ди до ла ле ли ло ма ме ми мо".split()
#: Draws of one format before it is widened.
ATTEMPTS = 4
ENDINGS = {("latin", False): "ren", ("latin", True): "rena", ("cyrillic", False): "ов", ("cyrillic", True): "ова"}


def _kind(value: Column) -> Column:
    patterns = KINDS | {"name": rf"{ADDRESS}\p{{L}}+"}
    return F.coalesce(*[F.when(value.rlike(rf"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in patterns.items()], F.lit("phone"))


def canonical(value: Column) -> Column:
    """One form for each entity: numbers by their digits, names without the form of address, all in lower case."""
    kind = _kind(value)
    plain = F.when(kind.isin("card", "phone", "tax_number"), F.regexp_replace(value, r"\D", ""))
    return F.concat_ws(":", kind, plain.when(kind == "name", F.lower(F.regexp_extract(value, r"\p{L}+$", 0))).otherwise(F.lower(value)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, not again for each element of a list inside."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _drawn(char: Column, digest: Column, at: Column) -> Column:
    """A character of the same kind as ``char``, by place ``at`` of the digest; other characters stay."""
    digit = F.translate(digest, "abcdef", "728391").substr(at, F.lit(1))
    letter = F.translate(digest, "0123456789abcdef", "klmnprstuvabcdef").substr(at, F.lit(1))
    return F.when(char.rlike(r"\d"), digit).when(char.rlike("[a-z]"), letter).when(char.rlike("[A-Z]"), F.upper(letter)).otherwise(char)


def _digits(value: Column, digest: Column) -> Column:
    """A number with other digits. They depend on the digits before them alone, so that a number
    written in two ways has one surrogate."""

    def step(state: Column, char: Column) -> Column:
        put = _drawn(char, digest, F.pmod(state["i"], F.lit(128)) + 1)
        moved = F.when(char.rlike("[0-9A-Za-z]"), state["i"] + 1).otherwise(state["i"])
        return F.struct(moved.alias("i"), F.concat(state["out"], put).alias("out"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit(0).alias("i"), F.lit("").alias("out")), step, lambda state: state["out"])


def _letters(value: Column, digest: Column) -> Column:
    """An address with other letters and digits, in time that grows with its length."""
    return F.array_join(F.transform(F.split(value, ""), lambda char, i: _drawn(char, digest, F.pmod(i, F.lit(128)) + 1)), "")


def _name(value: Column, digest: Column, wider: Column) -> Column:
    name = F.regexp_extract(value, r"\p{L}+$", 0)
    cyrillic = name.rlike(r"\p{IsCyrillic}")
    female = value.rlike(rf"^(?:{FEMALE})\b")

    def made(script: str, parts: list[str]) -> Column:
        place = lambda k: F.conv(digest.substr(k, F.lit(1)), 16, 10).cast("int") + 1
        end = F.when(female, ENDINGS[script, True]).otherwise(ENDINGS[script, False])
        chosen = F.transform(F.sequence(F.lit(1), 5 + wider), lambda k: F.element_at(F.array(*map(F.lit, parts)), place(k)))
        return F.concat(F.array_join(chosen, ""), end)

    new = F.initcap(F.when(cyrillic, made("cyrillic", CYRILLIC)).otherwise(made("latin", LATIN)))
    new = F.when((name == F.upper(name)) & (F.length(name) > 1), F.upper(new)).otherwise(new)
    return F.concat(F.regexp_extract(value, r"^.* ", 0), new)


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity; each attempt gives another one.

    A short value has few surrogates of its format. So every few attempts, one more letter, digit or part of a name
    is added, and a free surrogate is found however many entities there are.
    """
    wider = F.least(F.floor(attempt / ATTEMPTS), F.lit(100)).cast("int")
    digest = F.sha2(F.concat_ws("|", F.lit(key), canonical(value), attempt.cast("string")), 512)
    return _once(F.struct(_kind(value).alias("kind"), digest.alias("digest")), lambda known: _made(value, known["kind"], known["digest"], wider))


def _made(value: Column, kind: Column, digest: Column, wider: Column) -> Column:
    octets = [(F.conv(digest.substr(F.lit(k), F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string") for k in (1, 5, 9, 13)]
    kept = F.when(kind == "phone", F.regexp_extract(value, r"^\+\d{1,3}(?!\d)", 0)).otherwise(F.lit(""))
    domain = F.when(kind == "email", F.regexp_extract(value, r"\.[\w-]++$", 0)).otherwise(F.lit(""))
    middle = value.substr(F.length(kept) + 1, F.length(value) - F.length(kept) - F.length(domain))
    address = F.concat(_letters(F.concat(F.repeat(F.lit("a"), wider), middle), digest), domain)
    number = F.concat(kept, _digits(F.concat(middle, F.repeat(F.lit("0"), wider)), digest))
    return F.when(kind == "ip", F.concat_ws(".", *octets)).when(kind == "name", _name(value, digest, wider)).when(kind == "email", address).otherwise(number)


def _entities(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))


def _split(value: Column) -> Column:
    """A value as pieces ``address, value, own``. A name is cut into its parts, which have surrogates of their ``own`` and
    stand after the form of address, and what is between them; any other value is one piece."""
    address = F.regexp_extract(value, rf"^{ADDRESS}(?=\p{{Lu}})", 0)
    rest = F.regexp_extract_all(value.substr(F.length(address) + 1, F.length(value)), F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    between = lambda x: F.struct(F.lit("").alias("address"), x.alias("value"), F.lit(False).alias("own"))
    part = lambda x: F.struct(address.alias("address"), F.concat(address, x).alias("value"), F.lit(True).alias("own"))
    names = F.transform(rest, lambda x: F.when(x.rlike(r"^\P{L}"), between(x)).otherwise(part(x)))
    return F.when(address != "", names).otherwise(F.array(F.struct(F.lit("").alias("address"), value.alias("value"), F.lit(True).alias("own"))))


def _parts(values: Column) -> Column:
    """All that has a surrogate of its own."""
    pieces = F.flatten(F.transform(values, _split))
    return F.transform(F.filter(pieces, lambda x: x["own"]), lambda x: x["value"])


def _replaced(value: Column, new: Callable[[Column], Column]) -> Column:
    """The value with ``new`` applied to each of its parts."""
    put = lambda x: F.when(x["own"], new(x["value"]).substr(F.length(x["address"]) + 1, F.lit(1 << 30))).otherwise(x["value"])
    return F.concat(F.regexp_extract(value, rf"^{ADDRESS}(?=\p{{Lu}})", 0), F.array_join(F.transform(_split(value), put), ""))


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate is taken, with the attempt that gives a free one.

    A surrogate is taken if it is itself an entity of the corpus, or if another entity has
    it. Of several entities with one surrogate, the least keeps it; the others draw again.
    """
    real = materialize(entities.groupBy(canonical(F.col("value")).alias("entity")).agg(F.min("value").alias("value")), "entities")
    drawn = real.withColumn("attempt", F.lit(0))
    while True:
        drawn = materialize(drawn.select("entity", "value", "attempt", canonical(surrogate(F.col("value"), key, F.col("attempt"))).alias("new")), "surrogates")
        first = drawn.groupBy("new").agg(F.min(F.struct("attempt", "entity")).alias("owner"))
        taken = drawn.join(first, "new").where("owner.entity <> entity").select("entity")
        taken = taken.unionAll(drawn.join(real.select(F.col("entity").alias("new")), "new", "left_semi").select("entity")).distinct()
        taken = materialize(taken.withColumn("again", F.lit(1)), "taken")
        if taken.isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        drawn = drawn.drop("new").join(taken, "entity", "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again")


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_entities``, how many there were.

    Null texts stay null and have none. A column ``n_entities`` is replaced. The key must stay
    secret and the same for all data that refers to the same people. Names in Latin and Cyrillic
    keep their script; those in other scripts get Latin surrogates. Texts and values may have any length.
    """
    docs = docs.drop("n_entities")
    values = docs.select(F.explode(_parts(_entities(F.col("text")))).alias("value"))
    again = materialize(redrawn(values, key), "redrawn")
    rows = docs.withColumn("_found", F.coalesce(_entities(F.col("text")), F.array().cast("array<string>")))
    if again.isEmpty():
        rows = rows.withColumn("_again", F.lit(None).cast("map<string,int>"))
    else:
        mark = F.xxhash64("text", F.crc32(F.col("text").cast("binary")))
        found = docs.select(mark.alias("_mark"), F.explode(F.array_distinct(_parts(_entities(F.col("text"))))).alias("value"))
        found = found.distinct().withColumn("entity", canonical(F.col("value"))).join(again, "entity")
        found = found.select("_mark", "entity", "attempt").distinct().groupBy("_mark")
        found = materialize(found.agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_again")), "redrawn-by-text")
        rows = rows.withColumn("_mark", mark).join(found, "_mark", "left").drop("_mark")
    gaps = F.split("text", ANY)
    attempt = lambda value: F.coalesce(F.element_at("_again", canonical(value)), F.lit(0))
    new = F.transform("_found", lambda value: _replaced(value, lambda part: surrogate(part, key, attempt(part))))
    text = F.array_join(F.flatten(F.transform(F.arrays_zip(gaps.alias("gap"), new.alias("new")), lambda x: F.array(x["gap"], F.coalesce(x["new"], F.lit(""))))), "")
    text = F.when(F.size("_found") > 0, text).otherwise(F.col("text"))
    return rows.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns], F.size("_found").alias("n_entities"))
