"""Replacement of personal data by surrogates.

E-mail addresses, phone, card and IPv4 numbers and personal names are replaced
by invented values of the same type and format, names also of the same gender
and script. A secret key decides the surrogate, so a value has the same one
everywhere. Names are replaced part by part: whoever shares a family name shares
its surrogate, so that "Anna Berger" and "Mrs Berger" stay one person. Surrogates that two values share, or that occur as real values,
are drawn again until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import given_names
from sensorlake.llm.common import free_name, read_table, row_key, written

# Given names of surrogates by script and gender.
GIVEN = {
    ("latin", "f"): "Anna Maria Sophie Laura Julia Emma Sarah Lucia Elena Marta Claire Helen Alice Greta Nora Irene".split(),
    ("latin", "m"): "Peter Thomas Michael David Daniel Lukas Martin Pablo Carlos Pierre Henri James Robert Oskar Felix Hugo".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("cyrillic", "m"): "Иван Пётр Алексей Дмитрий Сергей Андрей Михаил Николай".split(),
}
SYLLABLES = {"latin": "ba den fer gal hol kar lin mor nes pol rit san tor vel wen zim".split(),
             "cyrillic": "ба ден фер гал хол кар лин мор нес пол рит сан тор вел вин зим".split()}

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = (r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
         # Without + or brackets: 555-123-4567, 01 23 45 67 89, 020 7946 0958.
         r"|(?<![\w.,+-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ ./-]\d{3,4}[ .-]?\d{3,5})(?![\w-]|[.,]\d)")
CARD = r"(?<!\w)[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?!\d)"
# A name is a listed given name with what follows it, or what follows a title: initials, particles, hyphenated and mixed-case parts.
TITLE = "(?:Mrs?|Ms|Miss|Dr|Prof|Professor|Herrn?|Frau|Mme|Madame|Monsieur|Señora?|Sra?|Signora?)"
PART = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:-[\p{L}\p{M}]++)*+"
MORE = rf"(?: (?:\p{{Lu}}\.|(?:(?:van|von|der|den|de|del|della|di|da|dos|la|le|zu|bin|ibn|al|el|ter) ){{0,3}}{PART}))"
LISTED = given_names.pattern([n for kind in GIVEN for n in {*GIVEN[kind], *given_names.NAMES[kind]}])
NAME = (rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{LISTED}(?![\p{{L}}\p{{M}}])(?:-{PART})?{MORE}{{1,4}}+"
        rf"|(?<=[\p{{L}}.] )(?<=(?<!\p{{L}}){TITLE}\.? )(?!{TITLE}(?!\p{{L}})){PART}{MORE}{{0,4}}+)")
ENTITY = "|".join([EMAIL, IP, PHONE, CARD, NAME])


def _kind(value: Column) -> Column:
    return F.when(value.contains("@"), "email").when(value.rlike(r"^\d+(\.\d+){3}$"), "ip").when(
        value.rlike(f"^(?:{CARD})$"), "card").when(value.rlike(r"^[+(\d]"), "phone").otherwise("name")


def _draw(seed: Column, at: Column | int, count: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(at) if isinstance(at, int) else at), F.lit(count)).cast("int")


def _pick(seed: Column, at: Column | int, choices: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, choices)), _draw(seed, at, len(choices)))


def _family_name(seed: Column, syllables: list[str], count: Column) -> Column:
    return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(seed, i, syllables)), ""))


def _same_format(value: Column, seed: Column, kept: Column | int) -> Column:
    """Other digits and letters in the places of digits and letters, after the first ``kept`` characters."""
    letter = lambda i, first: F.char(_draw(seed, i, 26) + first)
    one = lambda i: F.substring(value, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(i <= kept, one(i)).when(
        one(i).rlike("[0-9]"), _draw(seed, i, 10).cast("string")).when(one(i).rlike(r"\p{Lu}"), letter(i, 65)).when(
        one(i).rlike(r"\p{L}"), letter(i, 97)).otherwise(one(i))), "")


def _checked(card: Column) -> Column:
    """``card`` with its last digit set so that the number passes the Luhn check."""
    digits = F.reverse(F.regexp_replace(card, r"\D", ""))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(2), F.length(digits)), F.lit(0), lambda s, i: s + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i)))
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def surrogate(kind: Column, value: Column, family: Column, key: str, draw: Column) -> Column:
    """The surrogate of a value at its ``draw``-th attempt; later attempts have more to choose from.

    ``family`` is the surrogate of a full name's last part.
    """
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, draw.cast("string"), value), 256)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    site = F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), domain), 256), 1, 8)
    email = F.concat(_same_format(local, seed, 0), F.when(draw > 2, F.concat(F.lit("."), draw.cast("string"))).otherwise(""),
                     F.lit("@"), site, F.lit(".example.com"))
    octets = [F.when(draw < 4, F.lit(10)).otherwise(_draw(seed, 1, 223) + 1), *[_draw(seed, i, 256) for i in (2, 3, 4)]]
    given = F.regexp_extract(value, r"^[\p{L}\p{M}]+", 0)
    invented = lambda count: F.when(value.rlike(r"^\p{IsCyrillic}"), _family_name(seed, SYLLABLES["cyrillic"], count)).otherwise(
        _family_name(seed, SYLLABLES["latin"], count))
    first = invented(2 + draw)  # after a title, a given name need not be listed
    for (script, gender), names in GIVEN.items():
        known = given.isin(sorted({*names, *given_names.NAMES[script, gender]}))
        first = F.when(known, F.concat_ws(" ", _pick(seed, 0, names), F.when(draw > 2, _family_name(seed, SYLLABLES[script], draw)))).otherwise(first)
    country = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=\D)|^\+\d\d", 0))
    return F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", *octets)).when(
        kind == "phone", F.concat(_same_format(value, seed, country), F.when(draw > 8, draw.cast("string")).otherwise(""))).when(
        kind == "card", _checked(_same_format(value, seed, 1))).when(kind == "family", invented(3 + draw)).otherwise(F.concat_ws(" ", first, family))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct rows of (kind, value, family), no surrogate shared and none a real value."""
    named = values.withColumn("draw", F.lit(0))
    while True:
        named = written(named.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("family"), key, F.col("draw"))), "surrogates")
        owner = named.groupBy("surrogate").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clash = written(named.join(owner, "surrogate", "left").join(real, "surrogate", "left").where(
            (F.col("owner") != F.col("value")) | F.col("real")).select("kind", "value", F.lit(1).alias("again")), "clashes")
        if clash.isEmpty():
            return named.select("kind", "value", "surrogate")
        named = named.join(clash, ["kind", "value"], "left").select(
            "kind", "value", "family", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw"))


def surrogates_by_part(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct rows of (kind, value); names keep their family names' surrogates."""
    last = F.regexp_extract("value", r"[^ ]+$", 0)
    names = values.where("kind = 'name'").withColumn("last", last)
    parts = values.where("kind <> 'name'").unionByName(names.select(F.lit("family").alias("kind"), F.col("last").alias("value")).distinct())
    single = written(distinct_surrogates(parts.withColumn("family", F.lit(None).cast("string")), key), "parts")
    families = single.where("kind = 'family'").select(F.col("value").alias("last"), F.col("surrogate").alias("family"))
    named = names.join(families, "last")
    full = distinct_surrogates(named.where("value <> last").select("kind", "value", "family"), key)
    return single.where("kind <> 'family'").unionByName(full).unionByName(
        named.where("value = last").select("kind", "value", F.col("family").alias("surrogate")))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``, their number; text without personal data stays as it is.

    A null text stays null. A column ``replaced`` that ``docs`` has already is replaced.
    """
    a, b, new = (free_name(docs, c) for c in ("a", "b", "new"))
    content = row_key(F.col(id_col), F.col(text))
    found = docs.select(content["a"].alias(a), content["b"].alias(b), F.posexplode(F.regexp_extract_all(text, F.lit(ENTITY), 0)).alias("at", "value"))
    found = written(found.distinct().withColumn("kind", _kind(F.col("value"))), "entities")
    names = surrogates_by_part(found.select("kind", "value").distinct(), key)
    rows = found.join(names, ["kind", "value"]).groupBy(a, b).agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias(new))
    # Always merged: the join then behaves alike at every size, instead of shuffling the texts from some size on.
    joined = docs.withColumns({a: content["a"], b: content["b"]}).join(written(rows, "replacements").hint("merge"), [a, b], "left")
    pieces = F.zip_with(F.split(text, ENTITY, -1), F.col(new), lambda gap, s: F.concat(gap, F.coalesce(s["surrogate"], F.lit(""))))
    return joined.withColumns({text: F.when(F.col(new).isNull(), F.col(text)).otherwise(F.array_join(pieces, "")),
                               "replaced": F.coalesce(F.array_size(new), F.lit(0))}).drop(a, b, new)


def private_documents(spark: SparkSession, folder: str, key: str = "surrogate key") -> DataFrame:
    """Every document with its personal data replaced; give a secret ``key`` outside tests."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), key)
