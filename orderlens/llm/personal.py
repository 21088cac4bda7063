"""Replacement of personal data by keyed surrogates of the same type and format.

Every e-mail and IP address, phone, card, bank account and social security number, long hexadecimal
secret, cloud access key and name gets a surrogate derived from a secret key, so the same entity reads
the same everywhere, however it is punctuated. Names are found behind a title, and then wherever
else the text has them; each word of a name has its own surrogate, so short forms still fit full ones. A
surrogate that another entity has, or that is itself an entity of the corpus, is drawn again. Texts
are known by their hashes, so copies are worked on once.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.storage import stored

TITLES_MALE = "Mr|Mister|Sir|Herr|Señor|Sr|Don|Monsieur|Господин|Κύριος"
TITLES_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Señora|Sra|Señorita|Doña|Madame|Mme|Mlle|Госпожа|Κυρία"
TITLES_OPEN = "Dr|Doctor|Doktor|Docteur|Prof|Professor|Доктор"
TITLES = f"{TITLES_MALE}|{TITLES_FEMALE}|{TITLES_OPEN}"
# The patterns look for a possible first character before anything that takes longer.
TITLE = rf"(?=[{''.join(sorted({title[0] for title in TITLES.split('|')}))}])(?<!\p{{L}})(?:{TITLES})\.? "
NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*"
NAMED = rf"(?:{TITLE})+{NAME}(?: {NAME})?"
HEX_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
# Calling codes of one and two digits; all others have three.
CALLING_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    # Eight groups, or fewer around a double colon of which the first holds a digit.
    "ip6": rf"(?=[0-9A-Fa-f]{{1,4}}:)(?<![\w:])(?:{HEX_GROUPS}{{7}}|(?=[A-Fa-f]*\d){HEX_GROUPS}{{0,5}}::(?:{HEX_GROUPS}{{0,5}})?)(?![\w:])",
    "iban": r"(?=[A-Z]{2}\d)(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    # With a calling code, in groups of three, three and four, or from a trunk zero with nine to twelve digits.
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
    r"|(?=0\d)(?<![\w.,+-])0(?=\d(?:[ /-]?\d){7,10}(?![ /-]?\d|\w))\d{1,4}[ /-]?\d{2,8}(?:[ -]?\d{2,4}){0,4}(?!\w)",
    "ssn": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "access_key": r"(?<![0-9A-Za-z])(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])",
}
ANY = "|".join(PATTERNS.values())
DIGITS = ["card", "phone", "ssn"]
HEX = "0123456789abcdef"
# Syllables of invented names by script, one for each hexadecimal digit, and the ending of women's names.
SYLLABLES = {
    "Cyrillic": (["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "ве", "зи", "лу"], "на"),
    "Greek": (["βα", "δε", "φι", "γο", "κα", "λε", "μι", "νο", "πα", "ρε", "σι", "το", "θα", "ξε", "ζι", "λυ"], "να"),
    "Latin": (["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"], "na"),
}


def entity_pattern(text: Column) -> Column:
    """What to look for in a text: all formats, and the names that it has behind a title."""
    titled = F.regexp_extract_all(text, F.lit(NAMED), F.lit(0))
    names = F.array_distinct(F.flatten(F.transform(titled, lambda name: F.split(F.regexp_replace(name, f"^(?:{TITLE})+", ""), " "))))
    any_name = F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}-])"))
    return F.when(F.size(names) > 0, any_name).otherwise(ANY)


def entity_kind(entity: Column) -> Column:
    """The first type in ``PATTERNS`` that the whole string fits; a name if none does."""
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()), F.lit("name"))


def identity(kind: Column, entity: Column) -> Column:
    """What stays of an entity without its punctuation and case; a phone number keeps a plus sign."""
    compact = F.upper(F.translate(entity, " ", ""))
    return (
        F.when(kind == "phone", F.regexp_replace(entity, r"[^\d+]", "")).when(kind.isin(DIGITS), F.regexp_replace(entity, r"\D", ""))
        .when(kind == "iban", compact).when(kind.isin("ip", "name"), entity).otherwise(F.lower(entity))
    )


def _with_gender(each: DataFrame) -> DataFrame:
    """Put m, f or o (open) before each name: that of its title, or of the same name's titled mention."""
    title = lambda titles: F.col("before").rlike(rf"(?<!\p{{L}})(?:{titles})\.? (?:{TITLE})*$")
    own = F.when(title(TITLES_FEMALE), "f").when(title(TITLES_MALE), "m").when(title(TITLES_OPEN), "o")
    text = Window.partitionBy("h1", "h2").orderBy("place")
    mentions = Window.partitionBy("h1", "h2", "entity").orderBy("place")
    # The second word of a titled name follows the first after a single space.
    each = each.withColumn("own", own).withColumn("own", F.coalesce("own", F.when(F.col("before") == " ", F.lag("own").over(text))))
    later = mentions.rowsBetween(0, Window.unboundedFollowing)
    gender = F.coalesce(F.last("own", True).over(mentions), F.first("own", True).over(later), F.lit("o"))
    return each.withColumn("known", F.when(F.col("kind") == "name", F.concat(gender, F.lit(" "), "known")).otherwise(F.col("known"))).drop("own", "before")


def _digit_sum(digits: Column) -> Column:
    """Luhn's sum of a number whose check digit is still to come."""
    places = F.reverse(F.split(digits, ""))
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _remainder(code: Column) -> Column:
    """A code modulo 97, its letters counting as 10 to 35."""
    value = lambda char: F.conv(char, 36, 10).cast("int")
    return F.aggregate(F.split(code, ""), F.lit(0), lambda rest, char: (rest * F.when(char.rlike("[A-Z]"), 100).otherwise(10) + value(char)) % 97)


def _drawn(kind: Column, known: Column, key: str, attempt: int) -> Column:
    """The surrogate identity that the key gives to an identity at the given attempt."""
    stream = F.concat(*(F.sha2(F.concat_ws("|", F.lit(key), F.lit(f"{attempt} {part}"), kind, known), 256) for part in range(2)))

    def digits(text: Column) -> Column:
        return F.translate(text, "abcdef", "012345")

    def letters(text: Column) -> Column:
        return F.translate(text, HEX, "abcdefghijklmnop")

    # A phone number keeps its calling code or trunk zero, a card its first digit.
    fixed = F.when(kind == "phone", F.length(F.regexp_extract(known, rf"^(?:\+{CALLING_CODE}|0)?", 0))).when(kind == "card", 1).otherwise(0)
    number = F.concat(F.substr(known, F.lit(1), fixed), F.substr(digits(stream), F.lit(1), F.length(known) - fixed))
    start = F.substr(number, F.lit(1), F.lit(15))
    card = F.concat(start, ((10 - _digit_sum(start) % 10) % 10).cast("string"))
    octets = [F.conv(F.substr(stream, F.lit(2 * i + 1), F.lit(2)), 16, 10).cast("int") for i in range(4)]
    address = F.concat_ws(".", octets[0] % 223 + 1, *octets[1:])

    def alike(char: Column, place: Column) -> Column:
        drawn = F.substr(stream, place % 100 + 1, F.lit(1))
        return F.when(char.rlike("[a-z]"), letters(drawn)).when(char.rlike("[A-Z]"), F.upper(letters(drawn))).when(char.rlike("[0-9]"), digits(drawn)).otherwise(char)

    def drawn_alike(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), alike), "")

    local = drawn_alike(F.substring_index(known, "@", 1))
    email = F.concat(local, F.lit("@"), letters(F.substr(stream, F.lit(101), F.lit(8))), F.lit(".example.com"))

    account = drawn_alike(F.substr(known, F.lit(5)))
    country = F.substr(known, F.lit(1), F.lit(2))
    iban = F.concat(country, F.lpad((98 - _remainder(F.concat(account, country, F.lit("00")))).cast("string"), 2, "0"), account)
    groups = F.array_join(F.transform(F.split(known, ""), lambda c, i: F.when(c == ":", c).otherwise(F.substr(stream, i % 100 + 1, F.lit(1)))), "")

    def name(syllables: list[str], ending: str) -> Column:
        # Later attempts draw longer names, so there is always one left.
        nibbles = F.split(F.substr(stream, F.lit(1), F.lit(2 + attempt)), "")
        drawn = F.array_join(F.transform(nibbles, lambda h: F.element_at(F.array(*map(F.lit, syllables)), F.instr(F.lit(HEX), h))), "")
        return F.concat(F.substr(known, F.lit(1), F.lit(2)), F.initcap(drawn), F.when(known.startswith("f "), ending).otherwise(""))

    names = F.coalesce(*(F.when(F.substr(known, F.lit(3)).rlike(rf"\p{{Is{script}}}"), name(*parts)) for script, parts in SYLLABLES.items()), name(*SYLLABLES["Latin"]))
    return (
        F.when(kind == "card", card).when(kind.isin(DIGITS), number).when(kind == "ip", address).when(kind == "ip6", groups)
        .when(kind == "email", email).when(kind == "iban", iban).when(kind == "name", names)
        .when(kind == "access_key", F.concat(F.substr(known, F.lit(1), F.lit(4)), drawn_alike(F.substr(known, F.lit(5)))))
        .otherwise(F.substr(stream, F.lit(1), F.length(known)))
    )


def _written(kind: Column, entity: Column, surrogate: Column) -> Column:
    """A surrogate identity with the punctuation and case of the entity it stands for."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    signs = F.translate(surrogate, "+", "")

    def put(done: Column, char: Column) -> Column:
        taken = char.rlike("[0-9A-Z]")
        text = F.concat(done["text"], F.when(taken, F.substr(signs, done["next"], F.lit(1))).otherwise(char))
        return F.struct(text.alias("text"), (done["next"] + taken.cast("int")).alias("next"))

    spaced = F.aggregate(F.split(entity, ""), start, put, lambda done: done["text"])
    return (
        F.when(kind.isin(*DIGITS, "iban"), spaced).when(kind == "name", F.substr(surrogate, F.lit(3)))
        .when(entity == F.upper(entity), F.upper(surrogate)).otherwise(surrogate)
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give every distinct (kind, known) a surrogate that no other has and that is no entity itself.

    Of entities that draw the same surrogate the first in order keeps it; the others draw again.
    """
    left, settled = entities, []
    for attempt in count():
        drawn = left.withColumn("surrogate", _drawn(F.col("kind"), F.col("known"), key, attempt))
        won = drawn.groupBy("kind", "surrogate").agg(F.min("known").alias("known"))
        for taken in [entities.select("kind", F.col("known").alias("surrogate")), *(s.select("kind", "surrogate") for s in settled)]:
            won = won.join(taken, ["kind", "surrogate"], "left_anti")
        settled.append(stored(won, "surrogates"))
        left = stored(left.join(settled[-1], ["kind", "known"], "left_anti"), "entities_left")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace all personal data in ``text`` and add n_replaced; other columns stay as they are.

    The same ``key`` gives the same surrogates, apart from those drawn again because of other
    entities in ``docs``. A null text stays null, with n_replaced 0. A column n_replaced of ``docs`` gives way.
    """
    own = [F.xxhash64(docs["text"]), F.xxhash64(F.lit(1), docs["text"])]
    looked_for = docs.select(own[0].alias("h1"), own[1].alias("h2"), "text", entity_pattern(docs["text"]).alias("pattern"))
    found = looked_for.withColumn("found", F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).where("size(found) > 0")
    # Titles stand in the last characters before a name.
    before = F.transform(F.split("text", F.col("pattern")), lambda part: F.right(part, F.lit(40)))
    texts = found.select("h1", "h2", F.struct("pattern", "found", before.alias("before")).alias("own")).groupBy("h1", "h2").agg(F.min("own").alias("own"))
    texts = stored(texts.select("h1", "h2", "own.*"), "texts_with_entities")
    each = texts.select("h1", "h2", "before", F.posexplode("found").alias("place", "entity")).withColumn("before", F.get("before", F.col("place")))
    each = each.withColumn("kind", entity_kind(F.col("entity"))).withColumn("known", identity(F.col("kind"), F.col("entity")))
    each = stored(_with_gender(each), "entities")
    drawn = surrogates(each.select("kind", "known").distinct(), key)
    put = each.join(drawn, ["kind", "known"]).withColumn("written", _written(F.col("kind"), F.col("entity"), F.col("surrogate")))
    lists = put.groupBy("h1", "h2").agg(F.array_sort(F.collect_list(F.struct("place", "written"))).alias("_put"))
    lists = lists.join(texts.select("h1", "h2", F.col("pattern").alias("_pattern")), ["h1", "h2"])
    # Stored, so that the last join can split the copies of one text among tasks. The lists grow with
    # the documents, so they are merged with them at every size.
    lists = stored(lists.withColumnsRenamed({"h1": "_h1", "h2": "_h2"}), "surrogate_lists")
    joined = docs.join(lists.hint("merge"), (own[0] == F.col("_h1")) & (own[1] == F.col("_h2")), "left")
    parts = F.transform(F.split(docs["text"], F.col("_pattern")), lambda part, i: F.concat(part, F.coalesce(F.get("_put", i)["written"], F.lit(""))))
    text = F.when(F.col("_put").isNull(), docs["text"]).otherwise(F.array_join(parts, ""))
    return joined.select(
        *(text.alias("text") if name == "text" else docs[name] for name in docs.columns if name != "n_replaced"),
        F.when(F.col("_put").isNull(), 0).otherwise(F.size("_put")).cast("long").alias("n_replaced"),
    )
