"""Personal data replaced by surrogates.

E-mail addresses, phone numbers, network addresses, payment cards, bank accounts,
secrets and people's names are replaced by invented ones of the same type and form.
Which words are names is learned from those that follow a title anywhere. A
surrogate follows from a key and the entity, so an entity has the same one
everywhere, and different entities are checked never to share one. Everything
is built from column expressions, so it runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.storage import staged
from salesloom.operators.key_bitmaps import with_possible_members

#: Titles that tell a name and its bearer's gender.
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]

#: A title, with academic ones or only those, up to the name.
TITLE = rf"\b(?:(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? (?:Prof\.? )?(?:Dr\.? )?|Prof\.? (?:Dr\.? )?|Dr\.? )"
#: Small words before a part of a name, and those that follow a title only.
PARTICLE = r"(?:de(?: l[ao]s?)?|del|della|di|da|dos|du|des|van(?: de[nr]?)?|von(?: de[mnr]| und zu)?|y|bin|ibn) "
FIRST_PARTICLE = rf"(?:{PARTICLE}|zu |zur |ten |ter )"
SMALL_WORDS = "de la las lo los del della di da dos du des van den der dem von und zu zur ten ter y bin ibn al el d l".split()
#: A capitalised word, hyphens and apostrophes included, or an initial.
CAPITALISED = (
    r"(?:\p{Ll}{1,2}['’-])?\p{Lu}(?:\.(?= ?\p{Lu})|[\p{L}\p{M}]*+(?:(?:-|['’](?!s\b))\p{L}[\p{L}\p{M}]*+)*+)")
#: What a text is cut into to look for names: words, elided ones, and the rest.
TOKEN = r"\p{L}['’](?=\p{L})|\p{L}[\p{L}\p{M}]*+|[^\p{L}]++"

#: All capitalised words from a title on, with the particles between.
NAME = rf"(?!(?:Dr|Prof)\b){FIRST_PARTICLE}?{CAPITALISED}(?:(?: |(?<=\.))(?:{PARTICLE})?{CAPITALISED})*+"
#: Capitalised words side by side, which may be a name without a title.
SIDE_BY_SIDE = rf"(?<![\p{{L}}\p{{M}}]){CAPITALISED}(?: (?:{PARTICLE})?{CAPITALISED})++"

#: What may stand between two digits of a phone number.
GAP = r"(?:\.|[ \u00a0\u202f]?+[()/\u2011\u2013-]{0,2}+[ \u00a0\u202f]?+)"
#: Forms of phone numbers. Those of a known length come before those that any 8
#: to 15 digits fit, so that a number that follows is not taken for a part.
PHONES = [
    rf"\+(?:3[34](?:{GAP}0\))?(?:{GAP}\d){{9}}|(?:1|7|44)(?:{GAP}0\))?(?:{GAP}\d){{10}})(?![\p{{L}}\d])",
    rf"\+\d(?:{GAP}\d){{7,14}}(?![\p{{L}}\d])",
    r"0[1-9](?<pair>[ \u00a0\u202f.-]?)\d\d(?:\k<pair>\d\d){3}(?![\p{L}\d])",
    # From a 0 on, but no date, fraction or list of single digits.
    r"(?!\d\d?(?<date>[ ./-])\d\d?\k<date>\d\d(?:\d\d)?(?!\k<date>?\d)|\d\d[./-](?:19|20)\d\d(?!\d)"
    r"|0[.,]\d+(?![.,]?\d)|0\D{1,3}\d\D)"
    rf"\(?0(?:{GAP}\d){{7,14}}(?![\p{{L}}\d]|:\d)",
    r"(?:\+\d{1,3}[ .-]?|1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"(?:[6-9]\d\d(?<part>[ \u00a0\u202f.-]?)(?:\d{3}\k<part>\d{3}|\d\d\k<part>\d\d\k<part>\d\d)"
    r"|[89]\d[ .-]\d{3}[ .-]\d\d[ .-]?\d\d|[2-9]\d\d[2-9]\d{6})(?![\p{L}\d])",
]

#: The usual groupings of a card number; ``{0}`` names the group of its separator.
CARD = r"\d{{4}}(?<{0}>[ -]?)(?:\d{{4}}\k<{0}>\d{{4}}\k<{0}>\d{{4}}|\d{{6}}\k<{0}>\d{{4,5}})(?!\d)"
SECRET_WORD = r"(?i:token|secret|password|passwd|api_key|apikey)\W{1,9}"
SECRET = r"(?=\D{0,99}\d)[\p{L}\p{N}_+/-]{12,}"

#: A group of a version 6 network address.
HEX = "[0-9A-Fa-f]{1,4}"

#: Pattern of each type, tried in this order. A card is any 13 to 19 digits but
#: an ISBN or a time in milliseconds. Checksums of cards and accounts are looked at later.
PATTERNS = {
    "email": r"[\p{L}\p{N}_.+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "address6": rf"(?<![\p{{L}}\d:.])(?=[A-Fa-f:]*\d)(?:{HEX}(?::{HEX}){{7}}|{HEX}(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\p{{L}}\d:])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "phone": rf"(?<![\p{{L}}\d])(?<!\d[.,])(?=[+(\d])(?:{'|'.join(PHONES)})",
    "card": rf"(?<![\p{{L}}\d])(?!97[89]|1\d{{12}}(?!\d))(?:{CARD.format('usual')}(?:\k<usual>\d{{1,3}}(?!\d))?"
            rf"|\d(?:(?:[ -](?!{CARD.format('next')}))?\d){{12,18}})(?![\p{{L}}\d])",
    "secret": rf"(?<={SECRET_WORD}){SECRET}",
    "name": rf"(?<={TITLE}){NAME}",
}
ANY = "|".join(PATTERNS.values())
#: A place after all entities of a text.
NOWHERE = 2 ** 31 - 1


def may_have_title(text: Column) -> Column:
    """Cheap test that every text with a title before a name passes."""
    return reduce(or_, [text.contains(title) for title in [*FEMALE_TITLES, *MALE_TITLES, "Dr ", "Dr. ", "Prof ", "Prof. "]])


def may_have_entities(text: Column) -> Column:
    """Cheap test that every text with personal data passes, but for names without
    a title: all other types need a digit or an @."""
    return text.rlike("[0-9@]") | may_have_title(text)


#: Letters to draw from where an entity has letters of these scripts.
ALPHABETS = {
    "Cyrillic": "абвгдежзийклмнопрстуфхцчшщыьэюя", "Greek": "αβγδεζηθικλμνοπρστυφχψω",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת", "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
}
#: Syllables of names, and their endings for a woman, a man and a person of unknown gender.
NAME_PARTS = {
    "Latin": ("ba den fi gor hal ke lin mo nar pel ri san to ul ver wi", "na", "son", "ley"),
    "Cyrillic": ("ба ден фи гор хал ке лин мо нар пел ри сан то ул вер ви", "на", "ков", "енко"),
    "Greek": ("βα δεν φι γορ χαλ κε λιν μο ναρ πελ ρι σαν το ουλ βερ βι", "ου", "ος", "ακη"),
}


def entity_type(entity: Column) -> Column:
    """The type whose pattern the entity matches. Secrets and names are told by
    what stands before them, so they are what the others leave."""
    kind = F.when(entity.rlike("^(?:" + PATTERNS["email"] + ")$"), "email")
    for name in ("address", "address6", "account", "phone", "card"):
        kind = kind.when(entity.rlike("^(?:" + PATTERNS[name] + ")$"), name)
    return kind.when(entity.rlike(r"^[\p{L}\p{M} .'’-]+$"), "name").otherwise("secret")


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number, a multiple of ten when it is valid."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
            i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))),
        F.lit(0), lambda total, d: total + d)


def card_number(entity: Column) -> Column:
    """The longest run of whole digit groups from the start of ``entity`` that is
    a valid card number, null if there is none. A security code or a date may follow it."""
    number = lambda n: F.regexp_replace(F.substring(entity, F.lit(1), n), r"\D", "")
    ends = F.filter(F.sequence(F.length(entity), F.lit(13), F.lit(-1)), lambda n: (
        F.substring(entity, n, F.lit(2)).rlike(r"^\d(?!\d)") & F.length(number(n)).between(13, 19)
        & (luhn_sum(number(n)) % 10 == 0)))
    return F.substring(entity, F.lit(1), F.get(ends, F.lit(0)))


def account_sum(account: Column) -> Column:
    """The remainder by 97 of a bank account number (IBAN), 1 when it is valid."""
    digit = lambda c: F.conv(c, 36, 10).cast("int")
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: (
        rest * F.when(digit(c) > 9, 100).otherwise(10) + digit(c)) % 97)


def words_of_name(name: Column) -> Column:
    """The words of a name in lower case, without particles and initials."""
    words = F.transform(F.regexp_extract_all(name, F.lit(f"({TOKEN})"), F.lit(0)), F.lower)
    return F.filter(words, lambda w: w.rlike(r"^\p{L}[\p{L}\p{M}]+$") & ~w.isin(SMALL_WORDS))


def gender_after(title: Column) -> Column:
    """The gender that a title, or a text that ends with one, tells."""
    ends_with = lambda titles: title.rlike(rf"\b(?:{'|'.join(titles)})\.? (?:(?:Dr|Prof)\.? )*$")
    return F.when(ends_with(FEMALE_TITLES), "female").when(ends_with(MALE_TITLES), "male").otherwise("unknown")


def names_without_title(rows: DataFrame) -> DataFrame:
    """Words of names that stand without a title, of rows (doc_id, h, text):
    doc_id, h, canon, gender.

    A word is a name's if it follows a title in any text. Two of them side by side,
    both capitalised, are taken for a person, of the gender that titles give the first most often.
    """
    find = lambda group: F.regexp_extract_all("text", F.lit(f"({TITLE})({NAME})"), F.lit(group))
    titled = rows.where(may_have_title(F.col("text"))).select(F.explode(F.arrays_zip(find(1).alias("title"), find(2).alias("name"))).alias("at"))
    learned = (
        titled.select(gender_after(F.col("at.title")).alias("gender"), F.explode(words_of_name(F.col("at.name"))).alias("canon"))
        .groupBy("canon", "gender").agg(F.count("*").alias("n"))
        .groupBy("canon").agg(F.max_by("gender", F.struct(F.col("gender") != "unknown", "n", "gender")).alias("gender")))
    learned = staged(learned, "name-words")
    neighbours = lambda words: F.transform(F.slice(words, F.lit(2), F.size(words)), lambda second, i: F.struct(
        F.get(words, i).alias("canon"), second.alias("second")))
    runs = F.regexp_extract_all("text", F.lit(f"({SIDE_BY_SIDE})"), F.lit(0))
    pairs = rows.select("doc_id", "h", F.explode(F.array_distinct(F.flatten(F.transform(
        runs, lambda run: neighbours(words_of_name(run)))))).alias("pair")).select("doc_id", "h", "pair.*")
    people = pairs.join(learned, "canon").join(learned.select(F.col("canon").alias("second")), "second")
    return people.select("doc_id", "h", "gender", F.explode(F.array("canon", "second")).alias("canon")).groupBy(
        "doc_id", "h", "canon").agg(F.min("gender").alias("gender"))


def with_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to rows of kind, gender, canon and attempt.

    It has a letter for each letter of ``canon`` and a digit for each digit,
    drawn from a keyed hash; a card and an account stay valid, a network address
    stays one, and a name is made of syllables in its script with an ending for its gender.
    """
    draw = lambda part: F.sha2(F.concat_ws("|", F.lit(key), F.col("kind"), "canon", F.col("attempt").cast("string"), F.lit(part)), 512)
    rows = entities.withColumn("draw", F.concat(draw("a"), draw("b")))
    byte = lambda i: F.conv(F.substring("draw", F.pmod(i * 2, F.lit(256)).cast("int") + 1, F.lit(2)), 16, 10).cast("int")

    # Letters of an account are drawn like small ones.
    rows = rows.withColumn("form", F.when(F.col("kind") == "account", F.lower("canon")).otherwise(F.col("canon")))
    letters = F.when((F.col("kind") == "secret") & F.col("canon").rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26)

    def one(c: Column, i: Column) -> Column:
        return (
            F.when(c.rlike(r"\d"), F.pmod(byte(i), F.lit(10)).cast("string"))
            .when(c.rlike("[a-z]"), F.char(97 + F.pmod(byte(i), letters)))
            .when(c.rlike(r"\p{L}"), reduce(
                lambda other, script: F.when(c.rlike(rf"\p{{Is{script}}}"), F.substring(
                    F.lit(ALPHABETS[script]), F.pmod(byte(i), F.lit(len(ALPHABETS[script]))) + 1, F.lit(1))).otherwise(other),
                ALPHABETS, F.char(97 + F.pmod(byte(i), letters)))).otherwise(c))

    alike = F.array_join(F.transform(F.split("form", ""), one), "")
    email = F.concat(F.regexp_extract(alike, r"^.*\.", 0), F.regexp_extract("canon", r"[^.]+$", 0))
    body = F.concat(F.substring("canon", 1, 1), F.substring(alike, F.lit(2), F.length("canon") - 2))
    # A phone number keeps the zeros that make it a national or a foreign one.
    zeros = F.regexp_extract("canon", "^0{0,2}", 0)
    phone = F.concat(zeros, F.substring(alike, F.length(zeros) + 1, F.length("canon")))
    check = F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))) % 10, F.lit(10)).cast("string")
    octet = lambda i, low, n: (low + F.pmod(byte(F.lit(i)) * 256 + byte(F.lit(i + 1)), F.lit(n))).cast("string")
    address = F.concat_ws(".", octet(0, 1, 223), octet(2, 0, 256), octet(4, 0, 256), octet(6, 1, 254))
    address6 = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring("draw", 1 + 4 * i, 4)) for i in range(6)])
    blank = F.concat(F.substring("canon", 1, 2), F.lit("00"), F.upper(F.substring(alike, F.lit(5), F.length("canon"))))
    account = F.concat(F.substring("canon", 1, 2), F.lpad((98 - account_sum(blank)).cast("string"), 2, "0"), F.substring(blank, F.lit(5), F.length("canon")))

    def name(script: str) -> Column:
        parts, female, male, unknown = NAME_PARTS[script]
        syllable = lambda i: F.element_at(F.array(*map(F.lit, parts.split())), F.pmod(byte(F.lit(i)), F.lit(len(parts.split()))) + 1)
        return F.concat(
            *[syllable(i) for i in range(2)],
            *[F.when(F.col("attempt") > i, syllable(i + 2)).otherwise("") for i in range(12)],
            F.when(F.col("gender") == "female", female).when(F.col("gender") == "male", male).otherwise(unknown))

    names = F.when(F.col("canon").rlike(r"\p{IsCyrillic}"), name("Cyrillic")).when(
        F.col("canon").rlike(r"\p{IsGreek}"), name("Greek")).otherwise(name("Latin"))
    made = {"email": email, "phone": phone, "card": F.concat(body, check), "address": address, "address6": address6,
            "account": account, "name": names}
    return rows.withColumn("surrogate", reduce(
        lambda other, kind: F.when(F.col("kind") == kind, made[kind]).otherwise(other), made, alike)).drop("draw", "form")


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct kind, gender and canon.

    Where several entities drew the same one, or one drew a real entity, the
    first by ``canon`` keeps it unless it is real; the others draw again until
    all are settled.
    """
    real = staged(entities.select("kind", "gender", "canon").distinct(), "entities")
    settled = staged(with_surrogates(real.withColumn("attempt", F.lit(0)), key), "surrogates")
    taken = real.select(F.col("kind").alias("real_kind"), F.col("canon").alias("real")).distinct()
    same = Window.partitionBy("kind", "surrogate").orderBy("attempt", "canon", "gender")
    while True:
        judged = settled.join(
            taken, (F.col("kind") == F.col("real_kind")) & (F.col("surrogate") == F.col("real")), "left")
        judged = staged(judged.withColumn("again", F.col("real").isNotNull() | (F.row_number().over(same) > 1))
                        .drop("real", "real_kind"), "surrogates")
        if not judged.where("again").limit(1).count():
            return judged.select("kind", "gender", "canon", "surrogate")
        again = judged.where("again").select("kind", "gender", "canon", (F.col("attempt") + 1).alias("attempt"))
        settled = judged.where("not again").drop("again").unionByName(with_surrogates(again, key))


def in_form_of(entity: Column, surrogate: Column) -> Column:
    """The surrogate's letters and digits put in the places and the case that
    the occurrence gives them."""
    drawn = F.regexp_replace(surrogate, r"[^\p{L}\p{N}]", "")
    step = lambda done, c: F.when(
        c.rlike(r"[\p{L}\p{N}]"), F.struct(
            F.concat(done["out"], F.when(c.rlike(r"\p{Lu}"), F.upper(F.substring(drawn, done["used"] + 1, F.lit(1)))).otherwise(
                F.substring(drawn, done["used"] + 1, F.lit(1)))).alias("out"), (done["used"] + 1).alias("used"))
    ).otherwise(F.struct(F.concat(done["out"], c).alias("out"), done["used"].alias("used")))
    return F.aggregate(F.split(entity, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("used")), step)["out"]


def with_names_replaced(text: Column, names: Column) -> Column:
    """struct<text, n>: the text with its capitalised words that are keys of
    ``names`` replaced, and how many those are."""
    new = lambda token: F.when(token.rlike(r"^\p{Lu}"), F.try_element_at(names, F.lower(token)))
    pairs = F.transform(F.regexp_extract_all(text, F.lit(f"({TOKEN})"), F.lit(0)), lambda token: F.struct(
        token.alias("old"), new(token).alias("new")))
    return F.aggregate(
        F.array(pairs), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")), lambda _, found: F.struct(
            F.array_join(F.transform(found, lambda p: F.coalesce(p["new"], p["old"])), "").alias("text"),
            F.size(F.filter(found, lambda p: p["new"].isNotNull())).alias("n")))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its personal data replaced.

    One row per input row: doc_id, n_replaced, text. E-mail addresses are the
    same entity whatever their case, numbers whatever their punctuation, and a
    person's names count word by word, so the surname alone gets the same
    surrogate as in the full name. Those words are also replaced wherever else
    they stand capitalised in the text, as at their first place after a title.
    So are names without a title, if two of their words side by side follow a
    title in any text. Numbers that fail the checksum of a card or an account stay.
    Texts without personal data, null ones too, are returned as they are.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))
    untitled = staged(names_without_title(rows), "names-without-title")
    rows = with_possible_members(rows, untitled, ["doc_id", "h"], "may_name")
    rows = rows.withColumn("found", F.when(
        may_have_entities(F.col("text")), F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(0))))
    has_any = F.col("may_name") | F.coalesce(F.size("found") > 0, F.lit(False))
    # Gaps and entities alternate; a title stands at the end of a name's gap.
    marked = staged(
        rows.where(has_any).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "h", "may_name", "found",
            F.when(F.size("found") > 0, F.split("text", ANY, -1)).otherwise(F.array("text")).alias("gaps")),
        "texts-with-entities")
    parts = marked.select("row", F.posexplode(F.arrays_zip("found", "gaps")).alias("at", "part")).select(
        "row", "at", F.col("part.found").alias("entity"), F.col("part.gaps").alias("before")).where("entity is not null")
    parts = parts.withColumn("kind", entity_type(F.col("entity")))
    parts = parts.withColumn("kind", F.when(
        (F.col("kind") == "name") & ~F.col("before").rlike(TITLE + "$"),
        "secret").otherwise(F.col("kind")))
    parts = parts.withColumn("card", F.when(F.col("kind") == "card", card_number(F.col("entity"))))
    # Digits alone can be a secret too.
    parts = parts.withColumn("kind", F.when(
        (F.col("kind") == "card") & F.col("card").isNull() & F.col("before").rlike(SECRET_WORD + "$")
        & F.col("entity").rlike(f"^{SECRET}$"), "secret").otherwise(F.col("kind")))
    words = F.when(F.col("kind") == "name", F.regexp_extract_all("entity", F.lit(f"({TOKEN})"), F.lit(0))).otherwise(F.array(F.coalesce("card", "entity")))
    rest = F.when(F.col("card").isNull(), "").otherwise(F.substring("entity", F.length("card") + 1, F.length("entity")))
    gender = F.when(F.col("kind") != "name", "").otherwise(gender_after(F.col("before")))
    digits = F.regexp_replace("word", r"\D", "")
    uses = (
        parts.where((F.col("kind") != "card") | F.col("card").isNotNull())
        .where((F.col("kind") != "account") | (account_sum(F.translate("entity", " ", "")) == 1))
        .select("row", "at", "kind", gender.alias("gender"), rest.alias("rest"), F.posexplode(words).alias("nth", "word"))
        .withColumn("canon", F.when(F.col("kind").isin("phone", "card"), digits)
                    .when(F.col("kind") == "account", F.translate("word", " ", ""))
                    .when(F.col("kind") == "secret", F.col("word"))
                    .when((F.col("kind") == "name") & (~F.col("word").rlike(r"^\p{L}[\p{L}\p{M}]*$") | F.lower("word").isin(SMALL_WORDS)), None)
                    .otherwise(F.lower("word"))))
    # Names without a title have no place of their own; they stand in the gaps.
    theirs = untitled.select(F.col("doc_id").alias("in_doc"), F.col("h").alias("in_h"), "canon", "gender")
    elsewhere = (
        marked.where("may_name").select("row", "doc_id", "h")
        .join(theirs, (F.col("h") == F.col("in_h")) & F.col("doc_id").eqNullSafe(F.col("in_doc")))
        .select("row", F.lit(NOWHERE).alias("at"), F.lit("name").alias("kind"), "gender", F.lit("").alias("rest"),
                F.lit(0).alias("nth"), F.col("canon").alias("word"), "canon"))
    uses = staged(uses.unionByName(elsewhere), "entity-uses")
    known = distinct_surrogates(uses.where("canon is not null"), key)
    written = (
        F.when(F.col("canon").isNull(), F.col("word"))
        .when(F.col("kind") == "name", F.initcap(F.when(F.length("canon") == 1, F.substring("surrogate", 1, 1)).otherwise(F.col("surrogate"))))
        .when(F.col("kind").isin("address", "address6"), F.col("surrogate"))
        .otherwise(in_form_of(F.col("word"), F.col("surrogate"))))
    replaced = staged(
        uses.join(known, ["kind", "gender", "canon"], "left")
        .select("row", "at", "nth", "kind", "canon", F.concat(written, "rest").alias("new")), "entity-surrogates")
    chosen = (
        replaced.where(F.col("at") < NOWHERE).groupBy("row", "at").agg(F.array_sort(F.collect_list(F.struct("nth", "new"))).alias("new"))
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", F.array_join("new.new", "")))).alias("new")))
    names = (
        replaced.where((F.col("kind") == "name") & (F.length("canon") > 1))
        .groupBy("row", "canon").agg(F.min_by("new", F.struct("at", "nth")).alias("new"))
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("canon", "new"))).alias("names")))
    # Gaps as they are, or with the names that stand there without a title.
    gaps = F.transform("gaps", lambda gap: F.when(F.col("names").isNotNull(), with_names_replaced(gap, F.col("names")))
                       .otherwise(F.struct(gap.alias("text"), F.lit(0).alias("n"))))
    joined = F.array_join(F.transform("gaps", lambda gap, i: F.concat(
        gap["text"], F.coalesce(F.try_element_at("new", i), F.get("found", i), F.lit("")))), "")
    n_replaced = F.coalesce(F.size("new"), F.lit(0)) + F.aggregate("gaps", F.lit(0), lambda n, gap: n + gap["n"])
    changed = marked.join(chosen, "row", "left").join(names, "row", "left").withColumn("gaps", gaps).select(
        "doc_id", n_replaced.alias("n_replaced"), joined.alias("text"))
    return rows.where(~has_any).select("doc_id", F.lit(0).alias("n_replaced"), "text").unionByName(changed)
