"""Keyed surrogates for personal data and secrets, with built-in Spark functions only.

Detected values are replaced by invented ones of the same kind and format: a
phone number keeps its country code and punctuation, a card number its
checksum, a name its honorific, gender and script. The same value gets the same
surrogate everywhere, however it is written, and different values get different
ones: candidates that collide with each other or with a value of the corpus are
drawn again. Given names and surnames are kept apart each by itself, so two
people stay two people and relatives keep their common surname. Without the key
a surrogate says nothing about its original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.sizing import exact_rank
from cohortlab.session import materialize

MAX_DRAWS = 16
# A given name is drawn from the lists this often; after that it is made of syllables, of which there is no end.
LISTED_DRAWS = 8

HONORIFICS = {
    "m": ["Mr", "Monsieur", "Herr", "Señor", "Sr", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Madame", "Mme", "Frau", "Señora", "Sra", "Госпожа"],
}
# Titles that say nothing about gender; the given name does, if there is one.
NEUTRAL_TITLES = ["Dr", "Doctor", "Professor", "Prof", "Mx", "Доктор", "Профессор"]
# Names that are recognised and that surrogates are drawn from.
GIVEN_NAMES = {
    ("m", "latin"): ["James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Peter", "Carlos", "Pierre",
                     "Hans", "Luis", "Paul", "Martin", "Andreas", "Miguel"],
    ("f", "latin"): ["Mary", "Linda", "Susan", "Sarah", "Emma", "Anna", "Laura", "Julia", "Carmen", "Marie",
                     "Claire", "Elena", "Sofia", "Ingrid", "Monika", "Isabel"],
    ("m", "cyrillic"): ["Иван", "Алексей", "Дмитрий", "Сергей", "Михаил", "Николай", "Павел", "Андрей"],
    ("f", "cyrillic"): ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Светлана"],
}
# Further names of both uses; names that are also common words or places are left out.
KNOWN_NAMES = {
    "m": """William Richard Joseph Charles Christopher Matthew Anthony Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy
        Ronald Edward Jason Jeffrey Ryan Jacob Nicholas Gary Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory
        Alexander Patrick Jack Dennis Henry Oliver Harry Noah Liam Ethan Lucas Simon Philip Jean Jacques François Michel Philippe
        Nicolas Antoine Julien Louis Jürgen Klaus Wolfgang Stefan Günter Karl Heinrich Friedrich Matthias Juan José Antonio Javier
        Manuel Francisco Alejandro Fernando Jorge Pedro Diego Marco Giovanni Luca Ahmed Mohammed Muhammad Ali Omar Raj Wei
        Александр Владимир Виктор Юрий Борис Пётр Олег Игорь Максим Василий""".split(),
    "f": """Emily Patricia Jennifer Elizabeth Barbara Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Donna Michelle Carol
        Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine
        Christine Helen Rachel Carolyn Janet Catherine Maria Heather Diane Olivia Julie Hannah Sophie Sophia Isabella Alice Chloe Lucy
        Camille Nathalie Isabelle Sylvie Hélène Céline Élodie Ursula Petra Sabine Katrin Greta Heike Lucía Ana Pilar Rosa Teresa
        Beatriz Marta Giulia Chiara Fatima Aisha Priya Mei Екатерина Юлия Людмила Галина Надежда Дарья Ксения""".split(),
}
SYLLABLES = {
    "latin": ["bar", "den", "fal", "gor", "hel", "kin", "lam", "mor", "nes", "pol", "ras", "sel", "tor", "vin", "wes", "zan"],
    "cyrillic": ["бар", "ден", "вал", "гор", "лен", "кин", "лам", "мор", "нес", "пол", "рас", "сел", "тор", "вин", "дан", "зан"],
}
ALPHABETS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "hex": "abcdef"}

# A listed given name is no person's after the first of these words or before one of the second.
PLACE_WORDS_BEFORE = ["San", "Santa", "Santo", "São", "Saint", "St", "St.", "Sankt", "Port", "Fort", "Lake", "Mount", "Cape"]
PLACE_WORDS_AFTER = ["Island", "Islands", "Street", "Avenue", "Road", "Lane", "Square", "Park", "Bridge", "Bay", "River", "Lake", "Valley",
                     "County", "City", "Beach", "Airport", "University", "College", "School", "Hospital", "Museum", "Cathedral", "Church"]

_TITLES = "|".join([h for names in HONORIFICS.values() for h in names] + NEUTRAL_TITLES)
_ALL_GIVEN = "|".join([n for names in [*GIVEN_NAMES.values(), *KNOWN_NAMES.values()] for n in names])
_NO_PLACE = "".join(f"(?<!{w.replace('.', '[.]')} )" for w in PLACE_WORDS_BEFORE)
_HEX = "[0-9A-Fa-f]"
_LABEL = r"(?:password|passwd|passphrase|pwd|secret|api[_-]?key|token)"
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.)++\p{L}{2,}+",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "ipv6": rf"(?:(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?=[A-Fa-f:]*\d)[23Ff]{_HEX}{{3}}(?::{_HEX}{{1,4}}){{0,5}}::"
            rf"(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,5}})?)(?![\p{{L}}\p{{N}}:])",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
             r"|[2-9]\d{2} [2-9]\d{2}[ .-]\d{4}|0[1-9](?:[ .-]\d{2}){4})(?!\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!\d)",
    # Numbers of this form whose checksum is wrong are no cards and stay.
    "card": r"(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}+)(?![\p{L}\p{N}]|-\d)",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "key": r"(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,})(?![\p{L}\p{N}])",
    "hex": r"(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![\p{L}\p{N}])",
    # After a colon or a space a bare word may be prose ("password: required"), so it needs a digit there or quotes.
    "password": r"(?i)(?:(?<=password=|passwd=|secret=|api_key=|token=)[^\s\"'&,;<>]{6,}+"
                rf"|(?<=[:=] {{0,2}}[\"']?)(?<={_LABEL}[\"']? {{0,2}}[:=] {{0,2}}[\"']?)(?=(?:[^\s\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}]){{4}})"
                r"(?:(?<=[\"'])[^\s\"'<>]{6,}+(?=[\"'])|(?=[^\s\d\"'&,;<>]*\d)[^\s\"'&,;<>]{6,}+))(?-i)",
    "name": rf"(?=\p{{Lu}})(?:(?:(?:{_TITLES})\.? )+(?:\p{{Lu}}\p{{Ll}}+ )?|{_NO_PLACE}(?:{_ALL_GIVEN}) (?!(?:{'|'.join(PLACE_WORDS_AFTER)})(?!\p{{L}})))"
            r"\p{Lu}\p{Ll}+(?!\p{L})",
}
# A value begins where no word is under way, which also spares the scan of every word's inner letters.
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"


def _kind(mention: Column) -> Column:
    """The first pattern that matches the whole mention; a password in any other shape is one by its label."""
    kinds = F.coalesce(*[F.when(F.regexp_like(mention, F.lit(f"^(?:{p})$")), F.lit(k)) for k, p in PATTERNS.items() if k != "password"])
    return F.coalesce(kinds, F.lit("password"))


def _pick(choices: list[str], seed: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(seed, F.lit(len(choices))) + 1).cast("int"))


def _script(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(r"\p{IsCyrillic}")), F.lit("cyrillic")).otherwise(F.lit("latin"))


def _by_script(text: Column, make) -> Column:
    return F.when(_script(text) == "cyrillic", make("cyrillic")).otherwise(make("latin"))


def _redrawn(text: Column, seed: Column, letters: str | None = None) -> Column:
    """Every letter and digit replaced by a drawn one of its kind; the rest stays."""
    def draw(c, i):
        n = F.xxhash64(seed, i)
        letter = _pick(list(ALPHABETS[letters]), n) if letters else _by_script(c, lambda s: _pick(list(ALPHABETS[s]), n))
        return (F.when(F.regexp_like(c, F.lit(r"\p{N}")), F.pmod(n, F.lit(10)).cast("string"))
                .when(F.regexp_like(c, F.lit(r"\p{L}")), letter).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), draw), "")


def _checksum(digits: Column) -> Column:
    """The Luhn sum modulo 10 of a string of digits."""
    def add(total, digit):
        doubled = total["odd"] * digit
        return F.struct((total["sum"] + F.when(doubled > 9, doubled - 9).otherwise(doubled)).cast("int").alias("sum"),
                        (3 - total["odd"]).cast("int").alias("odd"))
    numbers = F.transform(F.reverse(F.split(digits, "")), lambda c: c.cast("int"))
    start = F.struct(F.lit(0).alias("sum"), F.lit(1).alias("odd"))
    return F.aggregate(numbers, start, add, lambda t: F.pmod(t["sum"], F.lit(10)))


def _value(kind: Column, mention: Column) -> Column:
    """What a mention stands for, however it is written."""
    plain = F.lower(F.regexp_replace(mention, r"[^\p{L}\p{N}]", ""))
    return (F.when(kind.isin("email", "ip", "ipv6"), F.lower(mention)).when(kind == "phone", F.right(plain, F.lit(10)))
            .when(kind == "name", F.lower(F.regexp_extract(mention, r"(\p{L}+)$", 1))).otherwise(plain))


def _name_parts(mention: Column) -> tuple[Column, Column, Column]:
    """(titles with the space after them, given name or '', kind of the given name) of a mention of a person."""
    title = F.regexp_extract(mention, rf"^(?:(?:{_TITLES})\.? )*", 0)
    given = F.lower(F.regexp_extract(F.substr(mention, F.char_length(title) + 1), r"^(\p{L}+) ", 1))
    says_male, says_female = (F.regexp_like(title, F.lit(rf"(^| )({'|'.join(HONORIFICS[g])})\.? ")) for g in "mf")
    female = says_female | (~says_male & given.isin(_listed("f", "latin") + _listed("f", "cyrillic")))
    return title, given, F.when(female, F.lit("given name, f")).otherwise(F.lit("given name, m"))


def _listed(gender: str, script: str) -> list[str]:
    """All listed given names of a gender and script, in lower case."""
    further = [n for n in KNOWN_NAMES[gender] if (n[0] >= "А") == (script == "cyrillic")]
    return [n.lower() for n in GIVEN_NAMES[gender, script] + further]


def _candidate(kind: Column, value: Column, key: str, draw: Column) -> Column:
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, draw.cast("string")), 256)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    place = F.sha2(F.concat_ws("\n", F.lit(key), F.lit("domain"), domain), 256)
    ending = F.when(F.regexp_like(domain, F.lit(r"\.(org|net)$")), F.substring_index(domain, ".", -1)).otherwise(F.lit("com"))
    email = F.concat(_redrawn(local, seed), F.lit("@"), F.translate(F.left(place, F.lit(8)), "0123456789", "ghijklmnop"),
                     F.lit(".example."), ending)
    octets = F.transform(F.split(value, r"\."), lambda o, i: F.when(
        (i == 0) & o.isin("10", "127", "192", "172"), o).otherwise((F.pmod(F.xxhash64(seed, i), F.lit(223)) + 1).cast("string")))
    drawn = _redrawn(value, seed)
    card = F.concat(F.left(value, F.lit(1)), F.substr(drawn, F.lit(2), F.char_length(value) - 2))
    last = F.when(_checksum(value) == 0, F.pmod(-_checksum(F.concat(card, F.lit("0"))), F.lit(10))).otherwise(F.right(drawn, F.lit(1)).cast("int"))
    surname = F.array_join(F.transform(F.sequence(F.lit(0), draw + 2), lambda i: _by_script(
        value, lambda s: _pick(SYLLABLES[s], F.xxhash64(seed, i)))), "")
    key_value = F.concat(F.regexp_extract(value, r"^(akia|gh[pousr]|sk|)", 1), F.substr(
        drawn, F.char_length(F.regexp_extract(value, r"^(akia|gh[pousr]|sk|)", 1)) + 1))
    # Made names end like most of their gender: in a consonant or in "a".
    given = {g: F.when(draw < LISTED_DRAWS, _by_script(value, lambda s: _pick(_listed(g, s), F.xxhash64(seed)))).otherwise(
        F.concat(F.substr(surname, F.lit(1), 3 * (draw - LISTED_DRAWS + 3)), _by_script(value, lambda s: F.lit(ending[s]))))
        for g, ending in (("m", {"latin": "", "cyrillic": ""}), ("f", {"latin": "a", "cyrillic": "а"}))}
    return (F.when(kind == "given name, m", given["m"]).when(kind == "given name, f", given["f"]).when(kind == "email", email).when(kind == "ip", F.array_join(octets, "."))
            .when(kind == "ipv6", F.concat(F.lit("2001:db8:"), F.regexp_replace(F.left(seed, F.lit(24)), "(.{4})(?=.)", "$1:")))
            .when(kind == "card", F.concat(card, last.cast("string"))).when(kind == "hex", _redrawn(value, seed, "hex"))
            .when(kind == "key", key_value).when(kind == "name", surname)
            .when(kind == "iban", F.concat(F.left(value, F.lit(2)), F.substr(drawn, F.lit(3)))).otherwise(drawn))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate): one distinct surrogate for each distinct (kind, value).

    Of values that draw the same candidate the one settled first keeps it; the
    others, and candidates that are themselves values of the corpus, are drawn
    again; a given name only has to differ from its own. Where nearly all values
    of a form occur, so that no free ones are found, its values trade places.
    """
    drawn = materialize(values.distinct().withColumn("draw", F.lit(0)).withColumn(
        "surrogate", _candidate(F.col("kind"), F.col("value"), key, F.lit(0))))
    originals = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
    for _ in range(MAX_DRAWS):
        keeper = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("draw", "value")).alias("keeper"))
        clashes = drawn.join(keeper, ["kind", "surrogate"]).join(originals, ["kind", "surrogate"], "left").withColumn(
            "clash", F.when(F.col("kind").startswith("given name"), F.col("surrogate") == F.col("value")).otherwise(F.col("taken").isNotNull())
            | (F.col("keeper.value") != F.col("value")))
        if clashes.where("clash").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        again = F.when(F.col("clash"), F.col("draw") + 1).otherwise(F.col("draw")).alias("draw")
        drawn = materialize(clashes.select("kind", "value", again, "clash", "surrogate").select(
            "kind", "value", "draw", F.when(F.col("clash"), _candidate(F.col("kind"), F.col("value"), key, F.col("draw")))
            .otherwise(F.col("surrogate")).alias("surrogate")))
    form = F.regexp_replace(F.regexp_replace("value", r"\p{N}", "0"), r"\p{L}", "a")
    drawn = drawn.withColumn("form", form)
    keeper = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("draw", "value")).alias("keeper"))
    full = materialize(drawn.join(keeper, ["kind", "surrogate"]).join(originals, ["kind", "surrogate"], "left").where(
        F.col("taken").isNotNull() | (F.col("keeper.value") != F.col("value"))).select("kind", "form").distinct())
    order = F.pmod(F.xxhash64(F.lit(key), "value"), F.lit(1 << 59))
    ranked = materialize(exact_rank(drawn.join(full, ["kind", "form"]).select("kind", "form", "value", order.alias("order")),
                                    ["kind", "form"], "order", "value", "place"))
    sizes = ranked.groupBy("kind", "form").agg(F.count("*").alias("size"))
    following = ranked.join(sizes, ["kind", "form"]).select(
        "kind", "form", (F.col("place") % F.col("size") + 1).alias("place"), "value")
    traded = following.join(ranked.select("kind", "form", "place", F.col("value").alias("surrogate")), ["kind", "form", "place"])
    return (drawn.join(full, ["kind", "form"], "left_anti").select("kind", "value", "surrogate")
            .unionByName(traded.select("kind", "value", "surrogate")))


def _written(kind: Column, mention: Column, surrogate: Column, given: Column) -> Column:
    """The surrogate in the format of the mention; ``given`` is that of a person's given name, or NULL."""
    def laid(c, i):
        rest = F.char_length(F.regexp_replace(F.substr(mention, i + 1), r"[^\p{L}\p{N}]", ""))
        new = F.substr(surrogate, F.char_length(surrogate) - rest + 1, F.lit(1))
        return F.when(~F.regexp_like(c, F.lit(r"[\p{L}\p{N}]")) | (rest > F.char_length(surrogate)), c).when(
            F.regexp_like(c, F.lit(r"\p{Lu}")), F.upper(new)).otherwise(new)
    same_case = F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(surrogate)
    title, _, _ = _name_parts(mention)
    name = F.concat(title, F.coalesce(F.concat(F.initcap(given), F.lit(" ")), F.lit("")), F.initcap(surrogate))
    return (F.when(kind.isin("email", "ip", "ipv6"), same_case).when(kind == "name", name)
            .otherwise(F.array_join(F.transform(F.split(mention, ""), laid), "")))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text_col``; all other columns and rows stay as they are.

    ``count_col`` adds the number of replaced mentions. Null and empty texts
    stay so; repeated rows get the same text. Values and their surrogates are
    joined as tables, so neither is bounded by one machine's memory.

    Not detected: names without a title whose given name is not in the lists,
    and any given name alone; secrets without a label or a known shape; other
    national phone formats without a country code; postal addresses and dates
    of birth. An IPv6 address written in two ways gets two surrogates.
    """
    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))
    found = (read.select("text", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("found")).where(F.size("found") > 0)
             .select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct("found")).alias("mention")).distinct())
    found = materialize(found)
    mentions = found.select("mention").distinct().withColumn("kind", _kind(F.col("mention")))
    digits = F.regexp_replace("mention", r"\D", "")
    mentions = mentions.where((F.col("kind") != "card") | (F.when(F.col("kind") == "card", _checksum(digits)) == 0))
    _, given, given_kind = _name_parts(F.col("mention"))
    named = (F.col("kind") == "name") & (given != "")
    # Mentions without a given name keep a key of their own, which spreads them over the join.
    mentions = materialize(mentions.withColumn("value", _value(F.col("kind"), F.col("mention")))
                           .withColumn("given_kind", F.when(named, given_kind).otherwise(F.lit("none")))
                           .withColumn("given", F.when(named, given).otherwise(F.col("mention"))))
    chosen = surrogates(mentions.select("kind", "value").union(
        mentions.where("given_kind <> 'none'").select("given_kind", "given")), key)
    new_given = chosen.select(F.col("kind").alias("given_kind"), F.col("value").alias("given"), F.col("surrogate").alias("new_given"))
    written = mentions.join(chosen, ["kind", "value"]).join(new_given, ["given_kind", "given"], "left").select("mention", _written(
        F.col("kind"), F.col("mention"), F.col("surrogate"), F.col("new_given")).alias("written"))
    by_text = found.join(written, "mention").groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("mention", "written"))).alias("written"))
    joined = read.withColumn("text_key", F.xxhash64("text")).join(by_text, "text_key", "left")
    marks = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    mended = joined.withColumn("marks", F.when(F.col("written").isNotNull(), marks)).withColumn(
        "replaced", F.size(F.filter("marks", lambda m: F.element_at("written", m).isNotNull())))
    new = F.array_join(F.transform(F.split("text", ENTITY, -1), lambda part, i: F.concat(
        part, F.coalesce(F.element_at("written", F.get("marks", i)), F.get("marks", i), F.lit("")))), "")
    text = F.when(F.col("marks").isNull(), F.col("text")).otherwise(new)
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    if count_col:
        columns.append(F.coalesce("replaced", F.lit(0)).cast("long").alias(count_col))
    return mended.select(*columns)
