"""Personal data replaced by surrogates: made-up values of the same kind and format.

A value's surrogate follows from a secret key and the value, so a person or an
address stays recognisable as the same one throughout the corpus.  All distinct
values are checked against each other: where two would get one surrogate, or a
surrogate is itself a value of the corpus, one of them draws again.  First names
and surnames are values of their own, so different people keep different names.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.plans.workspace import fresh_dir

_WORD = r"\p{L}\p{N}"
_MEN = "Mr|Herr|Señor|Sr|Monsieur|M|Signor|Господин"
_WOMEN = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Signora|Госпожа"
_EITHER = "Dr|Doctor|Prof|Professor|Professeur|Docteur|Доктор|Профессор"
_TITLE = rf"(?:(?:{_MEN}|{_WOMEN}|{_EITHER})\.? ){{1,3}}+"
# "O'Neil", "McDonald" and "Smith-Jones" are surnames; "F." and "van der" may stand before one.
_PART = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}++)++"
_SURNAME = rf"{_PART}(?:-{_PART})*+"
_FIRST = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_MIDDLE = r"(?:\p{Lu}\. ?){0,3}+(?:(?:van|von|der|den|zu|de|del|della|di|da|du|la|le) ){0,3}+"
# First names by which people are known without a title.
_KNOWN_MEN = (
    "Adam|Alan|Albert|Alexander|Andrew|Anthony|Antonio|Benjamin|Brian|Bruno|Carlos|Charles|Christopher|Daniel|David|Donald|Edward|Emil|Eric|Felix|Francisco"
    "|Frank|François|Fritz|Gary|George|Giovanni|Giuseppe|Hans|Henry|Jack|Jacob|James|Jason|Javier|Jean|Jeff|Jeffrey|John|Jonas|Jonathan|Jorge|José|Joseph|Juan"
    "|Jürgen|Justin|Karl|Kenneth|Kevin|Klaus|Larry|Lucas|Luis|Manuel|Marco|Martin|Matthew|Michael|Michel|Miguel|Nicholas|Oscar|Patrick|Paul|Pedro|Peter|Philippe"
    "|Pierre|Richard|Robert|Ronald|Ryan|Samuel|Scott|Simon|Stefan|Stephen|Steven|Thomas|Timothy|Walter|William|Wolfgang"
    "|Александр|Алексей|Андрей|Борис|Виктор|Владимир|Дмитрий|Иван|Михаил|Николай|Олег|Павел|Сергей"
)
_KNOWN_WOMEN = (
    "Alice|Amanda|Amy|Andrea|Angela|Anna|Anne|Barbara|Brigitte|Carmen|Carol|Catherine|Christine|Clara|Claudia|Cynthia|Deborah|Donna|Dorothy|Elena|Elizabeth"
    "|Emily|Emma|Giulia|Hannah|Helen|Isabel|Jane|Jennifer|Jessica|Julia|Karen|Kathleen|Katrin|Kimberly|Laura|Linda|Lisa|Lucia|Margaret|Maria|Marie|María|Mary"
    "|Melissa|Michelle|Monika|Nancy|Nicole|Nora|Olivia|Pamela|Patricia|Rachel|Rebecca|Ruth|Sabine|Sandra|Sara|Sarah|Sharon|Sofia|Sophie|Stephanie|Susan|Ursula"
    "|Анна|Вера|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Светлана|Татьяна"
)
# Words that may follow what looks like a title and are no names, as in "9 a.M. The" or "Sr. He".
_NO_NAMES = (
    "The A An And But Or If In On At To Of For From With By As It Its He She We They You His Her Their Our My This That These Those There Here What When Where Who Why How "
    "Is Are Was Were Not No Yes So Then After Before All Some Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August "
    "September October November December Der Die Das Ein Eine Und Er Sie Es Wir Ich El La Los Las Un Una Le Les Des Et Il Elle Nous Je Lo Gli Он Она Мы Я Это В На И Но"
).split()
_QUOTE = r"\\?[\"']"
_SECRET_NAME = rf"(?i:password|passwd|secret|token|api[_-]?key)(?:{_QUOTE})?\s?[=:]\s?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Each kind of value, in the order in which they are tried at a place in the text.
PATTERNS = {
    "email": rf"(?<![{_WORD}.%+_-])[{_WORD}.%+_-]++@[{_WORD}-]++(?:\.[{_WORD}-]++)++",
    "secret": rf"{_SECRET_NAME}(?:\"(?:[^\"\\\n]|\\.){{8,}}+\"|'(?:[^'\\\n]|\\.){{8,}}+'|(?:{_QUOTE})?\S{{8,}}+)",
    "ip": rf"(?<![{_WORD}.]){_OCTET}(?:\.{_OCTET}){{3}}(?![{_WORD}]|\.\d)",
    "phone": rf"(?<![{_WORD}+])(?:\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,4}}|\(\d{{3}}\)[ .-]?\d{{3}}[ .-]\d{{4}}"
    rf"|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}})(?![{_WORD}])",
    "id": rf"(?<![{_WORD}-])\d{{3}}-\d{{2}}-\d{{4}}(?![{_WORD}-])",
    "card": rf"(?<![{_WORD}])\d(?:[ -]?\d){{12,18}}(?![{_WORD}])",
    "person": rf"(?<![{_WORD}]|\p{{Lu}}\.)(?=\p{{Lu}})(?:{_TITLE}(?:{_FIRST} )?|(?:{_KNOWN_MEN}|{_KNOWN_WOMEN})(?:-\p{{Lu}}\p{{Ll}}++)?+ ){_MIDDLE}{_SURNAME}(?![{_WORD}])",
}
ANY = "|".join(PATTERNS.values())

# First names by script and gender, and syllables from which surnames are made.
NAMES = {
    ("latin", "m"): ["Adam", "Bruno", "David", "Emil", "Felix", "Jonas", "Lucas", "Martin", "Oscar", "Simon"],
    ("latin", "f"): ["Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Sara", "Sofia"],
    ("cyrillic", "m"): ["Андрей", "Борис", "Виктор", "Иван", "Олег", "Павел"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
}
GENDERS = {"man": "m", "woman": "f"}  # kinds of first names
SYLLABLES = {
    "latin": ["bar", "bel", "cor", "dan", "fer", "gar", "hol", "kel", "lan", "mar", "nor", "pel", "ros", "sel", "tar", "wen"],
    "cyrillic": ["бар", "вал", "гор", "дан", "жар", "зим", "кал", "лес", "мор", "ник", "пал", "рос", "сед", "тар", "фед", "чер"],
}


def _first_name(match: Column) -> Column:
    """The first name that stands before a surname, or an empty text."""
    return F.regexp_extract(match, f"^(?:{_TITLE})?+({_FIRST}) ", 1)


def _surname(match: Column) -> Column:
    """The last name of a match, which is a first name if it stands alone."""
    return F.regexp_extract(match, f"(?:^| |\\.)({_SURNAME})$", 1)


def _names(match: Column) -> Column:
    """First name and surname, or one of them, without title."""
    return F.filter(F.array(_first_name(match), _surname(match)), lambda name: name != "")


def _people(text: Column) -> Column:
    """The people whom a text names with a title or a known first name, as they stand there."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0)))


def _pattern(people: Column) -> Column:
    """What to look for in a text that names these people: all kinds of values, and the names wherever they stand."""
    names = F.array_except(F.array_distinct(F.flatten(F.transform(people, _names))), F.array(*map(F.lit, _NO_NAMES)))
    any_name = F.concat(F.lit("(?:"), F.array_join(names, "|"), F.lit(")"))
    # A part of a double name is not the name.
    bare = F.concat(F.lit(f"{ANY}|(?<![{_WORD}]|[{_WORD}]-)"), any_name, F.lit(f"(?: {_MIDDLE}"), any_name, F.lit(f")?(?![{_WORD}]|-\\p{{Lu}})"))
    return F.when(F.size(names) > 0, bare).otherwise(F.lit(ANY))


def _has_title(match: Column, titles: str) -> Column:
    return match.rlike(rf"^(?:(?:{_EITHER})\.? )*+(?:{titles})\.? ")


def _is_woman(match: Column) -> Column:
    known = F.regexp_replace(match, f"^{_TITLE}", "").rlike(f"^(?:{_KNOWN_WOMEN})(?:[ -]|$)")
    return _has_title(match, _WOMEN) | (~_has_title(match, _MEN) & known)


def _kind(match: Column) -> Column:
    """The kind of a match; what fits no pattern by itself is a name that the text has elsewhere.  A long number whose
    last digit doesn't check is no card and has no kind."""
    kind = F.lit("person")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(match.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.when((kind != "card") | (_with_check_digit(digits) == digits), kind)


def _secret_parts(match: Column) -> tuple[Column, Column, Column]:
    """What stands before a secret, the secret, and the quotes and marks after it."""
    head = F.regexp_extract(match, f"^{_SECRET_NAME}(?:{_QUOTE})?", 0)
    rest = F.substring(match, F.length(head) + 1, F.length(match))
    bare = F.rtrim(rest, F.lit("\"'\\.,;:!?)]}>"))
    value = F.when(bare == "", rest).otherwise(bare)
    return head, value, F.substring(rest, F.length(value) + 1, F.length(rest))


def _value(kind: Column, match: Column) -> Column:
    """What identifies the value wherever it stands: without quotes, separators, title or first name."""
    return (
        F.when(kind == "secret", _secret_parts(match)[1])
        .when(kind.isin("phone", "id", "card"), F.regexp_replace(match, r"[^\d]", ""))
        .when(kind.isin("person", *GENDERS), _surname(match))
        .when(kind == "email", F.lower(match))
        .otherwise(match)
    )


def _scramble(value: Column, digest: Column, keep: Column, least: int = 0) -> Column:
    """Digits become digits and letters letters of the same case, but for the first ``keep`` characters.  Other
    characters stay, unless the value has fewer than ``least`` letters and digits."""
    drawn = F.struct(
        digest.alias("hex"),
        F.translate(digest, "abcdef", "012345").alias("digits"),
        F.translate(digest, "0123456789", "ghijklmnop").alias("letters"),
        F.translate(digest, "0123456789abcdef", "!#$%&*+-/=?@^_~|").alias("signs"),
        (value.rlike("^[0-9a-f]+$") & value.rlike("[a-f]")).alias("hexed"),
        (F.length(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")) < least).alias("all"),
    )

    def one(c: Column, i: Column, d: Column) -> Column:
        at = F.pmod(i, F.lit(128)).cast("int") + 1
        return (
            F.when(i < keep, c)
            .when(d["hexed"], F.substring(d["hex"], at, F.lit(1)))
            .when(c.rlike(r"\p{N}"), F.substring(d["digits"], at, F.lit(1)))
            .when(c.rlike(r"\p{Lu}"), F.upper(F.substring(d["letters"], at, F.lit(1))))
            .when(c.rlike(r"\p{L}"), F.substring(d["letters"], at, F.lit(1)))
            .when(d["all"], F.substring(d["signs"], at, F.lit(1)))
            .otherwise(c)
        )

    # The draw is made once for a value, not for each of its characters.
    return F.transform(F.array(drawn), lambda d: F.array_join(F.transform(F.split(value, ""), lambda c, i: one(c, i, d)), ""))[0]


def _pick(options: list[str], digest: Column, at: int) -> Column:
    number = F.conv(F.substring(digest, at, 6), 16, 10).cast("int")
    return F.get(F.array(*map(F.lit, options)), F.pmod(number, F.lit(len(options))))


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its Luhn sum a multiple of ten."""
    body = F.substring(number, F.lit(1), F.length(number) - 1)
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _surrogate(kind: Column, value: Column, attempt: Column, secret: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, value, attempt.cast("string")), 512)
    surname, first = {}, F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        parts = [_pick(syllables, digest, 1 + 6 * k) for k in range(12)]
        # A name that was taken is drawn again with a syllable more, so names never run out.
        surname[script] = F.initcap(F.array_join(F.slice(F.array(*parts), F.lit(1), F.least(attempt + 3, F.lit(12))), ""))
        for gender, letter in GENDERS.items():
            # There are more first names than common ones; a made-up one for a woman ends in a.
            made_up = F.concat(surname[script], F.lit({"latin": "a", "cyrillic": "а"}[script] if gender == "woman" else ""))
            drawn = F.when(attempt < 2, _pick(NAMES[script, letter], digest, 1)).otherwise(made_up)
            first = F.when((kind == gender) & (value.rlike(r"\p{IsCyrillic}") == (script == "cyrillic")), drawn).otherwise(first)
    octets = [(F.pmod(F.conv(F.substring(digest, 1 + 6 * k, 6), 16, 10).cast("int"), F.lit(223 if k == 0 else 256)) + int(k == 0)).cast("string") for k in range(4)]
    domain = F.regexp_extract(value, r"(\.[^.]*)$", 1)
    return (
        F.when(kind == "person", F.when(value.rlike(r"\p{IsCyrillic}"), surname["cyrillic"]).otherwise(surname["latin"]))
        .when(kind.isin(*GENDERS), first)
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "email", F.concat(_scramble(F.substring(value, F.lit(1), F.length(value) - F.length(domain)), digest, F.lit(0)), domain))
        .when(kind == "card", _with_check_digit(_scramble(value, digest, F.lit(1))))
        .when(kind == "phone", _scramble(value, digest, F.lit(1)))
        .when(kind == "id", _scramble(value, digest, F.lit(0)))
        .otherwise(_scramble(value, digest, F.lit(0), least=8))
    )


def surrogate_table(values: DataFrame, secret: str) -> DataFrame:
    """A surrogate of its own for each distinct (kind, value).  None of them is a value itself, but for first names: these
    only differ from the name that they replace, as common names are few."""
    spark, folder = values.sparkSession, fresh_dir(values.sparkSession, "surrogates")
    schema = "kind string, value string, attempt int, surrogate string"
    values.distinct().write.parquet(f"{folder}/values")
    values = spark.read.schema("kind string, value string").parquet(f"{folder}/values")
    settled, waiting = None, values.withColumn("attempt", F.lit(0))
    for step in range(1_000):
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), secret))
        everyone = drawn if settled is None else settled.unionByName(drawn)
        # Whoever drew a surrogate first keeps it, unless it is a real value.
        owner = everyone.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        real = values.where(~F.col("kind").isin(*GENDERS)).select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = everyone.join(owner.join(real, ["kind", "surrogate"], "left"), ["kind", "surrogate"])
        judged = judged.withColumn("kept", (F.col("owner.value") == F.col("value")) & F.col("real").isNull() & (F.col("surrogate") != F.col("value")))
        path = f"{folder}/{step}"
        judged.select("kind", "value", "attempt", "surrogate", "kept").write.parquet(path)
        judged = spark.read.schema(f"{schema}, kept boolean").parquet(path)
        settled = judged.where("kept").drop("kept")
        waiting = judged.where("NOT kept").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return settled.drop("attempt")
    raise RuntimeError("surrogates did not settle")


def _in_place(kind: Column, match: Column, surrogate: Column, first: Column, woman: Column, secret: str) -> Column:
    """The surrogate in the format of the match: its separators, quotes, title, initials and, if it has one, first name."""
    digits = F.transform(
        F.split(match, ""),
        # The n-th digit of the match becomes the n-th of the surrogate.
        lambda c, i: F.when(
            c.rlike("[0-9]"), F.substring(surrogate, F.length(F.regexp_replace(F.substring(match, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))
        ).otherwise(c),
    )
    title = F.regexp_extract(match, f"^{_TITLE}", 0)
    # Each initial has another one of its alphabet, so those who differ by it still do.
    middle = F.regexp_extract(match, f"^(?:{_TITLE})?+(?:{_FIRST} )?+({_MIDDLE}){_SURNAME}$", 1)
    for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"):
        order = random.Random(secret).sample(letters, len(letters))
        after = dict(zip(order, order[1:] + order[:1], strict=True))
        middle = F.translate(middle, letters, "".join(after[x] for x in letters))
    surname = F.when(match.rlike(r"\p{IsCyrillic}"), F.concat(surrogate, F.when(woman, "ова").otherwise("ов"))).otherwise(surrogate)
    return (
        F.when(kind.isNull(), match)
        .when(kind.isin("phone", "id", "card"), F.array_join(digits, ""))
        .when(kind == "secret", F.concat(_secret_parts(match)[0], surrogate, _secret_parts(match)[2]))
        .when(kind == "person", F.concat(title, F.coalesce(F.concat(first, F.lit(" ")), F.lit("")), middle, surname))
        .otherwise(surrogate)
    )


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with surrogates for e-mail and IP addresses, phone, card and social security
    numbers, passwords and tokens, and people named with a title or a known first name, also where the same text has
    their first name or surname alone.

    Equal values get equal surrogates and different ones different surrogates, in all documents that are
    processed together; the same ``secret`` gives the same surrogates again unless values collide.  A surname
    keeps its script, a first name its gender, a number its separators.  A long number without a valid check digit
    is no card and stays, and so does a secret of fewer than eight characters.

    Texts are treated whole, however long.  NULL and empty ones stay as they are.  Repeated rows stay repeated, and
    rows without a key are told apart by their texts.
    """
    document = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    texts = docs.where(F.col(text).isNotNull()).select(document.alias("doc"), F.col(text).alias("text"), _people(F.col(text)).alias("people"))
    found = F.regexp_extract_all("text", _pattern(F.col("people")), F.lit(0))
    each = texts.select("doc", "people", F.posexplode(found).alias("at", "match")).withColumn("kind", _kind(F.col("match")))
    # Who is a woman, and which name is a first name, may be told by another place in the text.
    match, names = F.col("match"), _names(F.col("match"))
    told = F.exists("people", lambda p: _is_woman(p) & F.array_contains(_names(p), names[0]))
    woman = _is_woman(match) | (~_has_title(match, f"{_MEN}|{_WOMEN}") & told)
    alone = ~match.rlike(f"^{_TITLE}") & (F.size(names) == 1) & ~F.exists("people", lambda p: _surname(p) == names[0])
    gender, person = F.when(woman, "woman").otherwise("man"), F.col("kind") == "person"
    each = each.withColumn("gender", F.when(person, gender)).withColumn("kind", F.when(person & alone, gender).otherwise(F.col("kind")))
    first = F.when((F.col("kind") == "person") & (F.size(names) == 2), names[0])
    each = each.select("doc", "at", "match", "kind", _value(F.col("kind"), match).alias("value"), "gender", first.alias("first"))
    folder = fresh_dir(docs.sparkSession, "personal-data")
    each.dropDuplicates(["doc", "at"]).write.parquet(folder)
    each = docs.sparkSession.read.schema(each.schema).parquet(folder)
    first_names = each.where(F.col("first").isNotNull()).select(F.col("gender").alias("kind"), F.col("first").alias("value"))
    table = surrogate_table(each.where(F.col("kind").isNotNull()).select("kind", "value").union(first_names), secret)
    of_first = table.select(F.col("kind").alias("gender"), F.col("value").alias("first"), F.col("surrogate").alias("new_first"))
    named = each.join(table, ["kind", "value"], "left").join(of_first, ["gender", "first"], "left")
    new = _in_place(F.col("kind"), F.col("match"), F.col("surrogate"), F.col("new_first"), F.col("gender") == "woman", secret)
    by_document = named.select("doc", "at", new.alias("new")).groupBy("doc")
    by_document = by_document.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda x: x["new"]).alias("new"))
    joined = docs.select(F.struct("*").alias("row"), document.alias("doc")).join(by_document, "doc", "left")
    old = F.col("row")[text]
    parts = F.zip_with(F.split(old, _pattern(_people(old))), "new", lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    changed = F.when(F.col("new").isNull(), old).otherwise(F.array_join(parts, ""))
    return joined.select(F.col("row").withField(f"`{text}`", changed).alias("row")).select("row.*")
