"""Personal data replaced by surrogates of the same kind, form and script.

Email addresses, phone numbers, card numbers that pass their check digit, IPv4
addresses, social security numbers, access tokens and names after a form of
address are found by one pattern, and the names so found also where the text repeats
them, or the family name alone, without a form of address. Each distinct value gets a replacement derived
from a secret key: digits stay digits, letters stay letters of their case, card
numbers keep a valid check digit, first and family names keep gender and script.
The same value gets the same replacement everywhere. Replacements are checked
against each other and against all values found, and drawn again on a collision,
so different people stay different. Short forms run out; after a few failed draws a
replacement grows longer than what it replaces.

Only documents in which something was found are joined with replacements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import stored
from tessera.sources.tables import read_table

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Forms of address and the gender of the person they name.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "г-жа", "госпожа"],
          "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин"],
          "n": ["Dr", "Prof"]}
TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?"
PARTICLES = "(?:(?:van|von|der|den|de|del|della|di|da|dos|das|du|la|le|bin|ibn|al|el|ter|ten|zu) ){0,3}+"
TITLED = rf"(?:{TITLE} ){{1,4}}+{PARTICLES}\p{{Lu}}"
# A capitalised word with inner capitals, hyphens and apostrophes, or initials; not the start of an address.
NAME_WORD = (r"(?![\w.%+-]{1,64}@)\p{Lu}(?:[\p{L}\p{M}]++|['’](?!s\b)(?=\p{L})|-(?=\p{L})"
             r"|(?<=(?<!\p{L})\p{Lu})\.-?){0,40}+")
NAME = rf"(?<!\w)(?:{TITLE} ){{1,4}}+{PARTICLES}{NAME_WORD}(?: {PARTICLES}{NAME_WORD}){{0,9}}+"
SECRET_WORD = r"(?i:key|token|secret|password|passwd|pwd)[\"']{0,1} {0,2}[:=]"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "phone": (r"(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
              r"|(?<![\w+])\+(?!1[ (.-])\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\.?\d)"
              r"|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w.-])\d{3}(?<dash>[.-])\d{3}\k<dash>\d{4}(?![.-]?\d)"),
    "ip": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "card": r"(?<![\d.-])(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4})(?!-?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)",
    "secret": (rf"(?<=[\"' =:])(?<={SECRET_WORD} {{0,2}}[\"']{{0,1}})"
               r"[A-Za-z0-9_/+.=-]{12,}+"),
    "name": NAME,
}
PIECE = "[^ ]{256}(?=[^ ]{256})|[^ ]+"  # work on a value grows with the square of its length
ENTITY = "|".join(PATTERNS.values())
HINT = f"[0-9@]|{SECRET_WORD}|{TITLED}"
SYLLABLES = {"latin": ["ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "ve"],
             "cyrillic": ["ба", "ве", "ги", "до", "жу", "за", "ке", "ли", "мо", "ну", "па", "ре", "си", "то", "фу", "хе"],
             "greek": ["βα", "γε", "δι", "ζο", "θυ", "κα", "λε", "μι", "νο", "πυ", "ρα", "σε", "τι", "φο", "χυ", "ψα"]}
ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н"), "greek": ("να", "ν")}


def _kind(match: Column) -> Column:
    """The kind of a match, told from its form."""
    return (F.when(match.contains("@"), "email")
            .when(match.rlike(rf"^(?:{OCTET}\.){{3}}{OCTET}$"), "ip")
            .when(match.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
            .when(match.rlike(r"^\p{L}.* "), "name")
            .when(match.rlike(r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})$"), "card")
            .when(match.rlike(r"^[+(]|^\d{3}([.-])\d{3}\1\d{4}$"), "phone")
            .otherwise("secret"))


def _luhn(digits: Column) -> Column:
    """Sum of the digits, every second from the right doubled and cast out; a valid number gives a multiple of 10."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i - 1, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _plain(value: Column) -> Column:
    return F.regexp_replace(value, r"[^\p{L}\p{N}]", "")


def _mentions(titled: Column) -> Column:
    """What to add to the pattern of a text so that its titled names are found without their title too."""
    names = F.transform(titled, lambda t: F.regexp_replace(t, f"^(?:{TITLE} )+", ""))
    names = F.concat(names, F.transform(names, lambda n: F.substring_index(n, " ", -1)))  # family names alone
    names = F.array_distinct(F.filter(names, lambda n: n.rlike(r"\p{L}{2}")))
    names = F.sort_array(names, asc=False)  # longer names before their beginnings
    either = F.array_join(F.transform(names, lambda n: F.concat(F.lit("\\Q"), n, F.lit("\\E"))), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(r"|(?<![\p{L}\p{N}])(?:"), either, F.lit(r")(?![\p{L}\p{N}])"))
                  ).otherwise("")


def _parts(match: Column, kind: Column, titled: Column) -> Column:
    """A match as ``(kind, value, shown)``: names word by word, long secrets in pieces, anything else whole.

    ``value`` is what makes two mentions the same; kind ``as_is`` is never replaced. A name
    without a title takes the gender from its first mention in ``titled``.
    """
    def part(kind: Column, value: Column, shown: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"), shown.alias("shown"))

    words = F.split(match, " ")
    owner = F.when(match.rlike("^" + TITLED), match).otherwise(
        F.get(F.filter(titled, lambda t: t.endswith(F.concat(F.lit(" "), match))), F.lit(0)))
    title = F.regexp_replace(F.split(owner, " ")[0], r"\.$", "")
    gender = (F.when(title.isin(TITLES["f"]), "first_f").when(title.isin(TITLES["m"]), "first_m")
              .otherwise("first_n"))
    named = F.transform(words, lambda w, i: F.when(w.rlike(rf"^(?:{TITLE}|\p{{Ll}}.*)$"), part(F.lit("as_is"), w, w))
                        .when(i == F.size(words) - 1, part(F.lit("family"), F.lower(w), w))
                        .otherwise(part(gender, F.lower(w), w)))
    keep = (kind == "card") & (_luhn(_plain(match)) % 10 != 0)
    value = F.when(kind == "ip", match).when(kind == "email", F.lower(match)).otherwise(F.lower(_plain(match)))
    pieces = F.transform(F.regexp_extract_all(match, F.lit(PIECE), F.lit(0)),
                         lambda s: part(F.lit("secret"), F.lower(_plain(s)), s))
    return F.when(kind == "name", named).when(kind == "secret", pieces).otherwise(
        F.array(part(F.when(keep, "as_is").otherwise(kind), value, match)))


def _number(key: str, i: Column, below: int) -> Column:
    """A number from 0 to ``below`` - 1 derived from the key, the value, the attempt and a position."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.col("kind"), F.col("value"), F.col("attempt"), i), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), F.lit(below)).cast("int")


def _candidate(key: str) -> Column:
    """The replacement of ``value`` for this ``attempt``, in lower case and without punctuation of its own."""
    value, kind = F.col("value"), F.col("kind")
    letters = "abcdefghijklmnopqrstuvwxyz"

    def pick(chars: str, i: Column) -> Column:
        return F.substring(F.lit(chars), _number(key, i, len(chars)) + 1, F.lit(1))

    def other(c: Column, i: Column) -> Column:
        leads = (kind == "phone") & (c > "1")  # a phone number's leading digits stay dialable
        hexadecimal = (kind == "secret") & value.rlike("^[0-9a-f]+$")
        return (F.when(leads, pick("23456789", i)).when(c.rlike("[0-9]"), pick("0123456789", i))
                .when(hexadecimal, pick("abcdef", i)).when(c.rlike("[a-z]"), pick(letters, i)).otherwise(c))

    fixed = (F.when(kind == "email", F.length(F.substring_index(value, ".", -1)) + 1)  # the last label stays
             .otherwise(0))
    first = F.when(kind.isin("card", "phone"), 1).otherwise(0)  # the network or country digit stays
    scrambled = F.array_join(F.transform(
        F.split(value, ""), lambda c, i: F.when((i < first) | (i >= F.length(value) - fixed), c).otherwise(other(c, i))),
        "")
    more = F.col("attempt") - 3
    added = F.when(more > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(more, F.lit(1))), lambda i: F.when(
        kind == "email", pick(letters, -i)).otherwise(pick("0123456789", -i))), "")).otherwise("")
    grown = F.when(kind == "email", F.concat(added, scrambled)).when(
        kind.isin("phone", "secret"), F.concat(scrambled, added)).otherwise(scrambled)
    stem = F.substring(scrambled, F.lit(1), F.length(value) - 1)
    card = F.concat(stem, F.pmod(10 - _luhn(F.concat(stem, F.lit("0"))) % 10, F.lit(10)).cast("string"))
    ip = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_number(key, i, 254) + 1).cast("string")),
                      ".")

    def name(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        count = 2 + F.floor(F.col("attempt") / 4).cast("int") + (kind == "family").cast("int") * 2
        stem = F.array_join(F.transform(F.sequence(F.lit(1), count),
                                        lambda i: F.element_at(syllables, _number(key, i, 16) + 1)), "")
        female, male = ENDINGS[script]
        return F.concat(stem, F.when(kind == "first_f", female).when(kind == "first_m", male).otherwise(""))

    named = (F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(value.rlike(r"\p{IsGreek}"), name("greek"))
             .otherwise(name("latin")))
    return (F.when(kind == "card", card).when(kind == "ip", ip)
            .when(kind.isin("family", "first_f", "first_m", "first_n"), named).otherwise(grown))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for each distinct ``kind, value``.

    No two values of a kind share a surrogate and none is itself a value that was
    found; whoever loses a collision draws again.
    """
    waiting = stored(values.select("kind", "value").distinct(), "surrogate-values")
    found, done, attempt = waiting, None, 0
    while waiting.limit(1).count():
        drawn = stored(waiting.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", _candidate(key))
                       .select("kind", "value", "surrogate"), "surrogates-drawn")
        taken = found.select("kind", F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", "surrogate"))
        winners = (drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
                   .join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate"))
        done = stored(winners if done is None else done.unionByName(winners), "surrogates")
        waiting = waiting.join(done, ["kind", "value"], "left_anti")
        attempt += 1
    return waiting.withColumn("surrogate", F.lit("")) if done is None else done


def _dressed(shown: Column, surrogate: Column, kind: Column) -> Column:
    """The surrogate in the case and punctuation of what it replaces; what it has grown by stays as it is."""
    longer = F.greatest(F.length(surrogate) - F.length(F.when(kind == "email", shown).otherwise(_plain(shown))), F.lit(0))
    marks = F.when(kind == "email", F.substring(surrogate, longer + 1, F.length(surrogate))).otherwise(_plain(surrogate))

    def char(c: Column, i: Column) -> Column:
        at = F.when(kind == "email", i + 1).otherwise(F.length(_plain(F.substring(shown, F.lit(1), i + 1))))
        new = F.substring(marks, at, F.lit(1))
        return F.when(c.rlike(r"[^\p{L}\p{N}]"), c).when(c != F.lower(c), F.upper(new)).otherwise(new)

    as_written = F.array_join(F.transform(F.split(shown, ""), char), "")
    grown = (F.when(kind == "email", F.concat(F.substring(surrogate, F.lit(1), longer), as_written))
             .when(kind.isin("phone", "secret"), F.concat(as_written, F.substring(
                 surrogate, F.length(surrogate) - longer + 1, longer))).otherwise(as_written))
    initials = shown.rlike(r"^\p{Lu}(?:\.|$)") & ~shown.rlike(r"\p{L}{2}")
    return (F.when(surrogate.isNull(), shown).when(kind == "ip", surrogate).when(initials, as_written)
            .when(kind.isin("family", "first_f", "first_m", "first_n"), F.initcap(surrogate)).otherwise(grown))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its text replaced; all rows and columns stay.

    Texts without any are returned unchanged, null and empty ones too. Equal texts get
    equal replacements. Choose ``key`` secretly: whoever knows it can test guesses.
    """
    text = F.col(text_col)
    titled = F.when(text.rlike(TITLED), F.array_distinct(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)))
                    ).otherwise(F.array().cast("array<string>"))
    pattern = F.concat(F.lit(ENTITY), F.col("_mentions"))
    found = (docs.where(text.rlike(HINT)).select(text.alias("text"), titled.alias("titled"))
             .withColumn("_mentions", _mentions(F.col("titled")))
             .select(F.md5("text").alias("_text_key"), "titled", "_mentions",
                     F.regexp_extract_all("text", pattern, F.lit(0)).alias("found")).where(F.size("found") > 0)
             .groupBy("_text_key").agg(*(F.first(c).alias(c) for c in ("titled", "_mentions", "found"))))
    entity = F.col("entity")
    mention = F.exists("titled", lambda t: t.endswith(F.concat(F.lit(" "), entity)))
    kind = F.when(mention, "name").otherwise(_kind(entity))
    parts = (found.select("_text_key", "titled", "_mentions", F.posexplode("found").alias("match", "entity"))
             .select("_text_key", "_mentions", "match",
                     F.posexplode(_parts(entity, kind, F.col("titled")))
                     .alias("part", "p")).select("_text_key", "_mentions", "match", "part", "p.*"))
    parts = stored(parts, "personal-data")
    surrogates = distinct_surrogates(parts.where("kind != 'as_is' and value != ''"), key)
    space = F.when((F.col("part") > 0) & (F.col("kind") != "secret"), " ").otherwise("")
    new = F.concat(space, _dressed(F.col("shown"), F.col("surrogate"), F.col("kind")))
    pieces = F.array_sort(F.collect_list(F.struct("match", "part", new.alias("new"))))
    replaced = (parts.join(surrogates, ["kind", "value"], "left").groupBy("_text_key")
                .agg(pieces.alias("_pieces"), F.first("_mentions").alias("_mentions")))
    # The row travels as one column, so that no column of its own can clash with those used here.
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row")
    between = F.split(F.col("_text"), pattern, -1)
    woven = F.concat(between[0], F.array_join(F.transform(
        F.col("_pieces"), lambda p, i: F.concat(
            p["new"],
            F.when((i == F.size("_pieces") - 1) | (F.get("_pieces", i + 1)["match"] != p["match"]),
                   F.element_at(between, p["match"] + 2)).otherwise(F.lit("")))), ""))
    has = F.coalesce(text.rlike(HINT) & text.rlike(ENTITY), F.lit(False))
    changed = (docs.where(has).select(row, text.alias("_text"), F.md5(text).alias("_text_key"))
               .join(replaced, "_text_key").select(F.col("_row").withField(f"`{text_col}`", woven).alias("_row"))
               .select("_row.*"))
    return docs.where(~has).unionByName(changed)


def replaced_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All ``documents`` with personal data replaced: ``doc_id, text``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key)
