"""Personal data replaced by surrogates of the same kind, with Spark functions only.

Every found item (an e-mail address, phone number, card number, a part of a
person's name and so on) gets a replacement drawn from a keyed digest of the item
itself.  The same item therefore reads the same in every document, and the
replacement keeps its format, script and, for given names, gender.  All different
items are then compared: where two would share a replacement, or one would equal
another item of the corpus, all but one draw again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import saved

# Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = [
    "James John Robert Michael William David Richard Joseph Thomas Charles Peter Hans Klaus Jürgen Pierre Jean Carlos Miguel José Diego",
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Anna Petra Ursula Sabine Marie Sophie Carmen Lucía María Isabel",
    "Иван Сергей Дмитрий Алексей Андрей Михаил Николай Владимир Павел Олег",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
]
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "господин", "госпожа"]
# Surnames are put together from these, in the item's own script.
SYLLABLES = {"Latin": "ber dal fen gar hol kor len mar nov ris sten tal var vik wen zor",
             "Cyrillic": "бер дал фен гар хол кор лен мар нов рис стен тал вар вик вен зор",
             "Greek": "βερ δαλ φεν γαρ χολ κορ λεν μαρ νοβ ρισ στεν ταλ βαρ βικ βεν ζορ"}
# Small letters of other scripts: the first one's code point and how many follow.
ALPHABETS = {"Cyrillic": (0x430, 32), "Greek": (0x3B1, 17)}
# An item that found no free surrogate in so many draws gets a longer one.
SAME_LENGTH = 3

NAME = r"\p{Lu}[\p{L}'’-]{1,30}"
# A name-like word, or whatever is between two of them.
WORD = r"\p{L}[\p{L}'’-]*+|[^\p{L}]++"
ANY_GIVEN = "|".join(" ".join(GIVEN_NAMES).split())
ANY_TITLE = "|".join(TITLES)
EMAIL = r"[\p{L}\p{N}_.%+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,125}\.\p{L}{2,24}"  # domains have 127 parts at most
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
HEX = "[0-9A-Fa-f]{1,4}"
ADDRESS6 = rf"(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{2,6}}(?::{HEX}){{1,5}}|fe80:(?::{HEX}){{1,7}}"
SECRET = r"[0-9a-f]{32,128}|[0-9A-F]{32,128}"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
CARD = r"\d(?:[ -]?\d){12,18}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
# A digit, plus or bracket not inside a word or number starts the numbers.
NUMBERS = rf"(?<![\p{{L}}\p{{N}}_+.-])(?:{ADDRESS}|{ADDRESS6}|{PHONE}|{SECRET}|{ACCOUNT}|{SOCIAL}|{CARD})(?![\p{{L}}\p{{N}}_]|[.:-][\d:])"
NAMES = (rf"(?=\p{{Lu}})(?:(?<=(?<!\p{{L}})(?:{ANY_TITLE})\.? ){NAME}"
         rf"|(?<=(?<!\p{{L}})(?:{ANY_TITLE})\.? {NAME} ){NAME}"
         rf"|(?<=(?<!\p{{L}})(?:{ANY_GIVEN}) ){NAME}|(?<!\p{{L}})(?:{ANY_GIVEN})(?= {NAME}))")
ITEM = rf"(?<![\p{{L}}\p{{N}}_.%+-]){EMAIL}|{NUMBERS}|{NAMES}"
# What a text without any item lacks; much faster to look for than the items.
HINT = rf"@|::|\d[ .()-]?\d|[0-9A-Fa-f]{{32}}|(?:{ANY_TITLE}|{ANY_GIVEN})[. ]"


def _draw(digest: Column, place: Column, choices: int) -> Column:
    return F.pmod(F.xxhash64(digest, place), F.lit(choices)).cast("int")


def _alike(item: Column, digest: Column, keep: Column, letters: int = 26) -> Column:
    """Every digit and letter after the first ``keep`` characters replaced by one of its
    kind and script."""
    def one(c: Column, i: Column) -> Column:
        letter = F.char(F.lit(97) + _draw(digest, i, letters))
        for script, (first, size) in ALPHABETS.items():
            some = F.substr(F.lit("".join(chr(first + n) for n in range(size))), 1 + _draw(digest, i, size), F.lit(1))
            letter = F.when(c.rlike(rf"\p{{Is{script}}}"), some).otherwise(letter)
        return (F.when(i < keep, c).when(c.rlike("[0-9]"), _draw(digest, i, 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(letter))
                .when(c.rlike(r"\p{L}"), letter).otherwise(c))
    return F.array_join(F.transform(F.split(item, ""), one), "")


def _more(digest: Column, attempt: Column) -> Column:
    """More digits with each draw after the first few, so that there are always enough
    surrogates, however many items share a short form."""
    places = F.sequence(F.lit(1001), 1000 + F.greatest(attempt - SAME_LENGTH + 1, F.lit(1)))
    return F.when(attempt >= SAME_LENGTH, F.array_join(F.transform(places, lambda i: _draw(digest, i, 10).cast("string")), "")).otherwise("")


def _check_sum(number: Column) -> Column:
    """The sum by which card numbers are checked: every second digit from the right
    doubled, less 9 if that exceeds 9."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), ""), lambda d: d.cast("int"))
    return F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
                       F.lit(0), lambda total, d: total + d)


def _number(item: Column, digest: Column, keep: Column) -> Column:
    """A number of the same form; a valid card number stays one."""
    def checked(drawn: Column) -> Column:
        last = F.pmod(F.right(drawn, F.lit(1)).cast("int") - _check_sum(drawn), F.lit(10))
        return F.concat(F.left(drawn, F.length(drawn) - 1), last.cast("string"))
    drawn = _alike(item, digest, keep)
    is_card = item.rlike(f"^(?:{CARD})$") & (_check_sum(item) % 10 == 0)
    return F.when(is_card, F.element_at(F.transform(F.array(drawn), checked), 1)).otherwise(drawn)


def _address(item: Column, digest: Column, attempt: Column) -> Column:
    """An IPv4 address whose parts have as many digits as before, in the first draws."""
    def part(p: Column, i: Column) -> Column:
        return (F.when(attempt >= SAME_LENGTH, _draw(digest, i, 256)).when(F.length(p) == 3, 100 + _draw(digest, i, 156))
                .when(F.length(p) == 2, 10 + _draw(digest, i, 90)).otherwise(_draw(digest, i, 10)).cast("string"))
    return F.array_join(F.transform(F.split(item, r"\."), part), ".")


def _surname(item: Column, digest: Column, attempt: Column) -> Column:
    def build(script: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script].split()))
        return F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(1), 3 + attempt), lambda i: F.element_at(parts, 1 + _draw(digest, i, 16))), ""))
    name = F.when(item.rlike(r"\p{IsCyrillic}"), build("Cyrillic")).when(item.rlike(r"\p{IsGreek}"), build("Greek")).otherwise(build("Latin"))
    return F.when(item == F.upper(item), F.upper(name)).otherwise(name)


def is_given_name(item: Column) -> Column:
    return item.rlike(f"^(?:{ANY_GIVEN})$")


def _given_name(item: Column, key: str) -> Column:
    """Another name of the same list: the list turned by a keyed number of places,
    so that no two names get the same one."""
    found = F.lit(None).cast("string")
    for line in GIVEN_NAMES:
        names = F.array(*map(F.lit, line.split()))
        turn = 1 + F.pmod(F.xxhash64(F.sha2(F.lit(key), 256)), F.lit(len(line.split()) - 1))
        place = F.array_position(names, item)
        found = F.when(place > 0, F.element_at(names, (1 + (place - 1 + turn) % len(line.split())).cast("int"))).otherwise(found)
    return found


def surrogate(item: Column, key: str, attempt: Column) -> Column:
    """The replacement of an item in its ``attempt``-th draw."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), item), 256)

    ending = F.substring_index(item, ".", -1)  # an e-mail address keeps its top-level domain
    country = F.length(F.regexp_extract(item, r"^(?:\+\d{1,3}(?=[ .(-])|[A-Z]{2})", 0))

    def choose(digest: Column) -> Column:
        more = _more(digest, attempt)
        return (F.when(item.contains("@"), F.concat(
                    more, _alike(F.left(item, F.length(item) - F.length(ending)), digest, F.lit(0)), ending))
                .when(item.rlike(f"^(?:{ADDRESS})$"), _address(item, digest, attempt))
                .when(item.rlike(f"^(?:{SECRET}|{ADDRESS6})$"), F.concat(_alike(item, digest, F.lit(0), letters=6), more))
                .when(item.rlike("[0-9]"), F.concat(_number(item, digest, country), more))
                .when(is_given_name(item), _given_name(item, key))
                .otherwise(_surname(item, digest, attempt)))

    return F.element_at(F.transform(F.array(digest), choose), 1)


def _items(text: Column) -> Column:
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ITEM), F.lit(0)))


def redrawn(items: DataFrame, key: str) -> DataFrame:
    """``(item, safe)`` for the items whose first draw was taken.  In each round, of
    the items with one replacement the smallest keeps it, unless it is an item
    itself; the others draw again, until all replacements are different.  Given
    names never clash (see :func:`_given_name`)."""
    items = saved(items.where(~is_given_name(F.col("item"))).select("item", F.lit(0).alias("attempt")), "items")
    while True:
        drawn = saved(items.withColumn("safe", surrogate(F.col("item"), key, F.col("attempt"))), "drawn")
        shared = drawn.groupBy("safe").agg(F.min(F.struct("attempt", "item"))["item"].alias("keeper"), F.count("*").alias("n"))
        taken = items.select(F.col("item").alias("safe"), F.lit(True).alias("taken"))
        clashes = saved(shared.join(taken, "safe", "left").where("n > 1 OR taken"), "clashes")
        if clashes.isEmpty():
            return drawn.where("attempt > 0").select("item", "safe")
        again = F.col("taken") | (F.col("item") != F.col("keeper"))
        items = saved(drawn.join(clashes, "safe", "left")
                      .select("item", (F.col("attempt") + F.coalesce(again, F.lit(False)).cast("int")).alias("attempt")), "items")


def replace_personal_data(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text, n_replaced)``: one row per row of ``docs``.

    Replaced are e-mail and IP addresses, phone, card, account and social
    security numbers, hexadecimal secrets of 32 digits and more, and names after a
    title or next to a known given name, there and wherever else the same document has
    them.  All else stays as it is; a null text
    stays null with 0 replacements.  ``key`` decides all replacements and must be
    kept secret.  Repeated rows and ids, null ids and other columns change nothing.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = saved(docs.select("doc_id", F.explode(_items(F.col("text"))).alias("item")).distinct(), "found")
    others = saved(found.join(redrawn(found.select("item").distinct(), key), "item")
                   .groupBy(F.col("doc_id").alias("of"))
                   .agg(F.map_from_entries(F.collect_set(F.struct("item", "safe"))).alias("others")), "others")
    first = lambda item: surrogate(item, key, F.lit(0))
    safe = F.transform("items", lambda x: F.coalesce(F.try_element_at("others", x), first(x)))
    # A person is called by one name later on: the text between the items is taken apart
    # into words, and those that are names of this document are replaced like them.
    known = F.array_distinct(F.filter("items", lambda x: x.rlike(f"^{NAME}$")))
    named = F.map_from_arrays(known, F.transform(known, lambda x: F.coalesce(F.try_element_at("others", x), first(x))))
    own = "['’]s$"  # John's
    mention = lambda w: F.coalesce(F.try_element_at("named", w), F.concat(
        F.try_element_at("named", F.when(w.rlike(own), F.regexp_replace(w, own, ""))), F.right(w, F.lit(2))), w)
    again = lambda gap: F.array_join(F.transform(F.regexp_extract_all(gap, F.lit(WORD), F.lit(0)), mention), "")
    gaps = F.when(F.size("named") > 0, F.transform(F.split("text", ITEM, -1), again)).otherwise(F.split("text", ITEM, -1))
    text = F.array_join(F.zip_with(gaps, safe, lambda gap, x: F.concat(gap, F.coalesce(x, F.lit("")))), "")
    return (docs.join(others, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .withColumn("items", _items(F.col("text"))).withColumn("named", named)
            .select("doc_id", F.when(F.size("items") > 0, text).otherwise(F.col("text")).alias("text"),
                    F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).alias("n_replaced")))
