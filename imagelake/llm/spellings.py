"""Words grouped with their spelling variants: words that differ by one character.

Comparing all words with all is avoided by pivotal grams.  All pairs of neighbouring
characters (grams) are ordered from rare to frequent.  Of each word's three rarest
grams two that don't overlap are its pivots.  One edit leaves a pivot whole, and also
all that is before the first pivot's end or all that follows the second one's start.
That piece of text, found at a rare gram of the other word, is what brings two words
together; only those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imagelake.llm.hosts import LOWER, UPPER
from imagelake.llm.texts import saved

# Letters of words: a-z and, as they stand, U+00C0 to U+00FF.
LETTERS = 26 + 64
# By how much each more letter that two words must share lowers the number of such words.
NARROWING = 6.0


def corpus_words(docs: DataFrame, least_length: int, least_count: int, slip: int | None = None) -> DataFrame:
    """``(word, n)``: maximal runs of letters, A-Z lower-cased, of ``least_length`` characters
    and more that occur ``least_count`` times and more.

    With ``slip``, one in that many of the different words of a document loses a
    character before it is counted, as by a typing error: known misspellings to
    measure by.  Which words and characters follows from a checksum of id and word."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(
        "text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_length},}}+"), F.lit(0))).alias("word"))
    word = F.translate("word", UPPER, LOWER)
    if slip:
        runs = runs.select(word.alias("word"), F.crc32(F.encode(F.concat_ws(":", F.col("doc_id").cast("string"), word), "UTF-8")).alias("h"))
        at = (F.col("h") % F.length("word")).cast("int")
        cut = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
        word = F.when(F.col("h") % slip == 0, cut).otherwise(F.col("word"))
    return (runs.select(word.alias("word")).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _grams(word: Column) -> Column:
    """A number for each pair of neighbouring letters of ``word``, in order."""
    def letter(place: Column) -> Column:
        code = F.ascii(F.substr(word, place, F.lit(1)))
        return F.when(code < 128, code - 97).otherwise(code - 192 + 26)
    return F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: letter(i) * LETTERS + letter(i + 1))


def _pivots(costs: Column) -> Column:
    """Places (from 0) of the two grams that don't overlap and cost least in all, from
    ``costs(first, second)``, what each gram costs in either role: the best pair that ends
    at each place is the gram there and the best one that ends before it begins."""
    none = F.lit(float("inf"))
    single = lambda cost, at: F.struct(cost.alias("cost"), at.cast("int").alias("at"))
    pair = lambda cost, first, second: F.struct(cost.alias("cost"), first.cast("int").alias("first"), second.cast("int").alias("second"))
    start = F.struct(single(none, F.lit(-1)).alias("before"), single(none, F.lit(-1)).alias("last"),
                     pair(none, F.lit(-1), F.lit(-1)).alias("best"), F.lit(0).alias("at"))

    def step(state: Column, cost: Column) -> Column:
        here = pair(state["before"]["cost"] + cost["second"], state["before"]["at"], state["at"])
        return F.struct(F.least(state["before"], state["last"]).alias("before"), single(cost["first"], state["at"]).alias("last"),
                        F.least(state["best"], here).alias("best"), (state["at"] + 1).alias("at"))

    return F.aggregate(costs, start, step, lambda state: state["best"])


def _letters_held(word: Column) -> Column:
    """A bit for each letter (some share one), set if the word holds it an odd number of
    times.  One edit changes two bits at most."""
    bits = F.transform(F.split(word, ""), lambda c: F.pow(F.lit(2.0), F.ascii(c) % 62).cast("long"))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda held, bit: held.bitwiseXOR(bit))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: both directions of every pair of ``words(word, n)``, of
    four letters and more, that differ by one inserted, deleted or replaced letter."""
    counts = words.select(F.explode(_grams(F.col("word"))).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    # There are no more than LETTERS * LETTERS different grams.
    ranks, held = ["0"] * LETTERS * LETTERS, ["0"] * LETTERS * LETTERS
    for rank, row in enumerate(counts.orderBy("n", "gram").collect()):
        ranks[row.gram], held[row.gram] = str(rank), str(row.n)
    looked_up = lambda table: F.transform("grams", lambda g: F.get(F.split(F.lit(",".join(table)), ",").cast("array<long>"), g))
    ranked = words.select("word", "n", _grams(F.col("word")).alias("grams"), _letters_held(F.col("word")).alias("letters"))
    ranked = ranked.select("word", "n", "letters", looked_up(ranks).alias("ranks"), looked_up(held).alias("held"))
    ranked = ranked.withColumn("limit", F.get(F.array_sort("ranks"), F.lit(2)))
    # A gram is as good as the words are few that share it and the text on its outer side.
    cost = lambda held, more: held / F.pow(F.lit(NARROWING), more)
    costs = F.transform(F.arrays_zip("ranks", "held"), lambda g, i: F.when(g["ranks"] <= F.col("limit"), F.struct(
        cost(g["held"], i).alias("first"), cost(g["held"], F.size("ranks") - 1 - i).alias("second"))).otherwise(
        F.struct(F.lit(float("inf")).alias("first"), F.lit(float("inf")).alias("second"))))
    ranked = saved(ranked.withColumn("pivots", _pivots(costs)).drop("held"), "ranked")

    # "<" marks the text up to a gram's end, ">" the text from its start.
    upto = lambda at: F.concat(F.lit("<"), F.substr("word", F.lit(1), at + 2))
    onward = lambda at: F.concat(F.lit(">"), F.substr("word", at + 1))
    asking = ranked.select("word", "n", "limit", "letters", F.explode(F.array(upto(F.col("pivots.first")), onward(F.col("pivots.second")))).alias("piece"))
    asking = asking.select("*", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.length("word") + d)).alias("length"))
    places = F.filter(F.transform("ranks", lambda r, i: F.when(r <= F.col("limit"), i)), lambda i: i.isNotNull())
    asked = ranked.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("limit").alias("near_limit"), F.col("letters").alias("near_letters"), F.length("word").alias("length"),
                          F.explode(F.flatten(F.transform(places, lambda i: F.array(upto(i), onward(i))))).alias("piece"))
    pairs = (asking.join(asked, ["piece", "length"])
             .where((F.col("limit") <= F.col("near_limit"))
                   & (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2) & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n"))
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where ``forms(word, form)`` lead to in the end.  The steps taken
    at once double with each round."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(roots.join(onward, "root", "left"), "roots")
        if moved.where("further IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, slip: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: one row per different word of the texts.

    ``n`` is how often the word occurs and ``n_near`` how many words differ from it by
    one letter.  ``form`` is the most frequent of these (the first in code-point order
    among equals) if it is at least ``times`` as frequent, else null: the spelling
    that the word is taken for a variant of.  ``root`` is the last form in the chain, the
    word itself if there is none.  Null and empty texts have no words.  Repeated rows
    count each time.  See :func:`corpus_words` for the other parameters.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    words = saved(corpus_words(docs, least_length, least_count, slip), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = saved(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best.alias("best"))
                 .select("word", "n_near", F.when(-F.col("best.less") >= times * F.col("n"), F.struct("best.form", (-F.col("best.less")).alias("form_n"))).alias("best"))
                 .select("word", "n_near", "best.form", "best.form_n"), "near")
    roots = _roots(near.where("form IS NOT NULL"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.col("form_n").cast("long").alias("form_n")))
