"""Finding benchmark items in a corpus, re-parameterised questions included.

Texts are compared in two forms.  One is their lower-case words, which finds copies
in any letter case.  The other is a template: numbers, names and units become typed
placeholders, everything else lower-case words.  A number counts as one word with its
separators, and so does a run of capitalised words; neither depends on what stands
before it.  Windows of eight words are hashed and joined between documents and
benchmark.  Windows that match at nearly one offset between document and item form a
match; each added or missing word moves the offset by one.

Matches by exact words always stand.  Matches by template need some different words
besides placeholders, or two lists of numbers would match.  Then the values are compared:
a real copy with other names replaces each name by one and the same new name, or keeps
it.  Matches in which most slots of repeated names do neither are dropped.  Numbers may
change freely, since equal numbers in a question can stand for unrelated quantities.

Items shorter than a window are matched as a whole, by exact words.  Single words are
never reported.  Null and empty texts match nothing, nor do rows with a null id.
Repeated rows count once.  Columns other than id and text are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilelink.session import materialize

#: Words in a window, and matching windows that make a match (13 words in a row).
WINDOW, LEAST_WINDOWS = 8, 6
#: For a short item half of its windows are enough, but not fewer than this unless it has fewer.
LEAST_OF_SHORT = 3
#: Windows belong together if their offsets differ by up to half of this.
BAND = 16
#: Different words besides placeholders that a match by template needs to be told from chance.
LEAST_PLAIN = 4
#: Up to this many benchmark windows are broadcast (16 bytes each); beyond it the join shuffles.
BROADCAST_WINDOWS = 1_000_000

UNITS = ("mm|cm|m|km|in|ft|yd|mi|g|kg|mg|lb|oz|t|ml|l|s|ms|min|h|hr|hrs|hours?|minutes?|seconds?|days?|weeks?|months?|years?|"
         "meters?|metres?|miles?|feet|inches|liters?|litres?|grams?|pounds?|dollars?|cents?|euros?|usd|eur|percent|mph|kmh")
NUMBER = r"\p{L}*+\p{N}[\p{L}\p{N}]*+(?:[.,:/'’]\p{N}[\p{L}\p{N}]*+)*+"
CAPITALISED = r"\p{Lu}\p{L}*+(?!\p{N})"
#: Possessive throughout, so that long runs of capitals need no stack.
NAME = rf"{CAPITALISED}(?:(?:[\s ]++|[-'’]|(?<=(?<![\p{{L}}\p{{N}}])\p{{Lu}})\.\s*+){CAPITALISED})*+"


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " "), "")


def values(text: Column) -> Column:
    """The text's words as written, with whole numbers and runs of capitalised words as one each."""
    return F.regexp_extract_all(text, F.lit(rf"{NUMBER}|{NAME}|[\p{{L}}\p{{N}}]++"), F.lit(0))


def template(words: Column) -> Column:
    """As many words as ``values`` gave, with placeholders #n (number), #u (unit after a number) and #p (name)."""
    numbered = F.regexp_replace(F.array_join(words, "|"), r"(?<![^|])[^|\p{N}]*+\p{N}[^|]*+", "#n")
    measured = F.regexp_replace(numbered, rf"(?<=#n[|])(?!In(?![^|]))(?i:{UNITS})(?![^|])", "#u")  # "In" starts a sentence
    return F.array_remove(F.split(F.lower(F.regexp_replace(measured, r"(?<![^|])\p{Lu}[^|]*+", "#p")), "[|]"), "")


def not_placeholder(word: Column) -> Column:
    return ~word.startswith("#")


def windows(texts: DataFrame, key: str, lengths: list[int], exact: bool) -> DataFrame:
    """(key, place, window): a hash for each window of plain words or template words, of each length."""
    words = plain_words(F.col("text")) if exact else template(values(F.col("text")))
    hashed = texts.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))  # each word once, not for every window
    long = hashed.select(key, "words", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    found = F.lit(None)
    for length in lengths:
        starts = F.slice("words", 1, F.greatest(F.size("words") - length + 1, F.lit(0)))
        each = F.transform(starts, lambda _, i: joint_hash([F.get(F.col("words"), i + j) for j in range(length)], exact))
        found = F.when(F.col("length") == length, each).otherwise(found)
    return long.select(key, F.posexplode(found).alias("place", "window"))


def joint_hash(hashes: list[Column], exact: bool) -> Column:
    """One hash of several words' hashes, without nulls.  Those of plain and of template words never meet."""
    return F.xxhash64(*hashes) if exact else F.bitwise_not(F.xxhash64(*hashes))


def hash_of(words: Column, exact: bool) -> Column:
    """The hash of a window of up to WINDOW words."""
    each = [F.get(words, F.lit(j)) for j in range(WINDOW)]
    return joint_hash([F.when(w.isNotNull(), F.xxhash64(w)) for w in each], exact)


def item_windows(items: DataFrame, exact: bool) -> DataFrame:
    """(item, exact, length, of, item_place, window): windows to look for, and how many the item has.

    Windows of placeholders alone say nothing and are left out.
    """
    plain = plain_words(F.col("text"))
    words = plain if exact else template(values(F.col("text")))
    cut = items.select("item", F.xxhash64("text").alias("of_text"), F.size(plain).alias("n_plain"), words.alias("words")).withColumn("length", F.least(F.lit(WINDOW), F.size("words")))
    if exact:
        cut = cut.filter("length > 1")
    else:
        cut = cut.filter((F.col("n_plain") >= WINDOW) & ((F.col("length") == WINDOW) | (F.size(F.filter("words", not_placeholder)) >= LEAST_PLAIN)))
    parts = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1), lambda i: F.slice("words", i, F.col("length")))
    hashed = F.transform(parts, lambda w: F.when(F.lit(exact) | F.exists(w, not_placeholder), hash_of(w, exact)))
    found = cut.select("item", "of_text", "length", F.posexplode(hashed).alias("item_place", "window")).filter("window is not null")
    of = F.count("*").over(Window.partitionBy("item", "of_text")).alias("of")
    return found.select("item", F.lit(exact).alias("exact"), "length", of, "item_place", "window")


def names(pairs: Column) -> Column:
    """Old and new name of each slot but numbers; "If Alice" is Alice."""
    return F.transform(F.filter(pairs, lambda p: p["kind"] != "#n"), lambda p: F.struct(
        *[F.lower(F.regexp_extract(p[side], r"\p{L}+$", 0)).alias(side) for side in ("old", "new")]))


def consistent(named: str) -> Column:
    """Whether at least half of the slots of repeated names keep the name or share their new one with another slot."""
    repeated = F.filter(named, lambda p: F.size(F.filter(named, lambda q: q["old"] == p["old"])) > 1)
    agreeing = F.filter(repeated, lambda p: (p["old"] == p["new"]) | (F.size(F.filter(named, lambda q: q == p)) > 1))
    return 2 * F.size(agreeing) >= F.size(repeated)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    (id, item, n_windows, first_word, n_words, n_slots, n_changed): the best match's
    windows, its place and length in the document in words, its placeholders, and how
    many of them hold another value than the benchmark has.  Matches by template come
    first; those by exact words alone have no placeholders.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = materialize(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna().distinct(), "items")
    wanted = materialize(item_windows(items, True).union(item_windows(items, False)), "item-windows")
    lengths = {exact: sorted(r["length"] for r in wanted.filter(F.col("exact") == exact).select("length").distinct().collect()) or [WINDOW]
               for exact in (True, False)}
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    offset = (F.col("place") - F.col("item_place")).alias("offset")
    found = windows(texts, "doc", lengths[True], True).union(windows(texts, "doc", lengths[False], False))
    runs = (found.join(wanted, "window").groupBy("doc", "item", "exact", offset)
            .agg(F.collect_set("place").alias("places"), F.max("of").alias("of"), F.max("length").alias("length")))
    matches = materialize(neighbouring(runs), "matches")

    def slots(table: DataFrame, start: Column, prefix: str) -> DataFrame:
        whole = table.withColumn("values", values(F.col("text")))
        cut = [F.slice(c, start + 1, F.col("run.n_words")).alias(prefix + n) for c, n in ((F.col("values"), "value"), (template(F.col("values")), "kind"))]
        return whole.select(*[c for c in table.columns if c != "text"], *cut, F.slice("values", 1, start).alias(prefix + "before"))

    each_run = matches.filter("not exact").select("doc", "item", "n_windows", F.explode("runs").alias("run"))
    aligned = slots(each_run.join(texts, "doc").dropDuplicates(["doc", "item", "run"]), F.col("run.first_word"), "doc_")
    aligned = slots(aligned.join(items, "item"), F.col("run.first_word") - F.col("run.offset"), "item_")
    same = F.filter(F.arrays_zip("doc_kind", "item_kind", "doc_value", "item_value"), lambda w: w["doc_kind"] == w["item_kind"])
    aligned = aligned.withColumn("same", same)
    pairs = F.transform(F.filter("same", lambda w: ~not_placeholder(w["item_kind"])),
                        lambda w: F.struct(w["item_kind"].alias("kind"), w["item_value"].alias("old"), w["doc_value"].alias("new")))
    plain = F.transform(F.filter("same", lambda w: not_placeholder(w["item_kind"])), lambda w: w["item_kind"])
    changed = F.size(F.filter("pairs", lambda p: F.lower(p["old"]) != F.lower(p["new"])))

    def count(words: str) -> Column:
        return F.size(plain_words(F.array_join(words, " ")))

    cut = aligned.select("doc", "item", "n_windows", count("doc_before").alias("first_word"), count("doc_value").alias("n"), pairs.alias("pairs"), plain.alias("plain"))
    pairs_of = cut.groupBy("doc", "item").agg(
        F.max("n_windows").alias("n_windows"), F.min("first_word").alias("first_word"), (F.max(F.col("first_word") + F.col("n")) - F.min("first_word")).alias("n_words"),
        F.flatten(F.collect_list("pairs")).alias("pairs"), F.array_distinct(F.flatten(F.collect_list("plain"))).alias("plain"))
    pairs_of = materialize(pairs_of.withColumn("named", names(F.col("pairs"))), "slots")  # written, or the filter would cut the texts again for each slot
    by_template = pairs_of.filter(consistent("named") & (F.size("plain") >= LEAST_PLAIN)).select(
        "doc", "item", F.lit(False).alias("exact"), "n_windows", "first_word", "n_words", F.size("pairs").alias("n_slots"), changed.alias("n_changed"))
    first, end = F.array_min("runs.first_word"), F.array_max(F.transform("runs", lambda r: r["first_word"] + r["n_words"]))
    by_words = matches.filter("exact").select("doc", "item", "exact", "n_windows", first, end - first, F.lit(0), F.lit(0))
    best = F.max_by(F.struct("n_windows", "first_word", "n_words", "n_slots", "n_changed"), F.struct(~F.col("exact"), "n_windows", -F.col("first_word")))
    return (by_template.union(by_words).filter("doc is not null").groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
            .agg(best.alias("best")).select(id_col, item_col, "best.*"))


def neighbouring(runs: DataFrame) -> DataFrame:
    """(doc, item, exact, n_windows, runs): for each document and item the neighbouring offsets with the most matching windows, if enough.

    Offsets are put into bands twice, shifted by half a band, so that near ones share a band.
    """
    run = F.struct("offset", F.array_min("places").alias("first_word"),
                   (F.array_max("places") - F.array_min("places") + F.col("length")).alias("n_words"), "places")
    band = F.explode(F.array(*[F.floor((F.col("offset") + shift) / BAND) * 2 + i for i, shift in enumerate((0, BAND // 2))]))
    bands = runs.select("doc", "item", "exact", "of", run.alias("run"), band.alias("band")).groupBy("doc", "item", "exact", "band").agg(
        F.collect_list("run").alias("runs"), F.max("of").alias("of"))
    enough = F.least(F.lit(LEAST_WINDOWS), F.greatest(F.least(F.lit(LEAST_OF_SHORT), "of"), F.ceil(F.col("of") / 2)))
    counted = bands.withColumn("n_windows", F.size(F.array_distinct(F.flatten("runs.places")))).filter(F.col("n_windows") >= enough)
    plain_runs = F.transform("runs", lambda r: F.struct(r["offset"].alias("offset"), r["first_word"].alias("first_word"), r["n_words"].alias("n_words")))
    best = F.max_by(F.struct("n_windows", plain_runs.alias("runs")), F.struct("n_windows", -F.array_min("runs.first_word"), "band"))
    return counted.groupBy("doc", "item", "exact").agg(best.alias("best")).select("doc", "item", "exact", "best.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the extent of the match."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
