"""Jaccard similarity joins over token sets: exact (prefix filtering) and MinHash.

Input sets are DataFrames ``(entity, tokens)`` with ``tokens`` a sorted array
of distinct strings.  Distance is ``1 - |A and B| / |A or B|`` and a pair is
linked when the distance is strictly below the threshold.

Scale design
------------
* Identical sets are collapsed first: one representative (its least entity)
  per distinct set.  Copies and schema signatures would otherwise make the
  candidate join quadratic.  Pairs among copies (distance 0) are expanded only
  when a caller asks for entity pairs; clustering works on representatives.
* Exact join: tokens are ordered globally by ascending document frequency.
  Two sets with Jaccard similarity >= t share a token among the first
  ``n - ceil(t * n) + 1`` tokens of each (prefix filter), so only those rare
  tokens are joined.  Where even these are in many sets, the join is on two or
  three shared tokens at once.  Set sizes and parity bits rule out most
  joined pairs on the spot; the others are verified on the full arrays.
* MinHash: a fixed-seed family of xxhash64 functions; the least value (or
  values) per table, of which a candidate shares any.  Candidates are verified exactly, so
  MinHash output is always a subset of the exact answer.
* Hot join keys are left to adaptive execution's skew-join splitting; nothing
  is capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelink.operators.nearest import nearest_sets
from profilelink.session import exploded_once, materialize, spread
from profilelink.sources.tables import union_all

EPS = 1e-9


# ---------------------------------------------------------------- sets ----

def collapse_identical(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Representatives (rep, tokens, n, copies) and members (entity, rep) of identical sets."""
    s = sets.filter(F.size("tokens") > 0)
    reps = s.groupBy("tokens").agg(F.min("entity").alias("rep"), F.count(F.lit(1)).alias("copies"))
    reps = reps.select("rep", "tokens", F.size("tokens").alias("n"), "copies")
    members = s.join(reps.select("tokens", "rep"), "tokens").select("entity", "rep")
    return reps, members


def _distance(a: Column, b: Column) -> tuple[Column, Column]:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - inter
    return inter, F.lit(1.0) - inter.cast("double") / union.cast("double")


def jaccard_distance(a: Column, b: Column) -> Column:
    """Exact Jaccard distance of two distinct-token arrays."""
    return _distance(a, b)[1]


# ---------------------------------------------------------- exact (keys) --

#: Sets that a key may be expected in before it is joined with one more token.
RARE = 100


def _key_tokens(t: float) -> int:
    """The most tokens of a key.  Sets with little in common have too many combinations of tokens."""
    return 3 if t >= 0.5 else 2 if t >= 0.35 else 1


def _parity_words(t: float) -> int:
    """64-bit words of parity bits: the lower the similarity ``t``, the more it takes to rule out a pair."""
    return 0 if t <= EPS else 2 if t >= 0.5 else 8 if t >= 0.35 else 16


def _numbered(reps: DataFrame) -> DataFrame:
    """The representatives with a short ``id``, written once so that it stays the same."""
    return materialize(reps.select(F.monotonically_increasing_id().alias("id"), "rep", "tokens", "n"), "numbered-sets")


def _parities(tokens: Column | str, t: float) -> list[Column]:
    """Words of bits (b0, b1, ...): each bit says whether the number of tokens that hash to it is odd.

    A token that only one of two sets holds flips one bit, so the sets differ in at least as many tokens as bits.
    """
    words = _parity_words(t)

    def word(k: int) -> Column:
        def flip(bits: Column, token: Column) -> Column:
            at = F.pmod(F.hash(token), F.lit(64 * words)) - 64 * k
            return bits.bitwiseXOR(F.when(at.between(0, 63), F.call_function("shiftleft", F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(tokens, F.lit(0).cast("long"), flip)

    return [word(k).alias(f"b{k}") for k in range(words)]


def _may_be_near(t: float) -> Column:
    """Whether sizes and parity bits of sets a and b allow a similarity of ``t``."""
    n1, n2 = F.col("a.n"), F.col("b.n")
    differing = sum((F.bit_count(F.col(f"a.b{k}").bitwiseXOR(F.col(f"b.b{k}"))) for k in range(_parity_words(t))), F.lit(0))
    sizes = (n2 >= n1 * F.lit(t) - F.lit(EPS)) & (n1 >= n2 * F.lit(t) - F.lit(EPS))
    return sizes & (differing <= (n1 + n2) * F.lit((1 - t) / (1 + t)) + F.lit(EPS))


def _keys(tokens: Column, least: Column, n_sets: int, most: int) -> Column:
    """The join keys of a set: hashes of one to ``most`` of its tokens, given as (df, h) from rare to frequent.

    Two near sets share at least ``least`` tokens, so the k-th token they share is among the
    first ``n - least + k`` of each.  A key is the first token they share, or the first two or
    more if fewer would be in many sets.  That depends on the tokens alone, so both sets have it.
    """
    def longer(k: int, start: Column, key: Column, expected: Column) -> Column:
        last = F.size(tokens) - least + k

        def with_token(i: Column) -> Column:
            token = F.element_at(tokens, i.cast("int"))
            h = F.xxhash64(key, token["h"])
            sets = expected * token["df"] / F.lit(float(n_sets))
            if k == most:
                return F.array(h)
            # Sets that may share just k tokens also have the key of these.
            whole = F.when(least <= k, F.array(F.xxhash64(h, F.lit("whole")))).otherwise(F.array().cast("array<bigint>"))
            return F.when(sets <= RARE, F.array(h)).otherwise(F.concat(whole, longer(k + 1, i + 1, h, sets)))

        positions = F.when(start <= F.least(last, F.size(tokens)), F.sequence(start, F.least(last, F.size(tokens)))).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(positions, with_token))

    return longer(1, F.lit(1), F.lit(0).cast("long"), F.lit(float(n_sets)))


def _keyed(sets: DataFrame, frequency: DataFrame, n_sets: int, t: float) -> DataFrame:
    """(key, id, n, parity bits) of numbered sets."""
    rows = sets.select("id", F.explode("tokens").alias("token")).select("id", F.xxhash64("token").alias("h")).join(frequency, "h")
    ordered = rows.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "h"))).alias("t"))
    least = F.greatest(F.lit(1), F.ceil(F.size("t") * F.lit(t) - F.lit(EPS)).cast("int"))
    marked = ordered.select("id", "t", F.size("t").alias("n"), *_parities("t.h", t))
    return exploded_once(marked, _keys(F.col("t"), least, n_sets, _key_tokens(t)), "key").drop("t")


def _candidates(sides: list[DataFrame], t: float) -> DataFrame:
    """(id1, id2) of the sets that share a key and may be near; ``sides`` are two numbered tables, or one."""
    n_sets = sum(side.count() for side in sides)
    tokens = union_all([side.select(F.explode("tokens").alias("token")) for side in sides])
    frequency = materialize(tokens.groupBy(F.xxhash64("token").alias("h")).agg(F.count(F.lit(1)).alias("df")), "token-frequency")
    keyed = [spread(_keyed(side, frequency, n_sets, t), "key") for side in sides]
    return _near_ids(keyed, F.col("a.key") == F.col("b.key"), t)


def _near_ids(sides: list[DataFrame], same: Column, t: float) -> DataFrame:
    """The pairs that ``same`` joins, without those that sizes and parity bits rule out: these are never shuffled."""
    near = _may_be_near(t) if len(sides) == 2 else _may_be_near(t) & (F.col("a.id") < F.col("b.id"))
    met = sides[0].alias("a").join(sides[-1].alias("b"), same).filter(near)
    return met.select(F.col("a.id").alias("id1"), F.col("b.id").alias("id2")).distinct()


def _links(left: DataFrame, right: DataFrame | None, threshold: float) -> DataFrame:
    """(rep1, rep2, distance) of near sets of two tables, or of one."""
    sides = [_numbered(reps) for reps in (left, right) if reps is not None]
    return _verify(_candidates(sides, 1.0 - threshold), sides[0], sides[-1], threshold)


def _verify(cands: DataFrame, left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    l_ = left.select(F.col("id").alias("id1"), F.col("rep").alias("rep1"), F.col("tokens").alias("t1"))
    r_ = right.select(F.col("id").alias("id2"), F.col("rep").alias("rep2"), F.col("tokens").alias("t2"))
    j = cands.join(l_, "id1").join(r_, "id2")
    return j.select("rep1", "rep2", jaccard_distance(F.col("t1"), F.col("t2")).alias("distance")).filter(
        F.col("distance") < F.lit(threshold)
    )


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.least("rep1", "rep2").alias("rep1"), F.greatest("rep1", "rep2").alias("rep2"), "distance")


def rep_self_links(reps: DataFrame, threshold: float) -> DataFrame:
    """Exact links between distinct representatives: (rep1 < rep2, distance < threshold)."""
    if 1.0 - threshold <= EPS:
        return _all_sharing_self(reps, threshold)
    return _ordered(_links(reps, None, threshold))


def rep_cross_links(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Exact links between left and right representatives: (rep1, rep2, distance)."""
    if 1.0 - threshold <= EPS:
        return _all_sharing_cross(left, right, threshold)
    return _links(left, right, threshold)


def _exploded(reps: DataFrame, rep_name: str, n_name: str) -> DataFrame:
    return reps.select(F.col("rep").alias(rep_name), F.col("n").alias(n_name), F.explode("tokens").alias("token"))


def _shared_token_links(a: DataFrame, b: DataFrame, threshold: float, self_join: bool) -> DataFrame:
    """Links from the token join itself: sets hold distinct tokens, so the number of
    joined rows of a pair is the size of its intersection (no verify join needed)."""
    j = spread(a, "token").join(b, "token")
    if self_join:
        j = j.filter(F.col("rep1") < F.col("rep2"))
    inter = j.groupBy("rep1", "n1", "rep2", "n2").agg(F.count(F.lit(1)).alias("inter"))
    dist = F.lit(1.0) - F.col("inter").cast("double") / (F.col("n1") + F.col("n2") - F.col("inter")).cast("double")
    return inter.select("rep1", "rep2", dist.alias("distance")).filter(F.col("distance") < F.lit(threshold))


def _all_sharing_self(reps: DataFrame, threshold: float) -> DataFrame:
    return _shared_token_links(_exploded(reps, "rep1", "n1"), _exploded(reps, "rep2", "n2"), threshold, True)


def _all_sharing_cross(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    return _shared_token_links(_exploded(left, "rep1", "n1"), _exploded(right, "rep2", "n2"), threshold, False)


#: Copies of a set that are sent on together, on average, while links are expanded to entities.
COPIES_TOGETHER = 500


def expand_self_pairs(rep_links: DataFrame, members: DataFrame) -> DataFrame:
    """Entity pairs (entity1 < entity2, distance) from representative links plus copies (distance 0).

    Groups of copies are sent on in parts.  The pairs between two parts are only listed in the last step,
    so what is shuffled doesn't grow with their number.
    """
    members = materialize(members.select("rep", "entity"), "copies")
    n_parts = members.groupBy("rep").agg(F.ceil(F.count(F.lit(1)) / F.lit(COPIES_TOGETHER)).alias("n"))
    part = F.pmod(F.xxhash64("entity"), F.col("n")).alias("p")
    parts = materialize(members.join(n_parts, "rep").groupBy("rep", part).agg(F.collect_list("entity").alias("es")), "copies")
    one, two = parts.toDF("rep1", "p1", "es1"), parts.toDF("rep2", "p2", "es2")
    between = rep_links.join(one, "rep1").join(two, "rep2").select("rep1", "p1", "es1", "rep2", "p2", "es2", "distance")
    several = one.filter((F.size("es1") > 1) | (F.col("p1") > 0)).join(two, (F.col("rep1") == F.col("rep2")) & (F.col("p1") >= F.col("p2")))
    both = spread(between.unionByName(several.withColumn("distance", F.lit(0.0))), "rep1", "p1", "rep2", "p2")
    within = (F.col("rep1") == F.col("rep2")) & (F.col("p1") == F.col("p2"))
    listed = both.select(within.alias("within"), "es2", "distance", F.explode("es1").alias("e1")).select("within", "e1", F.explode("es2").alias("e2"), "distance")
    return listed.filter(~F.col("within") | (F.col("e1") < F.col("e2"))).select(
        F.least("e1", "e2").alias("entity1"), F.greatest("e1", "e2").alias("entity2"), "distance"
    )


def count_self_pairs(rep_links: DataFrame, reps: DataFrame) -> DataFrame:
    """One row (n_links): how many rows ``expand_self_pairs`` would have, from the sizes of the groups of copies."""
    c1 = reps.select(F.col("rep").alias("rep1"), F.col("copies").alias("c1"))
    c2 = reps.select(F.col("rep").alias("rep2"), F.col("copies").alias("c2"))
    between = rep_links.join(c1, "rep1").join(c2, "rep2").select((F.col("c1") * F.col("c2")).alias("n"))
    within = reps.select(F.expr("copies * (copies - 1) div 2").alias("n"))
    return between.unionByName(within).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_links"))


def expand_cross_pairs(rep_links: DataFrame, left_members: DataFrame, right_members: DataFrame,
                       left_name: str = "left_id", right_name: str = "right_id") -> DataFrame:
    """Entity pairs (left, right, distance) from left/right representative links."""
    m1 = left_members.select(F.col("rep").alias("rep1"), F.col("entity").alias(left_name))
    m2 = right_members.select(F.col("rep").alias("rep2"), F.col("entity").alias(right_name))
    return rep_links.join(m1, "rep1").join(m2, "rep2").select(left_name, right_name, "distance")


def exact_self_join(sets: DataFrame, threshold: float) -> DataFrame:
    """All entity pairs (entity1 < entity2) with Jaccard distance < threshold."""
    reps, members = collapse_identical(sets)
    return expand_self_pairs(rep_self_links(reps, threshold), members)


def exact_cross_join(left: DataFrame, right: DataFrame, threshold: float,
                     left_name: str = "left_id", right_name: str = "right_id") -> DataFrame:
    """All (left, right) entity pairs with Jaccard distance < threshold."""
    lr, lm = collapse_identical(left)
    rr, rm = collapse_identical(right)
    return expand_cross_pairs(rep_cross_links(lr, rr, threshold), lm, rm, left_name, right_name)


# ---------------------------------------------------------------- MinHash --

def _least_values(num_tables: int, seed: int, hashes: int) -> Column:
    """Array of (table, h): per hash table the least xxhash64 values of the tokens, ``hashes`` of them."""
    def least(table: int):
        values = F.transform("tokens", lambda token: F.xxhash64(F.lit(seed * 1000003 + table), token))
        kept = F.array(F.array_min(values)) if hashes == 1 else F.slice(F.array_sort(values), 1, hashes)
        return F.transform(kept, lambda h: F.struct(F.lit(table).alias("table"), h.alias("h")))

    return F.concat(*[least(i) for i in range(num_tables)])


def minhash_signatures(reps: DataFrame, num_tables: int = 3, seed: int = 1, hashes: int = 1, keep: tuple[str | Column, ...] = ("rep",)) -> DataFrame:
    """(rep, table, h): one row per least value of a set."""
    values = exploded_once(reps.select(*keep, "tokens"), _least_values(num_tables, seed, hashes), "x")
    return values.select("*", "x.table", "x.h").drop("x", "tokens")


def _minhash_links(left: DataFrame, right: DataFrame | None, threshold: float, num_tables: int, seed: int, hashes: int = 1) -> DataFrame:
    """(rep1, rep2, distance) of near sets that share a MinHash value, of two tables or of one."""
    sides = [_numbered(reps) for reps in (left, right) if reps is not None]
    signed = [spread(minhash_signatures(side, num_tables, seed, hashes, ("id", "n", *_parities("tokens", 1.0 - threshold))), "table", "h") for side in sides]
    same = (F.col("a.table") == F.col("b.table")) & (F.col("a.h") == F.col("b.h"))
    return _verify(_near_ids(signed, same, 1.0 - threshold), sides[0], sides[-1], threshold)


def minhash_rep_self_links(reps: DataFrame, threshold: float, num_tables: int = 3, seed: int = 1) -> DataFrame:
    return _ordered(_minhash_links(reps, None, threshold, num_tables, seed))


def minhash_rep_cross_links(left: DataFrame, right: DataFrame, threshold: float, num_tables: int = 3, seed: int = 1,
                            hashes: int = 1) -> DataFrame:
    return _minhash_links(left, right, threshold, num_tables, seed, hashes)


def minhash_self_join(sets: DataFrame, threshold: float, num_tables: int = 3, seed: int = 1) -> DataFrame:
    """Approximate self join: MinHash candidates verified exactly (entity1 < entity2, distance)."""
    reps, members = collapse_identical(sets)
    return expand_self_pairs(minhash_rep_self_links(reps, threshold, num_tables, seed), members)


def minhash_cross_join(left: DataFrame, right: DataFrame, threshold: float, num_tables: int = 3, seed: int = 1,
                       left_name: str = "left_id", right_name: str = "right_id") -> DataFrame:
    """Approximate two-table join with one hash family for both sides."""
    lr, lm = collapse_identical(left)
    rr, rm = collapse_identical(right)
    links = minhash_rep_cross_links(lr, rr, threshold, num_tables, seed)
    return expand_cross_pairs(links, lm, rm, left_name, right_name)


# --------------------------------------------------------------- nearest --

def _top_k(pairs: DataFrame, k: int, key: str, other: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col("distance").asc(), F.col(other).asc())
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def _top_k_entities(rep_links: DataFrame, left_members: DataFrame, k: int) -> DataFrame:
    """(rep2, left, distance, rank): the k nearest left entities of each right set.

    They are among the k least copies of the k nearest left sets, since a set is named by its least copy.
    """
    order = Window.partitionBy("rep").orderBy("entity")
    copies = left_members.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k)
    near = _top_k(rep_links, k, "rep2", "rep1").drop("rank")
    named = near.join(copies.select(F.col("rep").alias("rep1"), F.col("entity").alias("left")), "rep1")
    return _top_k(named.select("rep2", "left", "distance"), k, "rep2", "left")


def _named(nearest: DataFrame, right_members: DataFrame, left_name: str, right_name: str) -> DataFrame:
    copies = right_members.select(F.col("rep").alias("rep2"), F.col("entity").alias(right_name))
    return nearest.join(copies, "rep2").select(right_name, F.col("left").alias(left_name), "distance", "rank")


def nearest_exact(left: DataFrame, right: DataFrame, k: int = 5, left_name: str = "left_id", right_name: str = "right_id") -> DataFrame:
    """For every right entity its k nearest left entities (distance < 1), ties by left id."""
    (lr, lm), (rr, rm) = collapse_identical(left), collapse_identical(right)
    lr, rr = (materialize(reps.select("rep", "tokens"), "nearest-sets") for reps in (lr, rr))
    return _named(_top_k_entities(nearest_sets(lr, rr, k), lm, k), rm, left_name, right_name)


def nearest_minhash(left: DataFrame, right: DataFrame, k: int = 5, num_tables: int = 3, seed: int = 1, hashes: int = 6,
                    left_name: str = "left_id", right_name: str = "right_id") -> DataFrame:
    """Approximate k nearest left entities per right entity among MinHash candidates.

    Near neighbours may have few tokens in common, so each table keeps the least ``hashes``
    values of a set instead of one, and sets that share any of them are compared.
    """
    (lr, lm), (rr, rm) = collapse_identical(left), collapse_identical(right)
    marks = F.transform(_least_values(num_tables, seed, hashes), lambda x: F.xxhash64(x["table"], x["h"])).alias("marks")
    lr, rr = (materialize(reps.select("rep", "tokens", marks), "nearest-sets") for reps in (lr, rr))
    return _named(_top_k_entities(nearest_sets(lr, rr, k), lm, k), rm, left_name, right_name)


# ---------------------------------------------------------------- pairs ---

def canonical_pairs(raw: DataFrame, a: str = "a", b: str = "b", by: str = "bytes") -> DataFrame:
    """Raw ordered pairs (both directions, self pairs) to one row per unordered pair.

    ``by='bytes'``: the bytewise smaller id first; ``by='length'``: the shorter
    id first, equal lengths bytewise.
    """
    x, y = F.col(a), F.col(b)
    if by == "bytes":
        first = F.least(x, y)
        second = F.greatest(x, y)
    elif by == "length":
        x_first = (F.length(x) < F.length(y)) | ((F.length(x) == F.length(y)) & (x <= y))
        first = F.when(x_first, x).otherwise(y)
        second = F.when(x_first, y).otherwise(x)
    else:
        raise ValueError("by must be 'bytes' or 'length'")
    return (
        raw.filter(x != y)
        .select(first.alias("entity1"), second.alias("entity2"), "distance")
        .dropDuplicates(["entity1", "entity2"])
    )
