"""Implicit-feedback recommenders: popularity, item-item Jaccard similarity
and personal scores from a user's history, plus their evaluation.

Interactions are distinct (user, item) pairs.  Global ranks of items are
computed with range buckets (no single-task sort), and per-user top-k lists
are ``row_number() <= k`` filters that Spark limits before the shuffle."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.operators.closest import CELLS, Products, Vectors, best_columns, closest, jaccard, numbered
from halyard.operators.joins import checked_broadcast
from halyard.operators.similarity import sparse_overlap
from halyard.operators.text import top_k
from halyard.session import checkpoint_dir


def rank_by_value(df: DataFrame, value: str, tiebreak: str, descending: bool = True,
                  buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Global 1-based rank by ``value`` (then ``tiebreak`` ascending) without
    a single-partition window: rows are range-bucketed on approximate
    quantiles of the value (equal values share a bucket), bucket sizes give
    offsets, and rows are numbered inside their bucket."""
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_o", F.col(value).cast("double") * F.lit(sign))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = keyed.agg(F.percentile_approx("_o", qs, 10_000).alias("_b"))
    keyed = keyed.join(F.broadcast(bounds), how="inner") \
                 .withColumn("_bucket", F.size(F.filter(F.col("_b"), lambda b: b < F.col("_o")))) \
                 .drop("_b")
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # ``sizes`` has at most ``buckets`` rows.
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_bucket").orderBy("_o", tiebreak)
    out = keyed.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(rank_col, (F.col("_off") + F.row_number().over(inner)).cast("long")) \
              .drop("_bucket", "_o", "_off")


def interactions(df: DataFrame, user: str = "user_id", item: str = "song_id") -> DataFrame:
    """Distinct (user, item) pairs; repeated records do not change sets."""
    return df.select(F.col(user).alias("user_id"), F.col(item).alias("item")).distinct()


def popularity(pairs: DataFrame) -> DataFrame:
    """Distinct users per item."""
    return pairs.groupBy("item").agg(F.count(F.lit(1)).alias("popularity"))


def recommend_popular(pairs: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """For each user in ``users``, the ``k`` most popular items the user has
    not seen (ties by item ascending).  A user who has seen ``h`` items finds
    their unseen top ``k`` among the ``h + k`` most popular items, so the
    candidates are those global ranks: linear in the user's history."""
    ranked = rank_by_value(popularity(pairs), "popularity", "item", rank_col="r")
    hist = users.select("user_id").distinct().join(pairs, "user_id", "left") \
                .groupBy("user_id").agg(F.count("item").alias("_h"))
    cand = hist.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"),
                                                       (F.col("_h") + k).cast("long"))).alias("r"))
    cand = cand.join(ranked, "r").join(pairs, ["user_id", "item"], "left_anti")
    return top_k(cand, ["user_id"], [F.col("r")], k).select("user_id", "rank", "item", "popularity")


def item_similarity(pairs: DataFrame) -> DataFrame:
    """Jaccard similarity of items' user sets for every ordered pair of
    items sharing a user: ``shared / (|A| + |B| - shared)``.  Shared users
    are counted block by block (``operators.similarity``), so a heavy
    listener's songs never meet in one group."""
    sizes = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    shared = sparse_overlap(pairs, "item", "user_id").select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), "shared")
    na = sizes.select(F.col("item").alias("item_a"), F.col("_n").alias("_na"))
    nb = sizes.select(F.col("item").alias("item_b"), F.col("_n").alias("_nb"))
    # The pair table's size is unknown before it runs: never let the planner
    # broadcast it; the per-item sizes are broadcast when the check allows.
    shared = shared.hint("merge")
    return shared.join(checked_broadcast(na), "item_a").join(checked_broadcast(nb), "item_b").select(
        "item_a", "item_b", "shared",
        (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("similarity"))


def numbered_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct pairs as numbers ``(user, thing)``, and the tables ``(user_id, user)`` and
    ``(item, thing)`` of what they stand for.  Numbers are in the order of the names."""
    users, items = numbered(pairs, "user_id", "user"), numbered(pairs, "item", "thing")
    coded = pairs.join(checked_broadcast(users), "user_id").join(checked_broadcast(items), "item")
    return coded.select("user", "thing").distinct(), users, items


def similar_items(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``item_similarity`` with the highest similarity for each ``item_a``,
    with their ``rank``; ties by ``item_b``.  The table of all pairs is never built."""
    coded, _, items = numbered_pairs(pairs)
    near = closest(coded, "thing", "user", k)
    for side in "ab":
        near = near.join(items.select(F.col("thing").alias(side), F.col("item").alias(f"item_{side}")), side)
    return near.select("item_a", "rank", "item_b", "shared", "similarity")


def top_pairs(pairs: DataFrame, k: int = 10, first: int = 100) -> DataFrame:
    """The ``k`` pairs of items that most users have both: ``rank`` (from 1),
    ``item_a`` < ``item_b`` and ``shared``; ties by ``item_a``, then ``item_b``.

    A pair can't have more users than its less popular item.  The ``first`` most popular
    items are paired, and the users of the k-th best pair tell how popular other items must
    be to matter.  So the table of all pairs is never built, and the result is exact."""
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.dropna().checkpoint()
    sizes = popularity(pairs).checkpoint()
    top: list = []
    while True:
        if len(top) == k:
            least = top[-1]["shared"]
        else:
            least = sizes.orderBy(F.desc("popularity")).limit(first).agg(F.min("popularity")).first()[0] or 0
            first *= 4
        items = checked_broadcast(sizes.where(F.col("popularity") >= least).select("item"))
        shared = sparse_overlap(pairs.join(items, "item", "left_semi"), "item", "user_id")
        top = shared.where("a < b").orderBy(F.desc("shared"), "a", "b").limit(k).collect()
        if len(top) == k and top[-1]["shared"] >= least or sizes.where(F.col("popularity") < least).isEmpty():
            break
    return pairs.sparkSession.createDataFrame([(i, r["a"], r["b"], r["shared"]) for i, r in enumerate(top, 1)],
                                              "rank int, item_a string, item_b string, shared long")


def _best_unheard(similar: pa.Table, heard: pa.Table, k: int) -> pa.Table:
    """The ``k`` best items of one block for each user of one block: the products of the
    users' histories with the similarities, one user at a time."""
    items = pc.unique(similar["item_b"])
    items = items.take(pc.sort_indices(items))  # codes in the order in which ties are broken
    sources = pc.unique(similar["item_a"])
    source = pc.index_in(similar["item_a"], sources).to_numpy()
    order = np.argsort(source, kind="stable")
    target = pc.index_in(similar["item_b"], items).to_numpy()[order]
    weight = similar["similarity"].to_numpy()[order]
    starts = np.searchsorted(source[order], np.arange(len(sources) + 1))

    heard = heard.sort_by("user_id")
    users = heard["user_id"].dictionary_encode().combine_chunks()
    codes = users.indices.to_numpy()
    as_source = pc.fill_null(pc.index_in(heard["item"], sources), -1).to_numpy()
    as_target = pc.fill_null(pc.index_in(heard["item"], items), -1).to_numpy()
    bounds = np.flatnonzero(np.diff(codes, prepend=-1, append=-1))
    found = []
    for first, end in zip(bounds[:-1], bounds[1:]):
        rows = [slice(starts[i], starts[i + 1]) for i in as_source[first:end] if i >= 0]
        if not rows:
            continue
        total = np.bincount(np.concatenate([target[r] for r in rows]),
                            np.concatenate([weight[r] for r in rows]), len(items))
        own = as_target[first:end]
        total[own[own >= 0]] = 0
        score = total / (end - first)
        # Sums of floating-point terms: 12 decimals keep equal scores tied whatever their order.
        level = np.round(score, 12)
        best = np.flatnonzero(score > 0)
        if len(best) > k:
            best = best[level[best] >= np.partition(level[best], -k)[-k]]
        best = best[np.lexsort((best, -level[best]))[:k]]
        found.append((np.full(len(best), codes[first]), best, score[best], level[best]))
    user, item, score, level = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 4
    return pa.table({"user_id": users.dictionary.take(pa.array(user)), "item": items.take(pa.array(item)),
                     "score": pa.array(score, pa.float64()), "level": pa.array(level, pa.float64())})


def _best_of_block(met: Vectors, sizes: np.ndarray, heard: Vectors, block: int, blocks: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best unheard items of one block for each history of ``heard``, as numbers and
    scores.  ``met`` holds the histories of all users with an item of the block, ``sizes`` how
    many users each of its entries has."""
    items, first, column = np.unique(met.keys, return_index=True, return_inverse=True)
    sizes, n = sizes[first], len(items)
    order = np.argsort(column, kind="stable")
    fans = Vectors(items, np.concatenate([[0], np.cumsum(np.bincount(column, minlength=n))]),
                   np.repeat(np.arange(len(met.ids)), met.sizes)[order])
    products, targets = Products(fans), np.flatnonzero(items % blocks == block)

    # Entries of the histories that have a column; long histories are rows of a matrix.
    source = np.minimum(np.searchsorted(items, heard.keys), n - 1)
    row, known = np.repeat(np.arange(len(heard.ids)), heard.sizes), items[source] == heard.keys
    row, source = row[known], source[known]
    count = np.bincount(row, minlength=len(heard.ids))
    long = np.flatnonzero(count * 16 > n)
    place = np.full(len(heard.ids), -1)
    place[long] = np.arange(len(long))
    whole = np.zeros((len(long), n))
    whole[place[row[place[row] >= 0]], source[place[row] >= 0]] = 1
    short, single = np.flatnonzero((count > 0) & (place < 0)), place[row] < 0
    entries, ends = source[single], np.cumsum(count[short])
    own = np.argsort(source, kind="stable")
    own_row, own_source = row[own], source[own]

    best, scores = np.zeros((len(heard.ids), k), int), np.full((len(heard.ids), k), -np.inf)
    step = max(2 * CELLS // n, 1)
    for start in range(0, len(targets), step):
        now = targets[start:start + step]
        shared = products.of(fans.rows(now), 0, len(now))[0]
        similar = np.ascontiguousarray(jaccard(shared, sizes[now], sizes).T)
        at = np.full(n, -1)
        at[now] = np.arange(len(now))
        near = slice(*np.searchsorted(own_source, [now[0], now[-1] + 1]))
        inside = at[own_source[near]] >= 0
        heard_row, heard_at = own_row[near][inside], at[own_source[near][inside]]
        by_row = np.argsort(heard_row, kind="stable")
        heard_row, heard_at = heard_row[by_row], heard_at[by_row]

        def merge(rows: np.ndarray, total: np.ndarray) -> None:
            """Takes the sums of similarities of some histories, in ascending order."""
            mine = slice(*np.searchsorted(heard_row, [rows[0], rows[-1] + 1]))
            where = np.minimum(np.searchsorted(rows, heard_row[mine]), len(rows) - 1)
            same = rows[where] == heard_row[mine]
            total[where[same], heard_at[mine][same]] = 0
            # Sums of floating-point terms: 12 decimals keep equal scores tied whatever their order.
            better = np.flatnonzero(np.round(total.max(axis=1) / heard.sizes[rows], 12) > scores[rows, -1])
            rows, total = rows[better], total[better]
            level = np.where(total > 0, np.round(total / heard.sizes[rows, None], 12), -np.inf)
            columns, values = best_columns(level, k)
            # Items come in ascending order, so the earlier ones win ties.
            values, columns = np.hstack([scores[rows], values]), np.hstack([best[rows], items[now[columns]]])
            top = np.argsort(-values, axis=1, kind="stable")[:, :k]
            scores[rows], best[rows] = np.take_along_axis(values, top, 1), np.take_along_axis(columns, top, 1)

        if len(long):
            merge(long, whole @ similar)
        first = 0
        while first < len(short):
            begin = ends[first - 1] if first else 0
            end = max(np.searchsorted(ends, begin + max(CELLS // len(now), 1), side="right"), first + 1)
            cuts = np.concatenate([[0], ends[first:end - 1] - begin]).astype(int)
            merge(short[first:end], np.add.reduceat(similar[entries[begin:ends[end - 1]]], cuts, axis=0))
            first = end
    return best, scores


def _recommend_by_users(pairs: DataFrame, users: DataFrame, k: int, block_history: int, least_blocks: int = 12) -> DataFrame:
    """``recommend_personal`` with the similarities of ``item_similarity``, which each task
    works out for its block of items.  It gets the histories that meet the block, and passes on
    the best of the block.  Users with equal histories are one row."""
    coded, user_numbers, items = numbered_pairs(pairs)
    coded = coded.checkpoint()
    sizes = coded.groupBy("thing").agg(F.count(F.lit(1)).cast("int").alias("size"))
    packed = coded.join(checked_broadcast(sizes), "thing").groupBy("user").agg(F.array_sort(F.collect_list(F.struct("thing", "size"))).alias("e"))
    packed = packed.select(F.col("user").alias("id"), F.col("e.thing").alias("keys"), F.col("e.size").alias("sizes")).checkpoint()
    wanted = user_numbers.join(users.select("user_id").distinct(), "user_id", "left_semi")
    heard = packed.join(wanted.select(F.col("user").alias("id")), "id", "left_semi").groupBy("keys").agg(F.min("id").alias("id"), F.collect_list("id").alias("alike")).checkpoint()
    entries = heard.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    total, n = coded.count(), items.count()
    user_blocks = max(math.ceil(entries / block_history), 1)
    blocks = max(math.ceil(total / block_history), min(math.ceil(n / 256), least_blocks), 1)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = packed.withColumn("items", F.explode(F.array_distinct(F.transform("keys", lambda i: i % blocks)))) \
                .withColumn("users", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))))
    asked = heard.select("id", "keys", every.alias("items"), F.pmod(F.xxhash64("id"), F.lit(user_blocks)).cast("int").alias("users"))

    def best(block: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        found = np.zeros((0, k), int), np.zeros((0, k))
        histories = Vectors.of(right.select(["id", "keys"]))
        if left.num_rows and right.num_rows:
            left = left.sort_by("id")
            found = _best_of_block(Vectors.of(left.select(["id", "keys"])), left["sizes"].combine_chunks().flatten().to_numpy(),
                                   histories, block[0].as_py(), blocks, k)
        row, i = np.nonzero(found[1] > -np.inf)
        return pa.table({"id": pa.array(histories.ids[row], pa.int32()), "thing": pa.array(found[0][row, i], pa.int32()), "score": pa.array(found[1][row, i], pa.float64())})

    tasks = 4 * blocks * user_blocks
    near = met.repartition(tasks, "items", "users").groupBy("items", "users").cogroup(
        asked.repartition(tasks, "items", "users").groupBy("items", "users")).applyInArrow(best, "id int, thing int, score double")
    near = top_k(near, ["id"], [F.desc("score"), F.col("thing")], k)
    near = near.join(heard.select("id", F.explode("alike").alias("user")), "id")
    return near.join(user_numbers, "user").join(items, "thing").select("user_id", "rank", "item", "score")


def recommend_personal(pairs: DataFrame, sim: DataFrame | None, users: DataFrame, k: int = 10,
                       block_items: int = 512, block_links: int = 4_000_000, block_history: int = 2_000_000) -> DataFrame:
    """For each user, the ``k`` unseen items with the highest mean similarity
    to the user's history (sum over history / history size); only items with
    a positive score are candidates, ties go to the smaller item.  Without ``sim`` items
    are as similar as in ``item_similarity``, and that table is never built.

    Histories and similarities are multiplied block by block, and each task passes on only
    the ``k`` best items of its block for each user, so the scores of all users and items are
    never written.  A block has about ``block_items`` items, fewer where they have more than
    ``block_links`` similar items together, and users with ``block_history`` items together;
    these bound the size of a task and never change the result."""
    if sim is None:
        return _recommend_by_users(pairs, users, k, block_history)
    checkpoint_dir(pairs.sparkSession)
    sim = sim.select("item_a", "item_b", "similarity").checkpoint()
    hist = pairs.join(users.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "item")
    size = sim.agg(F.approx_count_distinct("item_b"), F.count(F.lit(1))).first()
    item_blocks = math.ceil(max(size[0] / block_items, size[1] / block_links, 1))
    user_blocks = math.ceil(max(hist.count() / block_history, 1))
    every = {"users": F.sequence(F.lit(0), F.lit(user_blocks - 1)), "items": F.sequence(F.lit(0), F.lit(item_blocks - 1))}
    similar = sim.withColumns({"_items": F.pmod(F.xxhash64("item_b"), F.lit(item_blocks)).cast("int"),
                               "_users": F.explode(every["users"])})
    heard = hist.withColumns({"_users": F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int"),
                              "_items": F.explode(every["items"])})
    best = similar.groupBy("_users", "_items").cogroup(heard.groupBy("_users", "_items")).applyInArrow(
        lambda left, right: _best_unheard(left, right, k), "user_id string, item string, score double, level double")
    return top_k(best, ["user_id"], [F.desc("level"), F.col("item")], k).select("user_id", "rank", "item", "score")


def precision_recall(recs: DataFrame, held_out: DataFrame, users: DataFrame,
                     cutoffs=(1, 5, 10, 20, 50)) -> DataFrame:
    """Mean precision (hits/k) and recall (hits / held-out items) at each
    cutoff over ``users``; a user without recommendations has no hits."""
    hits = recs.join(held_out, ["user_id", "item"]).select("user_id", "rank")
    per_k = hits.select("user_id", F.explode(F.array(*[
        F.when(F.col("rank") <= k, F.lit(k)) for k in cutoffs])).alias("k")) \
        .filter(F.col("k").isNotNull()).groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("hits"))
    held = held_out.join(users, "user_id", "left_semi").groupBy("user_id") \
                   .agg(F.count(F.lit(1)).alias("_held"))
    grid = held.select("user_id", "_held", F.explode(F.array(*[F.lit(k) for k in cutoffs])).alias("k"))
    j = grid.join(per_k, ["user_id", "k"], "left").fillna(0, ["hits"])
    return j.groupBy("k").agg(F.count(F.lit(1)).alias("users"),
                              F.avg(F.col("hits") / F.col("k")).alias("precision"),
                              F.avg(F.col("hits") / F.col("_held")).alias("recall"))
