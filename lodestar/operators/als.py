"""Matrix factorization recommenders on user-centered ratings (Spark ML ALS).

Ratings are centered by each user's mean before fitting, so the factors model the
deviation from the user's usual score; predictions add the mean back. The solver
is stock ``pyspark.ml.recommendation.ALS`` (explicit feedback, regularization
scaled by each user's and item's rating count, factors free in sign).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.metrics import mean_squared_error
from lodestar.session import work_dir
from lodestar.operators.ratings import rated, split_ratings, user_means, with_user_mean

DEFAULT_RANK = 8
DEFAULT_ITERATIONS = 20
DEFAULT_REG = 0.01
DEFAULT_SEED = 18
# Factor blocks of users and of items. The number decides how sums are grouped and so the fitted
# factors; it is fixed, so that results don't depend on the input's size or the cluster. Raise it
# for very large inputs.
DEFAULT_BLOCKS = 10
# Catalog items broadcast at once, and users scored at once, when ranking.
ITEM_BLOCK = 100_000
USERS_AT_ONCE = 128
# Items scored between two looks at which users are done.
ITEMS_AT_ONCE = 1024
# The tuning grid: ranks, iteration counts and regularization values, tried in this order.
GRID_RANKS = [8, 12]
GRID_ITERATIONS = [10, 20]
GRID_REGS = [0.01, 1.0, 10.0]


def make_als(
    rank: int = DEFAULT_RANK,
    iterations: int = DEFAULT_ITERATIONS,
    reg: float = DEFAULT_REG,
    seed: int = DEFAULT_SEED,
    rating_col: str = "centered",
    blocks: int = DEFAULT_BLOCKS,
) -> ALS:
    """Explicit-feedback ALS over ``user_id``/``item_id``; cold-start pairs are dropped.

    User and item factors are split into ``blocks`` blocks each.
    """
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        seed=seed,
        userCol="user_id",
        itemCol="item_id",
        ratingCol=rating_col,
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
    )
    return als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)


def centered_split(
    ratings: DataFrame, seed: int = DEFAULT_SEED, train_only_means: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Center non-NULL ratings by the user's mean and split them 90/10 by seeded hash.

    Returns ``(train, test, means)``. By default the means include the test rows
    (a small leak of test information into centering, kept for comparability);
    ``train_only_means=True`` takes them from the training side only, and test rows
    of users without training rows then drop out.
    """
    s = split_ratings(rated(ratings), seed)
    means = user_means(s.where(F.col("side") == "train") if train_only_means else s)
    c = with_user_mean(s, means).withColumn("centered", F.col("rating") - F.col("mean"))
    return c.where(F.col("side") == "train"), c.where(F.col("side") == "test"), means.select("user_id", "mean")


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score ``pairs`` and add the user's mean back: ``prediction = score + mean``.

    Pairs with a user or item unseen in training are dropped.
    """
    return model.transform(pairs).withColumn("prediction", F.col("prediction") + F.col("mean"))


def fit(train: DataFrame, **als_args) -> ALSModel:
    """Fit ALS on ``train``.

    An input that is not cached yet is cached for the fit (ALS reads
    it several times) and released afterwards; the model keeps its own factor tables.
    """
    # ALS checkpoints its factor lineage every 10 iterations into the session's
    # checkpoint folder; make sure the configured folder is in effect.
    work_dir(train.sparkSession)
    owned = not train.is_cached
    cached = train.persist() if owned else train
    try:
        return make_als(**als_args).fit(cached)
    finally:
        if owned:
            cached.unpersist()


def settings_grid(ranks=None, iterations=None, regs=None) -> list[tuple[int, int, float]]:
    return [
        (r, i, g)
        for r in (ranks or GRID_RANKS)
        for i in (iterations or GRID_ITERATIONS)
        for g in (regs or GRID_REGS)
    ]


def settings_report(
    train: DataFrame,
    test: DataFrame,
    grid: list[tuple[int, int, float]] | None = None,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> DataFrame:
    """Held-out MSE of each (rank, iterations, reg) setting; ``is_best`` marks the lowest.

    The split is cached once and shared by all fits; fits run ``parallelism`` at a
    time. Only the per-setting metrics (two numbers each) reach the driver.
    """
    grid = grid or settings_grid()
    spark = train.sparkSession
    work_dir(spark)
    train = train.select("user_id", "item_id", "centered").persist()
    test = test.select("user_id", "item_id", "rating", "mean").persist()
    blocks = DEFAULT_BLOCKS

    def run(setting):
        rank, iters, reg = setting
        model = make_als(rank, iters, reg, seed, blocks=blocks).fit(train)
        m = mean_squared_error(predict(model, test)).first()
        return rank, iters, float(reg), int(m["n_scored"]), m["mse"]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(run, grid))
    finally:
        train.unpersist()
        test.unpersist()
    best = None
    for i, r in enumerate(rows):
        if r[4] is not None and (best is None or r[4] < rows[best][4]):
            best = i
    out = [(r[0], r[1], r[2], r[3], r[4], i == best) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        out, "rank INT, iterations INT, reg_param DOUBLE, n_scored BIGINT, mse DOUBLE, is_best BOOLEAN"
    )


def search_items(users: np.ndarray, seen: list | None, ids: np.ndarray, factors: np.ndarray, k: int, chunk: int = ITEMS_AT_ONCE):
    """Top ``k`` items of some users by dot product, ties by item id: ``(user row, item id, score, pairs scored)``.

    Items are visited from the longest factor to the shortest. A dot product is at most the product of the
    two lengths, so a user is done once that bound falls below their ``k``-th score. ``seen`` lists the
    item ids that each user must not get.
    """
    lengths = np.linalg.norm(factors, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, factors, lengths = ids[order], factors[order], lengths[order]
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-9)
    by_id = np.argsort(ids)
    least = np.full(len(users), -np.inf)
    user = item = np.zeros(0, np.int64)
    score = np.zeros(0)
    active, pairs = np.arange(len(users)), 0
    for start in range(0, len(ids), chunk):
        active = active[reach[active] * lengths[start] >= least[active]]
        if not len(active):
            break
        s = users[active] @ factors[start : start + chunk].T
        pairs += s.size
        if seen is not None:
            for row, u in enumerate(active.tolist()):
                at = np.searchsorted(ids, seen[u], sorter=by_id)
                at = by_id[at[at < len(ids)]]
                at = at[(at >= start) & (at < start + s.shape[1])]
                s[row, at[np.isin(ids[at], seen[u])] - start] = -np.inf
        bar = least[active]
        if s.shape[1] >= k:
            bar = np.maximum(bar, np.partition(s, -k, axis=1)[:, -k])
        row, column = np.nonzero((s >= (bar - 1e-9 * np.abs(bar))[:, None]) & np.isfinite(s))
        # Scored again one by one: equal factors then give equal scores, wherever they lie in the product.
        again = (users[active[row]] * factors[start + column]).sum(axis=1)
        user, item, score = (np.concatenate(x) for x in ((user, active[row]), (item, start + column), (score, again)))
        best = np.lexsort((ids[item], -score, user))
        best = best[np.arange(len(best)) - np.searchsorted(user[best], user[best]) < k]
        user, item, score = user[best], item[best], score[best]
        found = np.bincount(user, minlength=len(users))
        full = found == k
        least[full] = score[np.cumsum(found)[full] - 1]
    return user, ids[item], score, pairs


def best_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Top ``k`` items per user by the dot product of their ``features``, ties by item id.

    ``users`` and ``items`` have columns ``id`` and ``features``; an optional ``seen`` column of ``users`` lists item
    ids to leave out. Items are broadcast in blocks of ``ITEM_BLOCK``, each compared with all users in
    one pass that keeps at most ``k`` rows per user (see :func:`search_items`).
    """
    spark = users.sparkSession
    found = None
    columns = ["id", "features", *(["seen"] if "seen" in users.columns else [])]

    def blocks():
        held = []
        for row in items.toLocalIterator():
            held.append(row)
            if len(held) == ITEM_BLOCK:
                yield held
                held = []
        yield held

    for block in blocks():
        ids = np.array([r["id"] for r in block], np.int32)
        factors = np.array([r["features"] for r in block], float) if block else np.zeros((0, 0))
        shared = spark.sparkContext.broadcast((ids, factors))

        def score(batches, shared=shared):
            ids, factors = shared.value
            for batch in batches if len(ids) else ():
                for i in range(0, batch.num_rows, USERS_AT_ONCE):
                    part = batch.slice(i, USERS_AT_ONCE)
                    seen = [np.array(x or [], np.int32) for x in part.column(2).to_pylist()] if len(columns) > 2 else None
                    user, item, s, _ = search_items(np.array(part.column(1).to_pylist(), float), seen, ids, factors, k)
                    made = [part.column(0).take(pa.array(user)), pa.array(item), pa.array(s)]
                    yield pa.RecordBatch.from_arrays(made, names=["user_id", "item_id", "score"])

        top = users.select(*columns).mapInArrow(score, "user_id INT, item_id INT, score DOUBLE")
        found = top if found is None else found.unionByName(top)
    return found


def recommend(
    model: ALSModel,
    users: DataFrame | None,
    catalog: DataFrame,
    fitted_items: DataFrame,
    k: int = 20,
    exclude_rated: bool = False,
) -> DataFrame:
    """Top ``k`` catalog items per user by predicted (centered) score, ties by item id.

    Only catalog items are scored. Already rated items are kept unless ``exclude_rated``;
    then each user's own fitted items travel with the user and are left out while scoring, so
    the result stays the exact top ``k`` of the rest. ``users=None`` recommends for every fitted user. Returns
    ``user_id, rank, item_id, score``.
    """
    items = model.itemFactors.join(catalog.select(F.col("item_id").alias("id")).distinct(), "id", "left_semi")
    wanted = model.userFactors
    if users is not None:
        wanted = wanted.join(users.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    if exclude_rated:
        seen = fitted_items.groupBy(F.col("user_id").alias("id")).agg(F.collect_set(F.col("item_id").cast("int")).alias("seen"))
        wanted = wanted.join(seen, "id", "left")
    flat = best_items(wanted, items, k)
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (
        flat.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "item_id", "score")
    )
