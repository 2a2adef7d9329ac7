"""Random forests and boosted trees for churn, trained on all customers by tasks that run side by side.

Values are replaced by their place among up to 32 quantile ranges, and customers are summed per
tree node, feature and range.  Up to ``ROWS_PER_TASK`` customers fit into one task, so each
ensemble is trained by a task of its own, and a forest's trees are dealt to several.

With more customers, each task keeps a part of them.  The tasks of a barrier
stage exchange only their sums, so all of them choose the same splits.  A whole ensemble is one
Spark job, however many trees it has, and no task sees another's customers.  The sums go through
the shared scratch folder: ``BarrierTaskContext.allGather`` takes a second each time, and boosting
needs an exchange per level of each tree.  The ensembles of a cross-validation, which leave out
a fold each, are trained by one such stage and share its exchanges.
"""

from __future__ import annotations

import base64
import io
import time
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from threading import Barrier, BrokenBarrierError
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import BarrierTaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import remove_folder, scratch_path, ship_package

RANGES = 32
#: Customers per task below which exchanging sums takes longer than it saves, and the most tasks that share a training.
ROWS_PER_TASK = 400_000
MOST_TASKS = 16
#: Forest trees that grow side by side.
TREES_AT_ONCE = 5
#: Counts below this can share a number with another.
PACKED = 2.0**26
#: Rows that are scored at a time.
ROWS_AT_ONCE = 4096
#: Numbers from which a total is made in parts, one by each task.
NUMBERS_TO_PART = 100_000

Trained = TypeVar("Trained")
Tree = dict[str, np.ndarray]
Merge = Callable[[np.ndarray], np.ndarray]


def most_tasks(spark: SparkSession) -> int:
    """Tasks that can share a training, as far as they run at once."""
    sc = spark.sparkContext._jsc.sc()
    return max(1, min(MOST_TASKS, sc.maxNumConcurrentTasks(sc.resourceProfileManager().defaultResourceProfile())))


def training_tasks(spark: SparkSession, n_rows: int) -> int:
    """Tasks for ``n_rows`` customers of all ensembles.  They must all run at once, so free cores limit them."""
    return max(1, min(most_tasks(spark), -(-n_rows // ROWS_PER_TASK)))


def shared_sums(folder: str, task: int, tasks: int) -> Merge:
    """A function that gives all ``tasks`` the total of their arrays; they call it equally often.

    A task puts its array into a small file in ``folder``, which all of them can reach.  Each adds up
    short arrays by itself.  Of long ones it adds up one part, and gets the others' totals by a
    second round of files.  It removes its own file once those of the next round are there, as all
    have read it by then.
    """
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path)
    turn = count()

    def read(name: str, part: int) -> np.ndarray:
        wait = 0.0005
        while True:
            try:
                with store.open_input_file(name) as held:
                    held.seek(8 * part)
                    start, end = np.frombuffer(held.read(16), np.int64)
                    held.seek(int(start))
                    return np.frombuffer(zlib.decompress(held.read(int(end - start))), np.float32)
            except FileNotFoundError:
                time.sleep(wait)
                wait = min(2 * wait, 0.02)

    def swap(parts: list[np.ndarray], part: int) -> Iterator[np.ndarray]:
        """Offer ``parts`` and get one ``part`` of each task's."""
        now = next(turn)
        name = f"{path}/{now}-{task}"
        packed = [zlib.compress(own.astype(np.float32).tobytes(), 1) for own in parts]
        starts = np.cumsum([8 * (len(packed) + 1), *map(len, packed)], dtype=np.int64)
        with store.open_output_stream(f"{name}.part", compression=None) as held:
            held.write(b"".join([starts.tobytes(), *packed]))
        store.move(f"{name}.part", name)
        for other in range(tasks):
            yield read(f"{path}/{now}-{other}", part)
        if now:
            store.delete_file(f"{path}/{now - 1}-{task}")

    def merge(own: np.ndarray) -> np.ndarray:
        parts = np.array_split(own.ravel(), tasks if own.size >= NUMBERS_TO_PART else 1)
        mine = task if len(parts) > 1 else 0
        total = np.zeros(parts[mine].size)
        for other in swap(parts, mine):
            total += other
        if len(parts) > 1:
            total = np.concatenate(list(swap([total], 0))).astype(float)
        return total.reshape(own.shape)

    return merge


def side_by_side(trainings: Sequence[Callable[[Merge], Trained]], merge: Merge) -> list[Trained]:
    """Run ``trainings``, which need equally many totals, and get the totals of all at once."""
    if len(trainings) == 1:
        return [trainings[0](merge)]
    held: list[np.ndarray] = [np.empty(0)] * len(trainings)

    def exchange() -> None:
        ends = np.cumsum([own.size for own in held])[:-1]
        held[:] = np.split(merge(np.concatenate([own.ravel() for own in held])), ends)

    meeting = Barrier(len(trainings), exchange)

    def run(i: int) -> Trained:
        def own_merge(own: np.ndarray) -> np.ndarray:
            held[i] = own
            meeting.wait()
            return held[i].reshape(own.shape)

        try:
            return trainings[i](own_merge)
        except BaseException:
            meeting.abort()  # the others would wait for ever
            raise

    with ThreadPoolExecutor(len(trainings)) as pool:
        runs = [pool.submit(run, i) for i in range(len(trainings))]
    failures = [r.exception() for r in runs if r.exception()]
    if failures:
        raise next((f for f in failures if not isinstance(f, BrokenBarrierError)), failures[0])
    return [r.result() for r in runs]


def gini_gain(left: np.ndarray, right: np.ndarray, class_weight: np.ndarray, least: float) -> np.ndarray:
    """Fall of the weighted Gini impurity; the last axis holds the rows of each class.  One class needs no split."""
    def purity(stayed, churned):
        stayed, churned = stayed * class_weight[0], churned * class_weight[1]
        return (stayed**2 + churned**2) / np.maximum(stayed + churned, 1e-12)

    (a, b), (c, d) = ((side[..., 0], side[..., 1]) for side in (left, right))
    gain = purity(a, b) + purity(c, d) - purity(a + c, b + d)
    allowed = (np.minimum(a + b, c + d) >= least) & (a + c > 0) & (b + d > 0)
    return np.where(allowed, gain, -np.inf)


def newton_gain(left: np.ndarray, right: np.ndarray, penalty: float, least: float) -> np.ndarray:
    """Fall of the penalised loss; the last axis holds its first and second derivatives."""
    def fit(sums):
        return sums[..., 0] ** 2 / (sums[..., 1] + penalty)

    gain = fit(left) + fit(right) - fit(left + right)
    return np.where(np.minimum(left[..., 1], right[..., 1]) >= least, gain, -np.inf)


def packed(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Both numbers of each customer, as one if they are counts: their sums are then found together."""
    counts = all((part >= 0).all() and (part % 1 == 0).all() for part in (first, second))
    return [first + second * PACKED] if counts and first.sum() < PACKED and second.sum() < PACKED else [first, second]


def unpacked(sums: list[np.ndarray]) -> list[np.ndarray]:
    if len(sums) == 2:
        return sums
    second = np.floor(sums[0] / PACKED)
    return [sums[0] - second * PACKED, second]


def node_sums(places: np.ndarray, chosen: np.ndarray, rows: np.ndarray, node: np.ndarray, values: list[np.ndarray], known: np.ndarray | None) -> np.ndarray:
    """Both sums per node, feature to try and range.  ``known`` holds the customers' ranges if all nodes try the same features."""
    nodes, slots = chosen.shape
    found = np.zeros((nodes, slots, RANGES, 2))
    n, flat, start = places.shape[1], places.ravel(), node * RANGES
    for slot in range(slots if nodes else 0):
        own = flat.take((chosen[:, slot] * n).take(node) + rows) if known is None else known[slot]
        key = own + start
        for i, sums in enumerate(unpacked([np.bincount(key, v, nodes * RANGES) for v in values])):
            found[:, slot, :, i] = sums.reshape(nodes, RANGES)
    return found


def grow(places: np.ndarray, sums: list[tuple], pick: Callable[[int, int], np.ndarray], depth: int, gain: Callable, merge: Merge) -> list[Tree]:
    """Grow trees side by side, level by level.

    ``places`` holds the range of each feature (row) and customer (column).  ``sums`` gives, per
    tree, its customers and the two numbers of each that are summed.  ``pick(tree, nodes)``
    chooses the features to try at each node.  A tree's node holds both ``sums``; customers up to
    range ``place`` go left.  Nodes that can't be split whatever the feature are left aside.
    """
    n, flat = places.shape[1], places.ravel()
    trees, live = [], []
    for rows, first, second in sums:
        size = 2 ** (depth + 1) - 1
        tree = {name: np.full(size, -1) for name in ("left", "right", "feature", "place")} | {"sums": np.zeros((size, 2)), "nodes": 1}
        trees.append(tree)
        live.append((np.zeros(1, int), rows, np.zeros(len(rows), int), packed(first, second)))
    fit = [np.ones(1, bool)] * len(live)  # which of a level's nodes are live
    known: list[tuple] = [((), None)] * len(live)  # features that all nodes of a level try, and their ranges
    for level in range(depth):
        tried = [pick(t, len(nodes))[nodes] for t, nodes in enumerate(fit)]
        own = []
        for t, (chosen, (ids, rows, node, values)) in enumerate(zip(tried, live)):
            if not len(ids) or (chosen != chosen[0]).any():
                known[t] = (), None
            elif known[t][0] != tuple(chosen[0]):
                known[t] = tuple(chosen[0]), np.array([places[f].take(rows) for f in chosen[0]])
            own.append(node_sums(places, chosen, rows, node, values, known[t][1]).ravel())
        merged = np.split(merge(np.concatenate(own)), np.cumsum([len(o) for o in own])[:-1])
        for t, (chosen, total, (ids, rows, node, values)) in enumerate(zip(tried, merged, live)):
            if not len(ids):
                fit[t] = np.zeros(0, bool)
                continue
            tree, left = trees[t], total.reshape(len(ids), -1, RANGES, 2).cumsum(axis=2)
            whole = left[:, :, -1:]
            if not level:
                tree["sums"][0] = whole[0, 0, 0]
            gains = gain(left, whole - left).reshape(len(ids), -1)
            best = gains.argmax(axis=1)
            every = np.arange(len(ids))
            slot, place = np.divmod(best, RANGES)
            split = np.flatnonzero(gains[every, best] > 1e-9)
            child = tree["nodes"] + 2 * np.arange(len(split))
            tree["nodes"] += 2 * len(split)
            at, slot, place = ids[split], slot[split], place[split]
            tree["left"][at], tree["right"][at] = child, child + 1
            tree["feature"][at], tree["place"][at] = chosen[split, slot], place
            tree["sums"][child] = left[split, slot, place]
            tree["sums"][child + 1] = whole[split, slot, 0] - left[split, slot, place]
            rank = np.full(len(ids), -1)
            rank[split] = np.arange(len(split))
            to = rank.take(node)
            place_of, start = np.zeros((2, len(ids)), int)
            place_of[split], start[split] = place, chosen[split, slot] * n
            right = flat.take(start.take(node) + rows) > place_of.take(node)
            ids, node = np.column_stack([child, child + 1]).ravel(), 2 * to + right
            half = tree["sums"][ids] / 2
            fit[t] = np.isfinite(gain(half, half))
            # The last place is for customers whose node was not split.
            place_of = np.append(np.where(fit[t], fit[t].cumsum() - 1, -1), [-1, -1])
            node = place_of.take(np.where(to < 0, len(ids), node))
            if len(node) and node.min() < 0:
                kept = np.flatnonzero(node >= 0)
                rows, node, values = rows.take(kept), node.take(kept), [v.take(kept) for v in values]
                known[t] = known[t][0], None if known[t][1] is None else known[t][1].take(kept, axis=1)
            live[t] = ids[fit[t]], rows, node, values
    return [{name: part[: tree["nodes"]] for name, part in tree.items() if name != "nodes"} for tree in trees]


def leaf_of(tree: Tree, values: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The leaf that each column of ``values`` reaches; values up to a node's ``limit`` go left."""
    n, flat = values.shape[1], values.ravel()
    node, every = np.zeros(n, int), np.arange(n)
    own = np.arange(len(tree["left"]))
    inner = tree["left"] >= 0
    start = np.where(inner, tree["feature"], 0) * n
    children = np.column_stack([np.where(inner, tree["right"], own), np.where(inner, tree["left"], own)]).ravel()
    reached = own[:1]
    while inner[reached].any():  # one step for each level of the tree
        goes_left = flat.take(start.take(node) + every) <= limit.take(node)
        node = children.take(2 * node + goes_left)
        reached = np.concatenate([tree[side][reached[inner[reached]]] for side in ("left", "right")])
    return node


def train_forest(
    places: np.ndarray, label: np.ndarray, weights: np.ndarray, settings: dict, seed: int, task: int, merge: Merge, part: range | None = None
) -> list[Tree]:
    """Trees on bootstrap samples, or a ``part`` of them; each node tries the square root of the feature count."""
    features, trees = len(places), []
    tried = int(np.ceil(np.sqrt(features)))
    part = range(settings["trees"]) if part is None else part
    for start in range(0, len(part), TREES_AT_ONCE):
        batch = part[start : start + TREES_AT_ONCE]
        samples = []
        for t in batch:
            times = np.random.default_rng([seed, t, task]).poisson(1.0, len(label))
            rows = np.flatnonzero(times)
            positive = label[rows] * times[rows]
            samples.append((rows, times[rows] - positive, positive))
        choice = [np.random.default_rng([seed, t]) for t in batch]  # the same in all tasks
        pick = lambda t, nodes: choice[t].random((nodes, features)).argsort(axis=1)[:, :tried]
        trees += grow(places, samples, pick, settings["depth"], lambda a, b: gini_gain(a, b, weights, settings["least"]), merge)
    for tree in trees:
        weight = tree.pop("sums") * weights
        tree["cover"] = weight.sum(axis=1)
        tree["value"] = weight[:, 1] / np.maximum(tree["cover"], 1e-12)
    return trees


def train_boosted(places: np.ndarray, label: np.ndarray, weights: np.ndarray, settings: dict, seed: int, task: int, merge: Merge) -> list[Tree]:
    """Trees that each correct the log-odds of those before, by Newton steps on the logistic loss."""
    features, trees, covers = len(places), [], []
    margin, weight = np.zeros(len(label)), weights[label.astype(int)]
    tried = max(1, round(settings["feature_share"] * features))
    size = 2 ** (settings["depth"] + 1) - 1
    for t in range(settings["trees"]):
        rows = np.flatnonzero(np.random.default_rng([seed, t, task]).random(len(label)) < settings["row_share"])
        chosen = np.random.default_rng([seed, t]).permutation(features)[:tried]
        p = 1 / (1 + np.exp(-margin))
        sums = [(rows, (weight * (p - label))[rows], (weight * p * (1 - p))[rows])]
        (tree,) = grow(places, sums, lambda _, nodes: np.tile(chosen, (nodes, 1)), settings["depth"], lambda a, b: newton_gain(a, b, settings["penalty"], settings["least"]), merge)
        slope, curve = tree.pop("sums").T
        tree["value"] = -settings["rate"] * slope / (curve + settings["penalty"])
        leaf = leaf_of(tree, places, tree["place"])
        margin += tree["value"][leaf]
        covers.append(np.bincount(leaf, weight, size))
        trees.append(tree)
    for tree, cover in zip(trees, merge(np.array(covers))):
        for node in np.flatnonzero(tree["left"] >= 0)[::-1]:  # children come after their parent
            cover[node] = cover[tree["left"][node]] + cover[tree["right"][node]]
        tree["cover"] = cover[: len(tree["left"])]
    return trees


def ranges_of(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The range of each feature (row) for the customers in the rows of ``x``."""
    return np.array([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], np.uint8).reshape(len(edges), len(x))


def with_thresholds(trees: list[Tree], edges: list[np.ndarray]) -> list[Tree]:
    """Add the values at which the trees' nodes split."""
    for tree in trees:
        inner = np.flatnonzero(tree["left"] >= 0)
        tree["threshold"] = np.zeros(len(tree["left"]))
        tree["threshold"][inner] = [edges[f][p] for f, p in zip(tree["feature"][inner], tree["place"][inner])]
    return trees


def pack_trees(trees: list[Tree]) -> str:
    """Trees as text: all their nodes, one after the other."""
    held = io.BytesIO()
    parts = {name: np.concatenate([tree[name] for tree in trees]) for name in ("left", "right", "feature", "threshold", "value", "cover")}
    np.savez_compressed(held, size=[len(tree["left"]) for tree in trees], **parts)
    return base64.b64encode(held.getvalue()).decode()


def unpack_trees(text: str) -> list[Tree]:
    with np.load(io.BytesIO(base64.b64decode(text))) as held:
        cuts = np.cumsum(held["size"])[:-1]
        parts = {name: np.split(held[name], cuts) for name in held.files if name != "size"}
    return [dict(zip(parts, nodes)) for nodes in zip(*parts.values())]


def class_weights(kind: str, negatives: int, positives: int) -> np.ndarray:
    """Weight of a customer who stayed and of one who churned.

    A forest balances both classes, n / (2 n_class); boosting gives churned ones
    negatives / positives and the others 1.
    """
    if kind == "boosted":
        return np.array([1.0, negatives / positives if positives else 1.0])
    return np.array([(negatives + positives) / (2.0 * n) if n else 1.0 for n in (negatives, positives)])


class TreeEnsemble(Estimator):
    """Trains a ``kind`` of 'forest' or 'boosted' on the columns ``features`` and ``churned``.

    ``settings``: number of ``trees``, ``depth`` and ``least`` (customers, or second derivatives, in a
    leaf); for boosting also the learning ``rate``, ``row_share``, ``feature_share`` and leaf ``penalty``.
    """

    def __init__(self, kind: str, settings: dict, seed: int = 42):
        super().__init__()
        self.kind, self.settings, self.seed = kind, settings, seed

    def _fit(self, dataset: DataFrame) -> "TreeEnsembleModel":
        return self.fit_without_each(dataset.withColumn("fold", F.lit(-1)), [0])[0]

    def fit_without_each(self, dataset: DataFrame, folds: Sequence[int]) -> list["TreeEnsembleModel"]:
        """An ensemble for each of ``folds``, trained on the customers whose ``fold`` is another."""
        spark = dataset.sparkSession
        ship_package(spark)
        values = vector_to_array("features")
        first = dataset.select(F.size(values).alias("k")).head()
        features = first["k"] if first else 0
        inner = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
        label, value = F.col("churned"), [F.col("x")[i] for i in range(features)]
        used = dataset.select(values.alias("x"), "churned", "fold", F.explode(F.array(*map(F.lit, folds))).alias("without"))
        found = used.where("fold != without").groupBy("without").agg(
            F.count_if(label == 0).alias("negatives"), F.count_if(label == 1).alias("positives"),
            *[F.percentile_approx(F.when(~F.isnan(v), v), inner, 1000).alias(f"f{i}") for i, v in enumerate(value)],
        )
        facts = {r["without"]: r for r in found.collect()}
        if len(facts) < len(folds):
            raise ValueError("there are no customers to train on")
        weights = [class_weights(self.kind, facts[f]["negatives"], facts[f]["positives"]) for f in folds]
        edges = [[np.unique(np.array(facts[f][f"f{i}"] or [], float)) for i in range(features)] for f in folds]
        sizes = [facts[f]["negatives"] + facts[f]["positives"] for f in folds]
        rows = dataset.select(values.alias("x"), F.col("churned").cast("double").alias("y"), "fold")
        if max(sizes) <= ROWS_PER_TASK:
            return self._fit_alone(rows, folds, weights, edges)
        tasks, folder = training_tasks(spark, sum(sizes)), scratch_path(spark, "tree-sums")
        train, settings, seed = (train_forest if self.kind == "forest" else train_boosted), self.settings, self.seed

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places, labels = [[np.empty((features, 0), np.uint8)] for _ in folds], [[np.empty(0)] for _ in folds]
            for batch in batches:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, features)
                y, fold = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
                for i, left_out in enumerate(folds):
                    kept = fold != left_out
                    places[i].append(ranges_of(x[kept], edges[i]))
                    labels[i].append(y[kept])
            task, merge = 0, lambda own: own
            if tasks > 1:
                context = BarrierTaskContext.get()
                task = context.partitionId()
                attempt = context.allGather(uuid.uuid4().hex)[0]  # a stage that starts again gets a new folder
                merge = shared_sums(f"{folder}/{attempt}", task, tasks)

            def training(i: int) -> Callable[[Merge], list[Tree]]:
                own, label = np.concatenate(places[i], axis=1), np.concatenate(labels[i])
                return lambda merge: train(own, label, weights[i], settings, seed, task, merge)

            ensembles = side_by_side([training(i) for i in range(len(folds))], merge)
            for i, trees in enumerate(ensembles if task == 0 else []):
                yield pa.RecordBatch.from_pydict({"place": [i], "trees": [pack_trees(with_thresholds(trees, edges[i]))]})

        parts = rows.repartition(tasks).sortWithinPartitions("x", "y", "fold")  # samples go by place, so the order must not vary
        packed = parts.mapInArrow(run, "place long, trees string", barrier=tasks > 1).collect()
        if tasks > 1:
            remove_folder(spark, folder)
        return [TreeEnsembleModel(kind=self.kind, trees=r["trees"]) for r in sorted(packed)]

    def _fit_alone(self, rows: DataFrame, folds: Sequence[int], weights: list, edges: list) -> list["TreeEnsembleModel"]:
        """Each ensemble by a task with all its customers; a forest's trees are dealt to as many as can run at once."""
        kind, settings, seed = self.kind, self.settings, self.seed
        shares = max(1, min(most_tasks(rows.sparkSession) // len(folds), settings["trees"] // TREES_AT_ONCE)) if kind == "forest" else 1
        cuts = [settings["trees"] * i // shares for i in range(shares + 1)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places, labels, part = [], [], 0
            for batch in filter(len, batches):
                part = batch.column(2)[0].as_py()
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                places.append(ranges_of(x, edges[part // shares]))
                labels.append(batch.column(1).to_numpy(zero_copy_only=False))
            ensemble, share = divmod(part, shares)
            own = np.concatenate(places, axis=1), np.concatenate(labels), weights[ensemble], settings, seed, 0, lambda sums: sums
            trees = train_forest(*own, range(cuts[share], cuts[share + 1])) if kind == "forest" else train_boosted(*own)
            yield pa.RecordBatch.from_pydict({"part": [part], "trees": [pack_trees(with_thresholds(trees, edges[ensemble]))]})

        copies = [F.struct(F.lit(i * shares + share).alias("part"), F.lit(fold).alias("without")) for i, fold in enumerate(folds) for share in range(shares)]
        dealt = rows.withColumn("copy", F.explode(F.array(*copies))).where("fold != copy.without").select("x", "y", F.col("copy.part").alias("part"))
        # Samples go by place, so the order must not vary.
        sorted_parts = dealt.repartitionById(len(copies), "part").sortWithinPartitions("x", "y")
        packed = [r["trees"] for r in sorted(sorted_parts.mapInArrow(run, "part long, trees string").collect())]
        if shares > 1:
            packed = [pack_trees([tree for share in packed[i : i + shares] for tree in unpack_trees(share)]) for i in range(0, len(packed), shares)]
        return [TreeEnsembleModel(kind=kind, trees=trees) for trees in packed]


class TreeEnsembleModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ensemble.  A forest gives the mean class share of the leaves, boosting a sum of log-odds.

    ``rawPrediction`` holds half the log-odds for boosting, as MLlib's boosted trees do.
    """

    kind = Param(Params._dummy(), "kind", "'forest' or 'boosted'", typeConverter=TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "the trees, as text", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, kind: str = "forest", trees: str = ""):
        super().__init__()
        self._set(**self._input_kwargs)

    def tables(self) -> tuple[str, list[Tree]]:
        """The kind and the trees, with arrays over the nodes of each."""
        return self.getOrDefault(self.kind), unpack_trees(self.getOrDefault(self.trees))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        kind, trees = self.tables()

        @F.pandas_udf("double")
        def output(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                parts = [score(trees, np.stack(rows.iloc[a : a + ROWS_AT_ONCE]).T) for a in range(0, len(rows), ROWS_AT_ONCE)]
                yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

        out = dataset.withColumn("_output", output(vector_to_array("features")))
        total = F.col("_output")
        if kind == "forest":
            p, raw = total / len(trees), F.array(len(trees) - total, total)
        else:
            p, raw = 1 / (1 + F.exp(-total)), F.array(-total / 2, total / 2)
        return (
            out.withColumn("rawPrediction", array_to_vector(raw)).withColumn("probability", array_to_vector(F.array(1 - p, p)))
            .withColumn("prediction", (p > 0.5).cast("double")).drop("_output")
        )


def score(trees: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    """Sum of the trees' values for each column of ``x``."""
    x = np.ascontiguousarray(x)
    return sum((tree["value"][leaf_of(tree, x, tree["threshold"])] for tree in trees), np.zeros(x.shape[1]))
