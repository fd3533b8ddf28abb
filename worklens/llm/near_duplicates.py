"""Near-duplicate documents by a chosen-path join over minwise tokens.

A document is the set of its five-word shingles, and 64 minwise tokens stand for it: two documents agree in each
with a chance equal to their Jaccard similarity.  Twelve independent trees branch the documents by one token, and
nodes that are still large by further ones, until a node is small enough to compare all its members.  Large nodes of
documents that are all alike don't branch: they are linked to their most typical member.  Links are confirmed on the
full sets.  The first trees only name the links that would connect a node (a spanning forest of
the most similar members).  Then the full sets of similar members that are still apart are compared in all nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm import words
from worklens.llm.joins import sized
from worklens.session import cut_history, cut_lineage

SHINGLE = 5
PERCENT = 75
TOKENS = 64
TREES = 12
"""Two documents at the least similarity miss each other in all trees once in a million times; if half of both is a
passage that very many documents share, once in a few thousand times."""
FIRST_TREES = 3
"""Trees that name links to confirm one by one; they connect almost everything."""
SMALL = 2000
PROBED = 64
"""Members of a large node that show which tokens are typical of it."""
FEW = 1000
"""If no more members of a large node are unlike its most typical one, they are compared with everyone."""
LEAST_AGREED = 36
"""Tokens of 64 in which a pair must agree to be confirmed: 3.5 standard deviations below the least similarity."""
FACTORS = words.mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    hashes, bounds = words.word_hashes(words.lower_ascii(texts))
    windows = words.window_hashes(hashes, SHINGLE)
    for start, stop in zip(bounds, bounds[1:]):
        if stop - start >= SHINGLE:
            yield np.unique(windows[start:stop - SHINGLE + 1])
        elif stop > start:
            yield words.window_hashes(hashes[start:stop], stop - start)
        else:
            yield np.zeros(0, np.uint64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches):
        sizes, names, tokens, marks = [], [], [], []
        for found in shingle_sets(part.column("text")):
            sizes.append(len(found))
            names.append(f"{len(found):x}-{words.mixed(found).sum():x}-{words.mixed(found ^ words.GOLDEN).sum():x}")
            least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
            for at in range(0, len(found), 4096):
                least = np.minimum(least, (found[at:at + 4096, None] * FACTORS).min(axis=0))
            least = words.mixed(least)
            tokens.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
            marks.append(least.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.string()),
             pa.array(tokens, pa.list_(pa.int32())), pa.array(marks, pa.binary())],
            ["doc_id", "n_shingles", "set_name", "tokens", "marks"])


def _agreed(left: str, right: str) -> Column:
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same))


def _next_node(level: int) -> Column:
    """Name of the node that a document goes to in its tree; each tree has an order of tokens of its own."""
    return F.get("tokens", (F.col("tree") + level * (TREES + 1)) % TOKENS)


def _tree_nodes(sets: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Small nodes of all trees (tree, node, doc_id), and the links (a, b) found in large ones.

    In a large node, the most typical member is compared with all others.  If nearly all are linked to it, the few
    that aren't are compared with everyone, in small nodes that share them.  Otherwise the whole node branches.
    """
    trees = sets.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    nodes, level = cut_lineage(_shared(trees.select("tree", F.xxhash64("tree", _next_node(0)).alias("node"), "doc_id"))), 0
    small, large, links = nodes.where(F.col("held") <= SMALL).select("tree", "node", "doc_id"), nodes.where(F.col("held") > SMALL), None
    while not large.isEmpty():
        members, found = _link_to_typical(large, sets, docs, links)
        links = found if links is None else links.unionByName(found)
        blocks = F.ceil(F.col("held") / SMALL).cast("int")
        own = F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        shared = F.explode(F.when(F.col("linked"), own).otherwise(F.sequence(F.lit(0), blocks - 1)))
        # Written once, or each level would add its joins to all later plans.
        small = small.unionByName(cut_lineage(
            members.where(F.col("apart").between(1, FEW)).select("tree", "node", "doc_id", shared.alias("block"))
            .select("tree", F.xxhash64("node", "block").alias("node"), "doc_id")))
        level += 1
        branched = members.where(F.col("apart") > FEW).join(sets.select("doc_id", "tokens"), "doc_id")
        nodes = cut_history(_shared(branched.select("tree", F.xxhash64("node", _next_node(level)).alias("node"), "doc_id")))
        small, large = small.unionByName(nodes.where(F.col("held") <= SMALL).select("tree", "node", "doc_id")), nodes.where(F.col("held") > SMALL)
    return small, links


def _typical(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent token at each place, over a few members of each node."""
    for table, edges in _whole_nodes(batches):
        nodes, all_tokens = table.column("node").to_numpy(), table.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        found = []
        for start, stop in zip(edges, edges[1:]):
            tokens = all_tokens[start:stop]
            most = (tokens[:, None] == tokens).sum(axis=1).argmax(axis=0)
            found.append(tokens[most, np.arange(TOKENS)])
        yield pa.RecordBatch.from_arrays([pa.array(nodes[edges[:-1]]), pa.array(found, pa.list_(pa.int32()))], ["node", "typical"])


def _link_to_typical(large: DataFrame, sets: DataFrame, docs: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Members of large nodes, each with whether it is linked to the most typical one and how many aren't; and new links."""
    order = Window.partitionBy("node").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROBED).withColumn("component_id", F.col("doc_id"))
    typical = _by_node(some.join(sets.select("doc_id", "tokens"), "doc_id"), "tokens").mapInArrow(_typical, "node long, typical array<int>")
    members = cut_lineage(large.join(typical, "node").join(sets.select("doc_id", "tokens"), "doc_id")
                          .select("tree", "node", "held", "doc_id", _agreed("tokens", "typical").alias("agreed")))
    pivots = members.groupBy("node").agg(F.min_by("doc_id", F.struct(-F.col("agreed"), "doc_id")).alias("pivot"))
    members = members.join(pivots, "node").withColumns({"a": F.least("doc_id", "pivot"), "b": F.greatest("doc_id", "pivot")})
    pairs = members.where((F.col("agreed") >= LEAST_AGREED) & (F.col("a") < F.col("b"))).select("a", "b").distinct()
    if known is not None:
        pairs = pairs.join(known, ["a", "b"], "left_anti")
    found = cut_lineage(confirmed(cut_lineage(pairs), docs))
    links = (found if known is None else found.unionByName(known)).withColumn("found", F.lit(True))
    members = members.join(links, ["a", "b"], "left").select(
        "tree", "node", "held", "doc_id", (F.col("found").isNotNull() | (F.col("a") == F.col("b"))).alias("linked"))
    members = cut_lineage(members)
    return members.join(members.groupBy("node").agg(F.count_if(~F.col("linked")).alias("apart")), "node"), found


def _shared(members: DataFrame) -> DataFrame:
    """Members of nodes that hold two documents or more, with the number held."""
    return members.join(members.groupBy("node").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "node")


def _whole_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole nodes, and where each begins and ends, from rows sorted by node."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        nodes = rest.column("node").to_numpy()
        edges = np.flatnonzero(nodes[1:] != nodes[:-1]) + 1
        if len(edges):
            yield rest.slice(0, edges[-1]), np.concatenate([[0], edges])
            rest = rest.slice(edges[-1])
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def _sketched_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Node, doc_id, component_id and marks of one node's members after the other's."""
    for table, edges in _whole_nodes(batches):
        docs, groups = table.column("doc_id").to_numpy(), table.column("component_id").to_numpy()
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, TOKENS)
        nodes = table.column("node").to_numpy()
        for start, stop in zip(edges, edges[1:]):
            yield nodes[start:stop], docs[start:stop], groups[start:stop], marks[start:stop]


def _alike(marks: np.ndarray, own: np.ndarray) -> np.ndarray:
    """In how many tokens each member agrees with one of them."""
    return np.count_nonzero(marks == own, axis=1)


def _forest(docs: np.ndarray, marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that connect the members through their most similar ones."""
    best, parent, waiting, at = np.zeros(len(docs), int), np.zeros(len(docs), int), np.ones(len(docs), bool), 0
    for _ in range(len(docs) - 1):
        waiting[at] = False
        agreed = _alike(marks, marks[at])
        closer = agreed > best
        best[closer], parent[closer] = agreed[closer], at
        at = int(np.where(waiting, best, -1).argmax())
        if best[at] >= LEAST_AGREED:
            yield docs[parent[at]], docs[at]


def _name_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, docs, _, marks in _sketched_nodes(batches):
        yield _pairs(list(_forest(docs, marks)))


def _pairs(pairs: list[tuple[int, int]] | np.ndarray) -> pa.RecordBatch:
    ends = np.sort(np.array(pairs, np.int64).reshape(-1, 2), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _still_apart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members that seem similar to one of another component in their node."""
    for nodes, docs, groups, marks in _sketched_nodes(batches):
        similar = np.array([((_alike(marks, own) >= LEAST_AGREED) & (groups != group)).any() for own, group in zip(marks, groups)])
        if similar.any():
            yield pa.RecordBatch.from_pydict({"node": nodes[similar], "doc_id": docs[similar], "component_id": groups[similar]})


def _compare_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of one node that belong to different components."""
    for table, edges in _whole_nodes(batches):
        for start, stop in zip(edges, edges[1:]):
            node = table.slice(start, stop - start)
            docs, groups = node.column("doc_id").to_numpy(), node.column("component_id").to_numpy()
            sets = list(shingle_sets(node.column("text").combine_chunks()))
            sizes = np.array([len(found) for found in sets])
            both = _overlaps(sets)
            linked = (100 * both >= PERCENT * (sizes[:, None] + sizes - both)) & (groups[:, None] < groups)
            yield _pairs(docs[np.argwhere(linked)])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    _, names, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners, shared = np.repeat(np.arange(len(sets)), [len(found) for found in sets]), counts[names] > 1
    names, owners, total = names[shared], owners[shared], np.zeros((len(sets), len(sets)))
    order = np.argsort(names, kind="stable")
    names, owners = np.unique(names[order], return_inverse=True)[1], owners[order]
    for at in range(0, names[-1] + 1 if len(names) else 0, 4096):
        first, last = np.searchsorted(names, [at, at + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owners[first:last], names[first:last] - at] = 1
        total += held @ held.T
    return total


def _by_node(members: DataFrame, *columns: str) -> DataFrame:
    return members.select("node", "doc_id", "component_id", *columns).repartition("node").sortWithinPartitions("node", "doc_id")


def remaining_links(nodes: DataFrame, sets: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) across components, from comparing full sets inside each node."""
    members = nodes.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    apart = members.groupBy("node").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    members = members.join(apart, "node", "left_semi").join(sets.select("doc_id", "marks"), "doc_id")
    similar = cut_lineage(_by_node(members, "marks").mapInArrow(_still_apart, "node long, doc_id long, component_id long"))
    ids = cut_lineage(similar.select("doc_id").distinct())
    texts = docs.join(sized(ids, ids.count()), "doc_id", "left_semi")
    return _by_node(similar.join(texts, "doc_id"), "text").mapInArrow(_compare_sets, "a long, b long").distinct()


def _confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text_a"):
        linked = []
        for left, right in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))):
            both = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(100 * both >= PERCENT * (len(left) + len(right) - both))
        yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    count = pairs.count()
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.join(sized(ids, 2 * count), "doc_id", "left_semi")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """doc_id and component_id, the smallest id reachable, for every end of ``links`` (a, b)."""
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id")))
    while True:
        seen = (both.join(labels, both.b == labels.doc_id).groupBy(F.col("a").alias("doc_id"))
                .agg(F.min("component_id").alias("seen")))
        nearer = labels.join(seen, "doc_id").select("doc_id", "component_id", F.least("component_id", "seen").alias("next"))
        # A label's own label is as good and often smaller, so paths halve each time.
        jump = labels.select(F.col("doc_id").alias("next"), F.col("component_id").alias("jumped"))
        moved = cut_history(nearer.join(jump, "next", "left")
                            .select("doc_id", "component_id", F.coalesce(F.least("next", "jumped"), "next").alias("next")))
        labels = moved.select("doc_id", F.col("next").alias("component_id"))
        if moved.where("next <> component_id").isEmpty():
            return labels


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of five-word shingles (A-Z lower-cased) overlap to 75 % or more;
    component_id is the smallest doc_id reachable over links, and that document is kept.  Null and empty texts
    are linked with nothing.  Rows without doc_id have no component and are kept; rows that share a doc_id
    are judged each by its own text.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_name string, tokens array<int>, marks binary"))
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Copies have the same set, so only the first document of each goes through the trees.
    first = cut_lineage(filled.groupBy("set_name").agg(F.min(F.struct("doc_id", "tokens", "marks")).alias("one"))
                        .select("set_name", "one.*"))
    sets = first.select("doc_id", "tokens", "marks")
    nodes, pivot_links = _tree_nodes(sets, docs)
    named = _by_node(nodes.where(F.col("tree") < FIRST_TREES).withColumn("component_id", F.col("doc_id"))
                     .join(sets.select("doc_id", "marks"), "doc_id"), "marks").mapInArrow(_name_links, "a long, b long")
    links = cut_lineage(confirmed(cut_lineage(named.distinct()), docs))
    links = links if pivot_links is None else links.union(pivot_links)
    more = cut_lineage(remaining_links(nodes, sets, components(links), docs))
    groups = components(links.union(more))

    named = first.select("set_name", "doc_id").join(groups, "doc_id", "left").select(
        "set_name", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("set_name")).alias("set_name"))
    component = F.coalesce("component_id", "doc_id")
    return found.join(named, "set_name", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id."""
    copies = group_near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document of the corpus belongs to."""
    return group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
