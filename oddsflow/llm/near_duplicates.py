"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of five-word shingles.  Each of several independent trees
branches them by minwise tokens: a node picks two positions of the minwise
signature, and a document goes to the children named by its tokens there.
Similar documents keep meeting in the same nodes, others part.  Nodes that are
small enough are compared exhaustively; links are then confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.llm import wordhash as wh
from oddsflow.llm.common import components, read, stored, without_rejected

SHINGLE = 5
TOKENS = 96
TREES = 8
CHOSEN = 2
NODE_MOST = 4000
DEPTH_MOST = 10
SLACK = 0.13

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (2, TOKENS), dtype=np.uint64) * 2 + 1
_PLACES = np.random.Generator(np.random.PCG64(8)).integers(1, 2**63, SHINGLE, dtype=np.uint64) * 2 + 1


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, in runs of rows: the first row, all
    hashes in order of rows, and each row's bounds.  A text of fewer words is
    one shingle; one without words has none."""
    for first, data, bounds in wh.chunks(texts):
        starts, ends, at = wh.words(data, bounds, wh.NOT_SPACE)
        w = wh.hashes(data, starts, ends)
        rows = len(at) - 1
        n_words = np.diff(at)
        row = np.repeat(np.arange(rows), n_words)
        last = at[row + 1]
        total = np.zeros(len(w), np.uint64)
        padded = np.concatenate((w, np.zeros(SHINGLE, np.uint64)))
        here = np.arange(len(w))
        for k in range(SHINGLE):
            total += np.where(here + k < last, padded[k: k + len(w)] * _PLACES[k], np.uint64(0))
        whole = (here + SHINGLE <= last) | ((here == at[row]) & (n_words[row] < SHINGLE))
        row, total = row[whole], wh.mix(total[whole])
        cuts = np.searchsorted(row, np.arange(rows + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            total[a:b].sort()
        new = np.ones(len(total), bool)
        new[1:] = (total[1:] != total[:-1]) | (row[1:] != row[:-1])
        total, row = total[new], row[new]
        yield first, total, np.searchsorted(row, np.arange(rows + 1))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, sets, at in shingle_sets(batch.column(1)):
            n, size = len(at) - 1, np.diff(at)
            full = np.flatnonzero(size)
            tokens = np.zeros((n, TOKENS), np.uint32)
            digest = np.zeros((n, 2), np.uint64)
            if len(full):
                begins = at[:-1][full]
                for k in range(TOKENS):
                    low = np.minimum.reduceat(sets * _FACTORS[0, k] + _FACTORS[1, k], begins)
                    tokens[full, k] = (wh.mix(low) >> np.uint64(32)).astype(np.uint32)
                digest[full, 0] = np.add.reduceat(wh.mix(sets ^ _FACTORS[1, 0]), begins)
                digest[full, 1] = np.add.reduceat(wh.mix(sets ^ _FACTORS[1, 1]), begins)
            values = pa.array(tokens.view(np.int32).ravel())
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * TOKENS)
            codes = pa.array([c.tobytes() for c in tokens.astype(np.uint8)])
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, n), pa.array(size.astype(np.int64)), pa.array([d.tobytes() for d in digest]),
                 pa.ListArray.from_arrays(offsets, values), codes], ["doc_id", "n_shingles", "digest", "tokens", "codes"])


def _spanning(a: np.ndarray, b: np.ndarray, label: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """Of the links between rows ``a`` and ``b``, those that join two parts;
    ``label`` holds the parts of the rows from ``low`` to ``high`` so far."""
    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if label[x] != label[y]:
            part = label[low:high]
            part[part == label[y]] = label[x]
            kept.append((x, y))
    return kept


def _compare_nodes(least: float):
    """Per node (rows come sorted by node), links between documents whose
    signatures agree in at least ``least`` of their tokens; only links that
    join parts not yet connected are returned.  Tokens are compared by one byte
    each: equal tokens always agree, different ones in one case of 256."""

    def links(node: np.ndarray, doc: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        n, found = len(node), []
        label = np.arange(n)
        begin, end = np.searchsorted(node, node), np.searchsorted(node, node, side="right")
        rows = np.arange(n)
        step = 1
        while True:
            rows = rows[rows + step < end[rows]]
            if not len(rows):
                break
            open_rows = rows[label[rows] != label[rows + step]]
            for at in range(0, len(open_rows), 20_000):
                x = open_rows[at: at + 20_000]
                x = x[(codes[x] == codes[x + step]).sum(1) >= least * TOKENS]
                for i in x.tolist():
                    found += _spanning(np.array([i]), np.array([i + step]), label, begin[i], end[i])
            step += 1
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: tuple | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = (batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                   np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, TOKENS))
            if rest is not None:
                now = tuple(np.concatenate(x) for x in zip(rest, now, strict=True))
            cut = int(np.searchsorted(now[0], now[0][-1]))  # the last node may go on in the next batch
            if cut:
                yield links(*(x[:cut] for x in now))
            rest = tuple(x[cut:] for x in now)
        if rest is not None:
            yield links(*rest)

    return run


def candidate_links(sketches: DataFrame, threshold: float, trees: int = TREES, node_most: int = NODE_MOST) -> DataFrame:
    """Links ``(a, b)`` that connect documents with similar signatures.

    Nodes of up to ``node_most`` documents are compared whole; larger ones branch
    again.  What still is large at the greatest depth are documents almost equal
    to each other: they are cut into blocks that share the node's smallest
    document, which links them."""
    spark = sketches.sparkSession
    here = sketches.select("doc_id", "tokens", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("node"))
    leaves = []
    for depth in range(DEPTH_MOST + 1):
        child = F.explode(F.transform(F.sequence(F.lit(1), F.lit(CHOSEN)), lambda j: F.xxhash64(
            "node", j, F.element_at("tokens", (F.pmod(F.xxhash64(F.lit(depth), "node", j), F.lit(TOKENS)) + 1).cast("int")))))
        members = stored(here.select("doc_id", child.alias("node")).distinct(), "nodes")
        sizes = members.groupBy(F.col("node").alias("of")).agg(F.count("*").alias("n"), F.min("doc_id").alias("hub"))
        sized = members.join(sizes.where("n > 1"), F.col("node") == F.col("of"))
        leaves.append(sized.where(F.col("n") <= node_most).select("node", "doc_id"))
        large = sized.where(F.col("n") > node_most)
        if depth == DEPTH_MOST:
            block = F.pmod(F.xxhash64("doc_id", "node"), F.ceil(F.col("n") / node_most))
            blocks = F.when(F.col("doc_id") == F.col("hub"), F.sequence(
                F.lit(0).cast("long"), F.ceil(F.col("n") / node_most) - 1)).otherwise(F.array(block))
            leaves.append(large.select("node", "doc_id", F.explode(blocks).alias("block")).select(
                F.xxhash64("node", "block", F.lit("block")).alias("node"), "doc_id"))
        elif large.isEmpty():
            break
        here = large.select("node", F.col("doc_id").alias("member")).join(
            sketches.select("doc_id", "tokens").hint("merge"), F.col("member") == F.col("doc_id")).select("doc_id", "tokens", "node")
    leaf = leaves[0]
    for more in leaves[1:]:
        leaf = leaf.unionByName(more)
    rows = leaf.withColumnRenamed("doc_id", "member").join(
        sketches.select("doc_id", "codes").hint("merge"), F.col("member") == F.col("doc_id")).select("node", "doc_id", "codes")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "node").sortWithinPartitions("node").mapInArrow(
        _compare_nodes(threshold - SLACK), "a long, b long").distinct()


def _confirm(threshold: float):
    """Links on full sets between the rows that ask and all rows of the task,
    as few as connect them; rows of one class count as connected."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [s for _, s, at in shingle_sets(pa.array(rows["text"])) for s in np.split(s, at[1:-1])]
        ids = rows["doc_id"].to_numpy()
        size = np.array([len(s) for s in sets])
        _, code = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), size)
        order = np.argsort(code, kind="stable")
        posted, at = owner[order], np.searchsorted(code[order], np.arange(code.max() + 2))
        ends = np.cumsum(size)
        label, found = np.unique(rows["class"].to_numpy(), return_inverse=True)[1], []
        for i in np.flatnonzero(rows["asks"].to_numpy()):
            if (label == label[i]).all():
                break
            own = code[ends[i] - size[i]: ends[i]]
            lengths = at[own + 1] - at[own]
            own = own[lengths > 1]
            if not len(own):
                continue
            common = np.bincount(np.concatenate([posted[at[c]: at[c + 1]] for c in own]), minlength=len(sets))
            # Words that only this set has count in no intersection.
            linked = 100 * common >= round(100 * threshold) * (size + size[i] - common)
            hits = np.flatnonzero(linked & (label != label[i]))
            found += _spanning(np.full(len(hits), i), hits, label, 0, len(sets))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return run


def confirmed_links(texts: DataFrame, groups: DataFrame, threshold: float, block_most: int) -> DataFrame:
    """Links on full sets that connect the documents of each candidate group.

    ``groups`` has ``node`` and ``component``.  A group of more than
    ``block_most`` documents is cut into blocks.  First every block is compared
    within itself and with some documents that all blocks of the group share, so
    that a group of near copies becomes one class.  Then only documents outside
    the group's largest class are compared with every block.  Two documents
    stay uncompared only if they are connected already."""
    sizes = groups.groupBy(F.col("component").alias("of")).agg(F.ceil(F.count("*") / block_most).cast("int").alias("blocks"))
    members = stored(groups.join(sizes, F.col("component") == F.col("of")).select(
        "node", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")), "blocks")

    def compared(parts: DataFrame) -> DataFrame:
        return stored(
            texts.hint("merge").join(parts, F.col("doc_id") == F.col("node"))
            .select("doc_id", "text", "class", "asks", "component", "one", "two")
            .groupBy("component", "one", "two").applyInPandas(_confirm(threshold), "a long, b long"), "confirmed")

    def numbers(n: str):
        return F.sequence(F.lit(0), F.col(n) - 1)

    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("shared")), 30 * F.col("blocks")) == 0)
    links = compared(members.select(
        "node", "component", F.col("node").alias("class"), F.lit(True).alias("asks"),
        F.explode(F.when(shared, numbers("blocks")).otherwise(F.array("block"))).alias("one"), F.lit(0).alias("two")))
    cut = members.where("blocks > 1")
    if cut.isEmpty():
        return links
    joined = components(links).select(F.col("node").alias("linked"), F.col("component").alias("least"))
    classed = stored(cut.join(joined, F.col("node") == F.col("linked"), "left").select(
        "node", "component", "blocks", "block", F.coalesce("least", "node").alias("class")), "classes")
    largest = classed.groupBy("component", "class").agg(F.count("*").alias("n")).groupBy(F.col("component").alias("of")).agg(
        F.max(F.struct("n", "class")).alias("top"), F.sum("n").alias("all"))
    largest = largest.select("of", F.col("top.class").alias("largest"), F.ceil(
        (F.col("all") - F.col("top.n")) / block_most).cast("int").alias("rests")).where("rests > 0")
    open_groups = classed.join(largest, F.col("component") == F.col("of"))
    asking = open_groups.where("class <> largest").select(
        "node", "component", "class", F.lit(True).alias("asks"), F.explode(numbers("blocks")).alias("one"),
        F.pmod(F.xxhash64("node", F.lit("rest")), F.col("rests")).cast("int").alias("two"))
    asked = open_groups.select(
        "node", "component", "class", F.lit(False).alias("asks"), F.col("block").alias("one"),
        F.explode(numbers("rests")).alias("two"))
    return links.unionByName(compared(asking.unionByName(asked)))


def near_duplicates(docs: DataFrame, threshold: float = 0.75, block_most: int = 1500) -> DataFrame:
    """Groups of documents whose shingle sets are similar (Jaccard index of
    ``threshold`` or more), directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id, kept``: the size of the set, the smallest
    ``doc_id`` reachable over links, and whether that is the document itself.

    Documents with equal sets are joined by a digest first and go on as one, so
    thousands of copies cost one comparison.  Candidates that hang together are
    confirmed in one task with their full sets, up to ``block_most`` documents;
    ``confirmed_links`` says how larger groups are cut.  NULL texts and texts without words have no shingles and are
    linked with nothing; an empty table gives no rows.  Candidates grow with the
    documents, so they are joined by sorting at every size, never broadcast."""
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest binary, tokens array<int>, codes binary"), "sketches")
    firsts = sketches.where("n_shingles > 0").groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first_id"))
    of_first = stored(sketches.select("doc_id", "n_shingles", "digest").join(
        firsts, F.col("digest") == F.col("same"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("first_id")),
        "firsts")
    distinct = of_first.where("doc_id = first_id and n_shingles > 0").select(F.col("doc_id").alias("own"))
    distinct = stored(sketches.select("doc_id", "tokens", "codes").join(distinct, F.col("doc_id") == F.col("own"), "left_semi"),
                      "distinct")
    groups = stored(components(candidate_links(distinct, threshold)), "candidates")
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    linked = components(confirmed_links(texts, groups, threshold, block_most))
    return of_first.join(linked, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component", "first_id")).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read(spark, tables_root, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.
    Documents without an id stay."""
    return without_rejected(docs, near_duplicates(docs).select("doc_id", F.col("kept").alias("good")))
