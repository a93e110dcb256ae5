"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles, A-Z lower-cased.  One hash per
shingle fills all bins of the signature (one-permutation hashing); an empty bin borrows
from a bin that a fixed random order picks for it (optimal densification).  Signatures
are cut into bands, and documents that agree on a band share a bucket.  Buckets give
star-shaped candidate edges, from every member to two centres, so a bucket of n documents
gives fewer than 2n pairs.  One centre is the member with the smallest id.  The other meets
the most documents over all its buckets: the original of a family of edited copies, which
are often like the original but not like each other.  Candidates are confirmed on the full
sets, and confirmed links are joined into components.  Buckets still split between
components then get their next centres, until a pass over all of them finds no new link.

That leaves documents which are like each other but like no centre, as among many documents
of one template.  All members of buckets still split are therefore divided anew by their
rarest shingles.  Two sets as alike as asked must share one of these (prefix filtering), so
comparing the pairs that do, and are in different components, misses none.

Documents with equal sets are folded into one node first: thousands of copies cost as
much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from symptomix.functions.frames import write_parquet
from symptomix.llm.words import MULTIPLIER, mixed, phrase_hashes, word_hashes
from symptomix.session import new_run_dir

WORDS = 5
BANDS, ROWS = 21, 6
BINS = BANDS * ROWS
# For each bin, the order in which it looks for a filled bin when it is empty.
BORROW = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
# Counters for how common shingles are; a shingle's counter is given by its highest bits.
COUNTER_BITS = 20
EDGES = np.array([(b << 64) // BINS for b in range(BINS)], np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than five words is one shingle."""
    words = word_hashes((text or "").encode().lower().split())
    if len(words) < WORDS:
        return phrase_hashes(words, len(words)) + np.uint64(len(words)) if len(words) else words
    return np.unique(phrase_hashes(words, WORDS))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band.  A bin is a range of hashes, its value the smallest."""
    first = np.searchsorted(shingles, EDGES)
    filled = np.append(first[1:], len(shingles)) > first
    signature = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = BORROW[empty]
        signature[empty] = signature[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = keys * MULTIPLIER + column
    return mixed(keys).view(np.int64)


def describe(texts: pd.Series) -> pd.DataFrame:
    """n_shingles, a 128-bit digest of the set, and the bucket keys of each text."""
    rows = []
    for text in texts:
        shingles = shingle_set(text)
        rows.append((len(shingles), xxh3_128_hexdigest(shingles.tobytes()), band_keys(shingles))
                    if len(shingles) else (0, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])


def similar(percent: int):
    """A column function: do two texts share at least ``percent`` % of their joint shingles?"""

    def compare(texts: pd.Series, centres: pd.Series) -> pd.Series:
        found, last, centre = [], None, None
        for text, other in zip(texts, centres):
            if other != last:  # rows come sorted by centre
                last, centre = other, shingle_set(other)
            own = shingle_set(text)
            at = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
            common = int((centre[at] == own).sum())
            found.append(100 * common >= percent * (len(own) + len(centre) - common))
        return pd.Series(found, dtype=bool)

    return F.pandas_udf(compare, "boolean")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (node, centre) whose texts are alike, as links (a, b)."""
    return (pairs.join(texts.select(F.col("doc_id").alias("node"), F.col("text").alias("node_text")), "node")
            .join(texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")), "centre")
            .where(similar(percent)("node_text", "centre_text")).select(F.col("node").alias("a"), F.col("centre").alias("b")))


def counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counters(texts: DataFrame) -> np.ndarray:
    """How many texts hold the shingles of each counter."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, counter_of(shingle_set(text)), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    found = texts.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(1 << COUNTER_BITS, np.int64)
    counters[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counters


def rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text: the columns of ``texts`` but text, n, place, shingle.

    There are so many that an equally large or smaller text without any of them among its own
    can't be alike.  The counters only make the order good; any fixed order gives all pairs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shingle_counters(texts))

    def rarest(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            shingles = shingle_set(text)
            n = len(shingles)
            order = np.argsort(shared.value[counter_of(shingles)], kind="stable")
            rows.append((n, shingles[order[:n - -(-percent * n // 100) + 1]].view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "shingles"])

    about = F.pandas_udf(rarest, "n long, shingles array<long>")
    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, about("text").alias("s")).select(*others, "s.n", F.posexplode("s.shingles").alias("place", "shingle"))


def pairs_by_rare_shingles(members: DataFrame, texts: DataFrame, percent: int, run_dir: str) -> DataFrame:
    """All pairs (node, centre) of different groups that can be alike, given columns node, node_group.

    The smaller set of a pair needs fewer of its shingles (``leads``).  Of a shingle's largest
    group no two members are joined, so a large family costs no more than its size.
    """
    left = write_parquet(members.select("node", "node_group").distinct(), f"{run_dir}/left").join(texts.withColumnRenamed("doc_id", "node"), "node")
    rare = write_parquet(rarest_shingles(left, percent), f"{run_dir}/rare_shingles")
    leads = (100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n")
    groups = rare.groupBy("shingle", "node_group").agg(F.count("*").alias("size"), F.max(leads).alias("leads"))
    split = (groups.groupBy("shingle").agg(F.max_by("node_group", F.struct("size", "node_group")).alias("largest"), F.count("*").alias("groups"), F.max("leads").alias("led"))
             .where("groups > 1 and led").select("shingle", "largest"))
    rare = write_parquet(rare.join(split, "shingle").select("shingle", "node", "node_group", "n", "place", leads.alias("leads"), (F.col("node_group") == F.col("largest")).alias("in_largest")),
                         f"{run_dir}/split_shingles")
    a, b = rare.where("leads").alias("a"), rare.alias("b")
    alike = F.expr(f"""a.shingle = b.shingle and a.node_group <> b.node_group and (a.n < b.n or a.n = b.n and a.node < b.node)
        and 100 * a.n >= {percent} * b.n and {100 + percent} * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n)""")
    pairs = a.where("not in_largest").join(b, alike).select("a.node", F.col("b.node").alias("centre")).union(
        a.where("in_largest").join(b.where("not in_largest"), alike).select("a.node", F.col("b.node").alias("centre")))
    return pairs.distinct()


def components(links: DataFrame, run_dir: str) -> DataFrame:
    """Map every linked node to the smallest node it can reach: columns node, root.

    Alternates two star steps until nothing changes: first neighbours above a node move to
    its smallest neighbour, then neighbours below it do.  The number of edges never grows,
    and the smallest neighbour is a pre-aggregated minimum, so a node with very many links
    is no bottleneck.  Each pass is written to ``run_dir``, which cuts the lineage.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    before, step = None, 0
    while True:
        both = edges.union(edges.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        up = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(low, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = write_parquet(down.union(low).distinct(), f"{run_dir}/links_{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before, step = now, step + 1


def bucket_members(nodes: DataFrame, run_dir: str) -> DataFrame:
    """Nodes that share a bucket: bucket, node, meetings, node_group, tried.

    ``meetings`` adds up the sizes of a node's buckets; nodes alone in all buckets are left out.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = write_parquet(members.join(sizes, "bucket"), f"{run_dir}/shared_buckets")
    meetings = shared.groupBy("node").agg(F.sum("size").alias("meetings"))
    return write_parquet(
        shared.join(meetings, "node").select("bucket", "node", "meetings", F.col("node").alias("node_group"), F.lit(False).alias("tried")),
        f"{run_dir}/members")


def rows_likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``, and a few others whose hashed doc_id is.

    No text moves for this: a bitmap of hashed ids, 4 KB for every 32,768 positions and 2 MB at
    most, is broadcast to the scan.
    """
    position = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24)) + 1
    bitmaps = ids.groupBy(F.bitmap_bucket_number(position).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(position) == F.col("part")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return likely.select(*rows.columns)


def linked_groups(nodes: DataFrame, texts: DataFrame, percent: int, run_dir: str) -> DataFrame:
    """Confirm links from bucket members to centres, pass by pass: columns node, root.

    Only texts that share a bucket are ever compared, so these are set apart once, and only they
    move with the pairs.  Pairs are written before their texts are fetched: Spark then knows how few
    they are, and brings them to the texts where it can.  Between passes a group is held as one link per member to its root.
    """
    members, step = bucket_members(nodes, run_dir), 0
    crowd = members.select(F.col("node").alias("doc_id")).distinct()
    texts = write_parquet(rows_likely_among(texts, crowd), f"{run_dir}/crowd")
    roots = nodes.select("node", F.col("node").alias("root")).where("false")
    while True:
        member = F.struct(F.col("node").alias("centre"), F.col("node_group").alias("centre_group"))
        centres = members.where("not tried").groupBy("bucket").agg(
            F.array_distinct(F.array(F.max_by(member, F.struct("meetings", "node")), F.min(member))).alias("centres"))
        compared = members.join(centres, "bucket")
        pairs = (compared.select("node", "node_group", F.inline("centres"))
                 .where("node_group <> centre_group").select("node", "centre").distinct())
        pairs = write_parquet(pairs, f"{run_dir}/pairs_{step}")
        found = write_parquet(confirmed(pairs, texts, percent), f"{run_dir}/found_{step}")
        if found.isEmpty():
            break
        roots = components(found.union(roots), f"{run_dir}/components_{step}")
        grouped = (compared.join(roots, "node", "left")
                   .select("bucket", "node", "meetings", F.coalesce("root", "node").alias("node_group"),
                           (F.col("tried") | F.array_contains("centres.centre", F.col("node"))).alias("tried")))
        split = (grouped.groupBy("bucket").agg(F.min("node_group").alias("low"), F.max("node_group").alias("high"))
                 .where("low < high").select("bucket"))
        members = write_parquet(grouped.join(split, "bucket", "left_semi"), f"{run_dir}/members_{step}")
        step += 1
    pairs = write_parquet(pairs_by_rare_shingles(members, texts, percent, run_dir), f"{run_dir}/pairs_last")
    found = write_parquet(confirmed(pairs, texts, percent), f"{run_dir}/found_last")
    return roots if found.isEmpty() else components(found.union(roots), f"{run_dir}/components_last")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * common shingles >= percent * joint shingles, and
    component_id is the smallest doc_id reachable over links.  Documents without words are
    linked with nothing.  Only ``doc_id`` (long) and ``text`` are read.  Doc_ids are taken as
    unique; exactly repeated rows share their component.
    """
    run_dir = new_run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select("doc_id", "text")
    about = F.pandas_udf(describe, "n_shingles long, set_key string, bands array<long>")
    sets = write_parquet(texts.select("doc_id", about("text").alias("s")).select("doc_id", "s.*"), f"{run_dir}/sets")

    nodes = write_parquet(
        sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")),
        f"{run_dir}/nodes")
    roots = linked_groups(nodes, texts, percent, run_dir)
    groups = nodes.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("group_id"))
    return (sets.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The first document of every component, with all its columns."""
    kept = near_duplicates(docs, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
