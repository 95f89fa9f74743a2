"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Every text becomes a weighted set of word shingles. Each shingle is a Poisson process whose
rate is its weight; the earliest arrival at each register names the register's shingle, so
two texts agree on a register with their probability Jaccard similarity. A text stops
drawing arrivals once all its registers are taken by earlier ones. Texts that agree on all
registers of a band are candidates, and a candidate link counts if the exact Jaccard
similarity of the two shingle sets reaches the threshold.

Equal texts are grouped first and stand as one text, so a group of copies of any size costs
one row. Inside a band's bucket all members are compared with a few pivots, not with each
other; members which that leaves in different classes meet again over their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.keysets import key_bits, marked, may_hold
from alphaweave.llm.pieces import tidy
from alphaweave.llm.store import row_key, spare_name, stored
from alphaweave.llm.words import Words, mix, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Texts of similarity 0.8 share a bucket of 18 bands of 4 registers in 99.99 % of cases.
BANDS, ROWS = 18, 4
#: Members of a bucket with which all others are compared.
PIVOTS = 4
#: Slots of the shingle counts that order a text's shingles by rarity.
SLOTS = 1 << 16
#: Preceding shingles by which a pair's later matches are told from its first.
EARLIER = 6
#: 64-bit words of a set's parity mask.
MASK_WORDS = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number by text.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    n, counts = len(words.hash), words.counts
    begins = np.cumsum(counts) - counts
    made = np.zeros(n, np.uint64)
    for k in range(width):
        # Words after the end of a short text count as absent.
        ahead = np.zeros(n, np.uint64)
        ahead[:max(n - k, 0)] = words.hash[k:]
        short = np.flatnonzero((counts > 0) & (counts <= k))
        ahead[begins[short]] = 0
        made = mix(made * _STEP + ahead)
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return made[np.repeat(begins, sizes) + step], sizes


def weighted(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text (32-bit hashes, ascending), their weights and numbers.

    A shingle that occurs ``n`` times weighs ``1 + ln(n)``.
    """
    keys = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(32), sizes)
    keys |= hashes >> np.uint64(32)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else \
        np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    found = keys[first]
    owners = (found >> np.uint64(32)).astype(np.int64)
    return (found.astype(np.uint32), (1 + np.log(times)).astype(np.float32),
            np.bincount(owners, minlength=len(sizes)))


def _keep_least(taken: np.ndarray, slot: np.ndarray, value: np.ndarray) -> None:
    """Lower ``taken[slot]`` to ``value`` where that is less; a slot may come several times."""
    while len(slot):
        less = np.flatnonzero(value < taken[slot])
        slot, value = slot[less], value[less]
        # Of several values for a slot any one stays; smaller ones try again.
        taken[slot] = value


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray,
                  registers: int) -> np.ndarray:
    """Signatures of weighted sets laid end to end; a row of zeros for an empty set."""
    taken = np.full(len(sizes) * registers, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    total = np.maximum(np.bincount(owner, weights, len(sizes)), 1e-9)
    until = registers * (np.log(registers) + 2) / total
    # The only element of a set takes all registers.
    single = sizes == 1
    open_sets = sizes > 1
    while open_sets.any():
        here = np.flatnonzero(open_sets[owner])
        who, element, rate = owner[here], elements[here].astype(np.uint64), weights[here]
        state, time = mix(element * _STEP + np.uint64(1)), np.zeros(len(here), np.float32)
        while len(who):
            draw = ((state >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) / (1 << 24)
            time = time - np.log(draw) / rate
            early = np.flatnonzero(time < until[who])
            who, element, rate, state, time = (
                x[early] for x in (who, element, rate, state, time))
            slot = who * registers + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(registers)
                                      >> np.uint64(32)).astype(np.int64)
            # Positive floats order like their bits: the earliest arrival keeps the register.
            _keep_least(taken, slot,
                        time.view(np.uint32).astype(np.uint64) << np.uint64(32) | element)
            state = mix(state + _STEP)
        # A set with a free register has seen too few arrivals: let it draw for longer.
        free = (taken == np.iinfo(np.uint64).max).reshape(-1, registers).any(axis=1)
        open_sets &= free
        until = until * 2
    out = taken.reshape(-1, registers).astype(np.uint32)
    out[sizes == 0] = 0
    out[single] = elements[single[owner]][:, None]
    return out


def parity_mask(elements: np.ndarray) -> np.ndarray:
    """Bits on which an odd number of ``elements`` fall, as 64-bit words."""
    bits = 64 * MASK_WORDS
    return np.packbits(np.bincount(elements % bits, minlength=bits) & 1).view(np.int64)


def bands_of(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers."""
    split = signatures.reshape(len(signatures), -1, rows).astype(np.uint64)
    key = np.arange(split.shape[1], dtype=np.uint64)[None, :] + np.uint64(1)
    for k in range(rows):
        key = mix(key * _STEP + split[:, :, k])
    return key.view(np.int64)


def _names(words: Words) -> np.ndarray:
    """Name of each text's word sequence: equal sequences have equal names."""
    ends = np.cumsum(words.counts)
    names = np.empty(len(ends), np.uint64)
    for i, (a, b) in enumerate(zip(ends - words.counts, ends)):
        # Texts without words are alike only if they are equal.
        part = words.hash[a:b] if b > a else words.data[words.text_ends[i]:words.text_ends[i + 1]]
        names[i] = xxhash.xxh3_64_intdigest(part.tobytes())
    return names.view(np.int64)


@tidy
def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name of the word sequence and band keys of each text."""
    for batch in batches:
        at = 0
        for words in words_of(batch.column(1)):
            n = len(words.counts)
            elements, weights, sizes = weighted(*shingles(words))
            bands = bands_of(prob_min_hash(elements, weights, sizes, BANDS * ROWS))
            held = np.where(sizes > 0, bands.shape[1], 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, n), batch.column(2).slice(at, n),
                 pa.array(_names(words)),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(held)).astype(np.int32),
                                          bands[sizes > 0].ravel())],
                ["node", "doc_id", "owner", "bands"])
            at += n


def _sets(members: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Shingle set of every word sequence named in ``members``: ``node`` and ``elements``."""
    # Of equal texts one is enough, and all others need not be split into words again.
    table = key_bits(sketches.join(members.withColumnRenamed("node", "owner"), "owner", "left_semi")
                     .groupBy("owner").agg(F.min("node").alias("node")).select("node"))

    @tidy
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            picked = may_hold(table.value, batch.column(1).to_numpy())
            for words in words_of(batch.column(0).filter(pa.array(picked))):
                names = _names(words)
                fresh = np.ones(len(names), bool)
                for i in range(len(names)):
                    fresh[i] = names[i] not in seen
                    seen.add(names[i])
                elements, _, sizes = weighted(*shingles(words))
                cuts = np.append(0, np.cumsum(4 * sizes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer(cuts), pa.py_buffer(elements.tobytes())])],
                    ["node", "elements"]).filter(pa.array(fresh))

    sets = docs.select("text", "node").mapInArrow(build, "node long, elements binary")
    return sets.join(members, "node", "left_semi").dropDuplicates(["node"])


def _similar(threshold: float):
    @tidy
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a = np.frombuffer(left[i].as_buffer(), np.uint32)
                b = np.frombuffer(right[i].as_buffer(), np.uint32)
                if min(len(a), len(b)) < threshold * max(len(a), len(b)):
                    continue
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = common >= threshold * (len(both) - common)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return check


def connected(links: DataFrame) -> DataFrame:
    """Classes of linked nodes: ``node`` and ``label`` for every node of ``links`` (a, b).

    Each round every node joins its neighbour of smallest hash and the links are drawn
    between the joined nodes, until none is left. A constant share of the nodes goes each
    round, so the rounds grow with the logarithm of the longest chain.
    """
    def order(c):
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))

    label = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                   .withColumn("label", F.col("node")), "labels")
    while links.take(1):
        ends = links.select("a", "b").union(links.select("b", "a"))
        parent = stored(ends.groupBy("a").agg(F.min(order("b")).alias("m")).select(
            F.col("a").alias("label"),
            F.least(F.col("m"), order("a"))["id"].alias("parent")), "parents")
        label = stored(label.join(parent, "label", "left").select(
            "node", F.coalesce("parent", "label").alias("label")), "labels")
        a = parent.select(F.col("label").alias("a"), F.col("parent").alias("pa"))
        b = parent.select(F.col("label").alias("b"), F.col("parent").alias("pb"))
        links = stored(links.join(a, "a").join(b, "b").where("pa <> pb").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    return label


def _split(members: DataFrame) -> DataFrame:
    """Rows of ``members`` (bucket, node, label) whose bucket holds more than one label."""
    mixed = members.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"))
    return members.join(mixed.where("x <> y").select("bucket"), "bucket")


def _pairs_by_rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of ``texts`` (node, elements, label) that have different labels and
    can reach the threshold.

    In any fixed order of the shingles, two such sets share one among the first
    ``(1 - threshold)`` of each. Ordered by how common they are, passages that many texts
    quote come last and bring no pairs. The counts, kept in a fixed number of slots, only
    steer the order: no pair depends on their being exact.

    Each set also carries a mask of parities: a bit tells whether an odd number of its shingles
    fall on it. Two masks differ in no more bits than the sets differ in shingles, so a pair
    whose masks differ too much cannot reach the threshold.
    """
    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), np.uint32) % SLOTS,
                                     minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    common = np.zeros(SLOTS, np.int64)
    for slot, n in texts.select("elements").mapInArrow(count, "slot long, n long").groupBy(
            "slot").agg(F.sum("n")).collect():
        common[slot] = n

    mask_columns = [f"mask_{k}" for k in range(MASK_WORDS)]

    @tidy
    def rarest(batches):
        for batch in batches:
            taken, held, masks = [np.zeros(0, np.uint32)], [], []
            for row in batch.column(2):
                found = np.frombuffer(row.as_buffer(), np.uint32)
                size = len(found) - int(np.ceil(threshold * len(found) - 1e-9)) + 1
                # The sets ascend, so a stable order breaks ties by hash.
                taken.append(found[np.argsort(common[found % SLOTS], kind="stable")[:size]])
                held.append(len(found))
                masks.append(parity_mask(found))
            sizes = np.array([len(x) for x in taken[1:]], np.int64)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
            flat = np.concatenate(taken)
            back = np.arange(1, EARLIER + 1)
            before = flat[np.maximum(np.arange(len(rows))[:, None] - back, 0)]
            none = (place[:, None] < back).ravel()
            mask = np.array(masks, np.int64).reshape(-1, MASK_WORDS)[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat.astype(np.int64)),
                 batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array(np.array(held, np.int64)[rows]),
                 pa.array(np.array(held, np.int64)[rows] - place),
                 pa.FixedSizeListArray.from_arrays(pa.array(
                     before.view(np.int32).ravel(), mask=none), EARLIER).cast(
                         pa.list_(pa.int32())),
                 *[pa.array(mask[:, k]) for k in range(MASK_WORDS)]],
                ["bucket", "node", "label", "size", "after", "earlier", *mask_columns])

    rare = stored(texts.select("node", "label", "elements").mapInArrow(
        rarest, "bucket long, node long, label long, size long, after long, "
                "earlier array<int>, " + ", ".join(f"{m} long" for m in mask_columns)), "rare")
    left = stored(_split(rare), "split")
    # A pair counts where it shares its first shingle: then no earlier ones agree, and no more
    # than those from there on (``after``) can.
    enough = threshold / (1 + threshold)
    apart = " + ".join(f"bit_count(l.{m} ^ r.{m})" for m in mask_columns)
    return stored(left.alias("l").join(left.alias("r"), "bucket").where(
        "l.node < r.node and l.label <> r.label and least(l.after, r.after) >= "
        f"{enough} * (l.size + r.size) - 1e-6 and "
        f"{apart} <= {1 - 2 * enough} * (l.size + r.size) + 1e-6 and "
        "not coalesce(arrays_overlap(l.earlier, r.earlier), false)").select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct(), "pairs")


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (smallest id of its class), ``row_key``, a
    hash of id and text, and ``label``, which names the class also where ids are missing.

    Documents are in one class if a chain of links joins them. Links are not counted: once a
    class is joined, its other pairs are never compared. A null text counts as empty;
    empty texts are copies of each other. Rows without id belong to classes but do not name
    them. Columns besides ``doc_id`` and ``text`` play no part.
    """
    docs = documents.select(row_key().alias("node"), F.coalesce("text", F.lit("")).alias("text"),
                            F.col("doc_id").cast("long"))
    sketches = stored(docs.mapInArrow(
        _sketches, "node long, doc_id long, owner long, bands array<long>"), "sketches")
    # Copies of a text are in the same buckets: each counts once.
    buckets = sketches.select(F.col("owner").alias("b"), F.explode("bands").alias("bucket")).distinct()
    picks = [F.min("b"), F.max("b"), *[
        F.min(F.struct(F.xxhash64("b", F.lit(i)), "b"))["b"] for i in range(PIVOTS - 2)]]
    pivots = buckets.groupBy("bucket").agg(F.array(*picks).alias("pivots")).where(
        "pivots[0] <> pivots[1]")
    shared = stored(buckets.join(pivots, "bucket"), "buckets")
    pairs = stored(shared.select("b", F.explode("pivots").alias("p")).where("b <> p").select(
        F.least("b", "p").alias("a"), F.greatest("b", "p").alias("b")).distinct(), "pairs")

    members = shared.select("b").distinct().withColumnRenamed("b", "node")
    sets = stored(_sets(stored(members, "members"), sketches, docs), "sets")
    links = _verified(pairs, sets, threshold)
    label = connected(links)

    # Members of a bucket that the pivots left in different classes may still be alike.
    named = shared.join(label.withColumnRenamed("node", "b"), "b", "left").select(
        "bucket", F.col("b").alias("node"), F.coalesce("label", "b").alias("label"))
    rest = sets.join(_split(named).select("node", "label").distinct(), "node")
    rest = _pairs_by_rare_shingles(stored(rest, "rest"), threshold)
    more = _verified(rest.join(pairs, ["a", "b"], "left_anti"), sets, threshold)
    label = connected(stored(links.union(more), "links"))

    found = stored(sketches.select("node", "doc_id", "owner").join(
        label.withColumnRenamed("node", "owner"), "owner", "left").withColumn(
        "label", F.coalesce("label", "owner")), "labelled")
    # Stored apart, the names leave the join free to split a class of very many copies.
    names = stored(found.groupBy("label").agg(F.min("doc_id").alias("class_id")), "names")
    return found.join(names, "label").select(
        "doc_id", "class_id", F.col("node").alias("row_key"), "label")


def without_near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one of smallest id.

    Rows keep all their columns. Of a class without ids any one row stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    classes = stored(near_duplicates(documents, threshold), "classes")
    key = spare_name(documents, "row_key")
    kept = stored(classes.groupBy("label").agg(first.alias(key)).select(key), "kept")
    times = classes.groupBy(F.col("row_key").alias(key)).agg(F.count("*").alias("times"))
    # Most rows stay as they are: only those that go or are repeated take part in a join.
    changed = stored(times.join(kept.withColumn("stays", F.lit(True)), key, "left").where(
        "stays is null or times > 1"), "changed")
    own = [F.col(f"`{c}`") for c in documents.columns]
    rows, may_change = marked(documents.select(*own, row_key().alias(key)), key, changed.select(key))
    single = rows.where(~F.col(may_change)).select(*own).union(
        rows.where(may_change).join(changed.select(key), key, "left_anti").select(*own))
    if not changed.where("stays").take(1):
        return single
    repeated = rows.where(may_change).join(changed.where("stays").select(key), key, "left_semi")
    return single.union(repeated.dropDuplicates([key]).select(*own))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("elements").alias("left_set"))
    right = sets.select(F.col("node").alias("b"), F.col("elements").alias("right_set"))
    return stored(pairs.join(left, "a").join(right, "b").select(
        "a", "b", "left_set", "right_set").mapInArrow(_similar(threshold), "a long, b long"),
        "verified")
