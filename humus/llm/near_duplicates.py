"""Classes of documents that are equal or nearly equal in their five-word shingles.

Similarity is the weighted Jaccard of two texts' shingle multisets. Signatures
follow BagMinHash: a shingle that occurs w times owns the weight levels 0..w-1;
levels are grouped in octaves [0,1), [1,2), [2,4), ..., and every octave sends
out the points of a Poisson process, each with an arrival time, a signature
component and a level. Points at levels the text does not reach are ignored. A
component keeps its earliest point, so two texts agree in a component with a
probability equal to their weighted Jaccard.

Texts that share a band of components are compared on their whole multisets,
unless links found before already put them into one class. Each bucket starts
with the text that shares most buckets with others: the original of many copies
is such a text, and one comparison with it settles each copy.

What is left are crowds of texts that are somewhat alike, for example by one long
common passage. They are dealt anew by their rarest shingles: of two texts with a
similarity of 0.8, the rarest fifth of each, and one more, share a shingle. The
rarest one that they share must leave enough shingles behind it for the overlap
that two texts of their sizes need. Texts whose own parts differ too much share
none so early and are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humus.llm.graph import connected_components
from humus.llm.storage import write_and_read
from humus.llm.words import CHUNK_BYTES, Words, mix, shingle_hashes, whole_runs, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4  # a pair at 0.8 shares no band with probability 0.0002
LEADER_GROWTH = 32
SLOTS = 1 << 20  # counters of shingles; those that share one count as equally common
MARKS = 4  # bits kept of each component
MOST_UNLIKE = 26  # of 64 components; a pair at 0.8 differs in more with probability 0.00002


def _shingle_weights(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of each row's distinct shingles."""
    hashes = shingle_hashes(words.hashes, SHINGLE_WORDS)
    whole = whole_runs(words.rows, SHINGLE_WORDS)
    row, hashes = words.row_of_word()[: len(hashes)][whole], hashes[whole]
    if not len(row):
        return row, hashes, row
    own = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    first = np.flatnonzero(np.concatenate([[True], own[order][1:] != own[order][:-1]]))
    return row[order][first], hashes[order][first], np.diff(np.append(first, len(order)))


def signatures(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A (rows, size) table of arrival times, and which rows have a shingle at all."""
    row, hashes, weight = _shingle_weights(words)
    n_rows = len(words.rows) - 1
    total = np.bincount(row, weight, n_rows)
    best = np.full((n_rows, size), np.inf)
    octaves = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 2))).astype(int) + 1, 1)
    entry = np.repeat(np.arange(len(row)), octaves)
    octave = np.arange(len(entry)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    width = np.where(octave > 1, 2.0 ** (octave - 1), 1.0)
    low = np.where(octave > 0, 2.0 ** (octave - 1), 0.0)
    row, weight = row[entry], weight[entry]
    seed = mix(hashes[entry] + octave.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    until = size * (np.log(size) + 3) / np.maximum(total, 1)
    open_rows = total > 0
    while open_rows.any():
        live = np.flatnonzero(open_rows[row])
        time, draw = np.zeros(len(live)), seed[live]
        while len(live):
            draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width[live]
            near = time <= until[row[live]]
            live, time, draw = live[near], time[near], draw[near]
            other = mix(draw ^ np.uint64(0xA0761D6478BD642F))
            component = (other & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            level = low[live] + (other >> np.uint64(32)).astype(float) * 2.0**-32 * width[live]
            real = np.floor(level) < weight[live]
            np.minimum.at(best.reshape(-1), row[live[real]] * size + component[real], time[real])
        open_rows &= np.isinf(best).any(axis=1)
        until = until * 2
    return best, total > 0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_hashes(batch.column(1)):
            n_rows = len(words.rows) - 1
            best, has = signatures(words, BANDS * ROWS)
            parts = best.view(np.uint64).reshape(n_rows * BANDS, ROWS)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), n_rows)
            for i in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + parts[:, i])
            bands = bands.reshape(n_rows, BANDS)[has].reshape(-1)
            at = np.concatenate([[0], np.cumsum(np.where(has, BANDS, 0))]).astype(np.int32)
            place = np.arange(len(words.hashes), dtype=np.uint64) - words.rows[:-1].astype(np.uint64)[words.row_of_word()]
            bits = mix(best.view(np.uint64))
            marks = np.stack([((bits >> np.uint64(k)) & np.uint64(1)) @ (np.uint64(1) << np.arange(BANDS * ROWS, dtype=np.uint64))
                              for k in range(MARKS)], axis=1).reshape(-1)
            digest = []
            for salt in (1, 1 << 40):
                sums = np.zeros(len(place) + 1, np.uint64)
                np.cumsum(mix(words.hashes + mix(place + np.uint64(salt))), out=sums[1:])
                digest.append((sums[words.rows[1:]] - sums[words.rows[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first_row, n_rows), pa.array(np.diff(words.rows)),
                 *map(pa.array, digest), pa.ListArray.from_arrays(pa.array(at), pa.array(bands.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(n_rows + 1, dtype=np.int32) * MARKS), pa.array(marks.view(np.int64)))],
                ["doc", "n_words", "digest_a", "digest_b", "bands", "marks"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle multisets overlap by at least SIMILARITY."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        sizes = [pc.binary_length(batch.column(x)).to_numpy() for x in ("lo_text", "hi_text")]
        chunk = np.cumsum(sizes[0].astype(np.int64) + sizes[1]) // CHUNK_BYTES
        starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])) if len(batch) else []
        for k, stop in zip(starts, [*starts[1:], len(batch)]):
            part = batch.slice(k, stop - k)
            n = len(part)
            sides = []
            for column in ("lo_text", "hi_text"):
                got = [(words.first_row + row, hashes, weight) for words in word_hashes(part.column(column))
                       for row, hashes, weight in [_shingle_weights(words)]]
                sides.append([np.concatenate(x) for x in zip(*got)])
            row, hashes, weight = (np.concatenate(x) for x in zip(*sides))
            order = np.lexsort((hashes, row))
            row, hashes, weight = row[order], hashes[order], weight[order]
            twice = (row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])
            common = np.bincount(row[1:][twice], np.minimum(weight[1:], weight[:-1])[twice], n)
            union = np.bincount(row, weight, n) - common
            keep[k: k + n] = (common >= SIMILARITY * union - 1e-9) & (union > 0)
        yield batch.select(["class", "leader"]).filter(pa.array(keep))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(class, leader): the classes whose texts among `pairs` (lo, hi, class, leader) are similar."""
    with_texts = (pairs.join(texts.select(F.col("doc").alias("lo"), F.col("text").alias("lo_text")), "lo")
                  .join(texts.select(F.col("doc").alias("hi"), F.col("text").alias("hi_text")), "hi"))
    return with_texts.select("class", "leader", "lo_text", "hi_text").mapInArrow(_verify, "class long, leader long")


def _overlap(sizes: Column) -> Column:
    """How many shingles two similar texts have in common at least, by the sum of their sizes."""
    return F.ceil(SIMILARITY / (1 + SIMILARITY) * sizes - 1e-9)


def _crowded(rows: DataFrame) -> DataFrame:
    """The rows of buckets that still hold texts of several classes.

    The shorter text of a pair has the shingle so early that an equally short one could be similar; buckets without
    such a text hold no pair.
    """
    mixed = rows.groupBy("band").agg(F.min("class").alias("lo"), F.max("class").alias("hi"), F.min(
        F.col("place") + _overlap(2 * F.col("size")) - F.col("size")).alias("late")).where("lo < hi AND late <= 0")
    return write_and_read(rows.join(mixed.select("band"), "band"), "near-duplicate-buckets")


def _renamed(rows: DataFrame, links: DataFrame) -> DataFrame:
    """`rows` with each class named by the smallest leader it is linked to, or the one that leader is linked to.

    Equal names always mean linked texts; not all linked texts get equal names.
    """
    leaders = links.select(F.col("leader").alias("class"), "leader")
    named = links.union(leaders).groupBy("class").agg(F.min("leader").alias("near"))
    further = named.select(F.col("class").alias("near"), F.col("near").alias("name"))
    return (rows.join(named.join(further, "near").select("class", "name"), "class", "left")
            .withColumn("class", F.coalesce("name", "class")).drop("name"))


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts the shingles of each slot occur."""
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for words in word_hashes(batch.column("text")):
            _, hashes, _ = _shingle_weights(words)
            total += np.bincount((hashes & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])


def rarest_shingles(words: Words, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and place of the rarest shingles of each row, as many as two similar texts need to share one.

    The w occurrences of a shingle count as w different ones, so that shared keys stand for common occurrences.
    """
    row, hashes, weight = _shingle_weights(words)
    entry = np.repeat(np.arange(len(row)), weight)
    again = np.arange(len(entry)) - np.repeat(np.cumsum(weight) - weight, weight)
    row, hashes = row[entry], hashes[entry]
    order = np.lexsort((again, hashes, common[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)], row))
    row, hashes, again = row[order], hashes[order], again[order].astype(np.uint64)
    size = np.bincount(row, minlength=len(words.rows) - 1)
    place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
    kept = place <= (size - np.ceil(SIMILARITY * size - 1e-9))[row]
    return row[kept], mix(hashes[kept] + again[kept] * np.uint64(0x9E3779B97F4A7C15)), place[kept]


def _dealt_by_rare_shingles(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of `rows` in buckets of those that share one of their rarest shingles."""
    counted = texts.mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.int32)
    common[counted.column("slot").to_numpy()] = np.minimum(counted.column("n").to_numpy(), 2**31 - 1)
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, classes = (batch.column(x).to_numpy() for x in ("doc", "class"))
            for words in word_hashes(batch.column("text")):
                row, key, place = rarest_shingles(words, shared.value)
                size = np.maximum(np.diff(words.rows) - SHINGLE_WORDS + 1, 0)[row]
                row = words.first_row + row
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[row]), pa.array(classes[row]), pa.array(key.view(np.int64)), pa.array(place), pa.array(size)],
                    ["doc", "class", "band", "place", "size"])

    left = write_and_read(rows.drop("band", "place").dropDuplicates(["doc", "digest"]), "near-duplicate-crowds")
    dealt = texts.join(left.select("doc", "class").distinct(), "doc").select("doc", "class", "text").mapInArrow(
        keys, "doc long, class long, band long, place long, size long")
    dealt = _crowded(write_and_read(dealt, "near-duplicate-shingles"))
    return write_and_read(dealt.drop("class").join(left, ["doc", "size"]), "near-duplicate-buckets")


def _texts_of(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of `texts` whose doc is in `docs`. Most others go before the shuffle: no doc in `docs` has their hash.

    At most SLOTS hashes are broadcast.
    """
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS))
    near = texts.join(F.broadcast(docs.select(slot.alias("slot")).distinct()), slot == F.col("slot"), "left_semi")
    return near.join(docs.select("doc").distinct(), "doc")


def _settle(rows: DataFrame, texts: DataFrame, leaders: int, compared: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare every bucket's texts with up to `leaders` of them: (pairs compared, links found, rows left).

    Pairs that have too few shingles from their common one on, or whose signatures differ in far more components
    than those of similar texts, are settled without their texts.
    """
    seat = F.pmod(F.xxhash64("doc", F.lit(leaders)), F.lit(leaders))
    chosen = rows.groupBy("band", seat.alias("seat")).agg(
        F.max(F.struct("known", (-F.col("doc")).alias("order"), "doc", "size", "class", "marks", "place")).alias("l"))
    chosen = write_and_read(chosen.select("band", F.col("l.doc").alias("leader"), F.col("l.size").alias("leader_size"),
                                          F.col("l.class").alias("leader_class"), F.col("l.place").alias("leader_place"),
                                          F.col("l.marks").alias("leader_marks")), "near-duplicate-leaders")
    unlike = reduce(Column.bitwiseOR, (F.col("marks")[k].bitwiseXOR(F.col("leader_marks")[k]) for k in range(MARKS)))
    needed = _overlap(F.col("size") + F.col("leader_size"))
    alike = (F.bit_count(unlike) <= MOST_UNLIKE) & (F.col("size") - F.col("place") >= needed) & (
        F.col("leader_size") - F.col("leader_place") >= needed)
    pairs = rows.join(chosen, "band").where((F.col("class") != F.col("leader_class")) & alike).groupBy(
        F.least("doc", "leader").alias("lo"), F.greatest("doc", "leader").alias("hi")).agg(
        F.min(F.struct("leader_class", "class")).alias("l"))
    if compared is not None:
        pairs = pairs.join(compared, ["lo", "hi"], "left_anti")
    pairs = write_and_read(pairs.select("lo", "hi", "l.class", F.col("l.leader_class").alias("leader")), "near-duplicate-pairs")
    found = write_and_read(_links(pairs, texts), "near-duplicate-links")
    led = chosen.select("band", F.col("leader").alias("doc"))
    return pairs.select("lo", "hi"), found, _crowded(_renamed(rows.join(led, ["band", "doc"], "left_anti"), found))


def linked_texts(reps: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) for every text of `reps` (doc, digest, size, bands, marks) that is linked to another.

    A component is named by its smallest text. Texts under one doc belong together.
    In each round every bucket names leaders. They are compared with the bucket's
    texts of other classes and then leave it. Buckets end when one class is left,
    so each pair of texts in a bucket is compared or already linked. The first round
    takes one leader for each band; later ones go by rare shingles, with more and more.
    """
    rows = _crowded(reps.select("doc", "digest", "size", F.col("doc").alias("class"), F.lit(0).alias("place"),
                                F.explode("bands").alias("band")))
    crowds = rows.groupBy("band").count()
    known = rows.join(crowds, "band").groupBy("doc").agg(F.sum("count").alias("known"))
    rows = write_and_read(rows.join(known, "doc").join(reps.select("doc", "digest", "marks"), ["doc", "digest"]),
                          "near-duplicate-buckets")
    if rows.isEmpty():
        return reps.select(F.col("doc").alias("node"), F.col("doc").alias("component")).limit(0)
    texts = write_and_read(_texts_of(rows, texts), "near-duplicate-texts")
    compared, links, rows = _settle(rows, texts, 1, None)
    if not rows.isEmpty():
        rows = _dealt_by_rare_shingles(rows, texts)
    leaders = 1
    while not rows.isEmpty():
        pairs, found, rows = _settle(rows, texts, leaders, compared)
        compared, links, leaders = compared.union(pairs), links.union(found), leaders * LEADER_GROWTH
    return connected_components(links.select(F.col("class").alias("lo"), F.col("leader").alias("hi")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every row: the smallest doc_id among the documents it is linked to.

    Texts of equal words are one text; others link at a weighted Jaccard of at
    least 0.8, and links chain. Texts without words, null texts and rows without
    doc_id stand alone. Texts of one to four words link only to equal ones.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    sketch = write_and_read(
        texts.mapInArrow(_sketch, "doc long, n_words long, digest_a long, digest_b long, bands array<long>, marks array<long>"),
        "near-duplicate-sketches")
    same = ["digest_a", "digest_b"]
    reps = (sketch.where("n_words > 0 AND doc IS NOT NULL").groupBy(*same)
            .agg(F.min("doc").alias("rep"), F.first("n_words").alias("n_words"), F.first("bands").alias("bands"),
                 F.first("marks").alias("marks")))
    reps = write_and_read(reps, "near-duplicate-texts")
    size = F.col("n_words") - SHINGLE_WORDS + 1
    classes = linked_texts(reps.select(
        F.col("rep").alias("doc"), F.col("digest_a").alias("digest"), size.alias("size"), "bands", "marks"), texts)
    named = reps.join(classes, reps.rep == classes.node, "left").select(
        *same, F.coalesce("component", "rep").alias("class_id"))
    own = sketch.select("doc", F.when(F.expr("n_words > 0 AND doc IS NOT NULL"), F.col("digest_a")).alias("digest_a"),
                        "digest_b")
    return own.join(named, same, "left").select(
        F.col("doc").alias("doc_id"), F.coalesce("class_id", "doc").alias("class_id"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each class, that of the smallest doc_id. Rows without doc_id all stay.

    Of repeated rows one stays; different texts under that doc_id all do.
    """
    classes = near_duplicate_classes(docs)
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.where("doc_id IS NULL").unionByName(named)
