"""Passages that stand in an earlier document, found with suffix arrays by difference cover.

A passage is a fixed number of bytes. Sorting all suffixes of a corpus would bring equal
passages together; here only text that may repeat is sorted, in parts that need no others:

1. Each passage has an anchor, the smallest hash of short runs of bytes in it. Equal passages
   have equal anchors, so anchors of a single document can't belong to a repeated passage.
2. The passages around each other anchor form a context. Equal contexts are kept once, with
   their first document, and contexts are dealt out by anchor: equal passages meet.
3. In each part, a difference-cover suffix array sorts all suffixes of its contexts. Equal
   passages are neighbours there, and their earliest document is known.

Where a passage of many documents ends, each goes on in its own way, so one anchor can have as many
contexts as there are documents. Parts with such an anchor aren't sorted in one task: Spark
aggregates the first document of each of their passages by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from civitas.llm.staging import staged
from civitas.llm.texts import BASE, TextGroup, _INVERSE, _byte_values, mix, powers, span_hashes, text_groups
from civitas.sources.tables import read_table

PASSAGE = 50
#: Bytes that are hashed for an anchor.
RUN = 20
#: Anchors that a task compares among themselves before it asks other tasks about the rest.
ANCHORS_AT_ONCE = 500_000
#: Bytes that name a text in questions about anchors. Texts that share a name get each other's answers, too, which does no harm.
NAME_BYTES = 5
#: Contexts that any part may have beyond twice the mean before its passages are dealt out one by one.
ROOM = 200


def _codes(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Numbers in the order of the triples (a, b, c)."""
    if max(a.max(), b.max(), c.max()) < 1 << 21:
        return (a << 42) | (b << 21) | c
    return (np.unique((a << 32) | b, return_inverse=True)[1] << 32) | c


def _order(codes: np.ndarray) -> np.ndarray:
    """The places of ``codes``, not negative, in their order; sorts numbers instead of places where both fit in one."""
    places = int(len(codes)).bit_length()
    if int(codes.max(initial=0)).bit_length() + places > 63:
        return np.argsort(codes)
    return np.sort((codes << places) | np.arange(len(codes))) & ((1 << places) - 1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text``, positive 64-bit numbers, in order of the suffixes.

    Suffixes whose start isn't a multiple of three are sorted by names for their first three
    symbols, and by recursion on the string of names where those repeat. Each other suffix is
    a symbol before a sorted one, which sorts it, too, and lets the two lists be merged.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text, [0, 0, 0]])
    # Where n is one above a multiple of three, the empty suffix parts the two halves of the names.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    codes = _codes(padded[sample], padded[sample + 1], padded[sample + 2])
    order = _order(codes)
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[1], np.diff(codes[order]) != 0]))
    sample = sample[order if names[order[-1]] == len(sample) else suffix_array(names)]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]
    rest = np.arange(0, n, 3)
    width = int(rank.max()).bit_length()
    before = (padded[rest] << width) | rank[rest + 1]
    order = _order(before)
    rest, before = rest[order], before[order]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    smaller = np.searchsorted((padded[ones] << width) | rank[ones + 1], before)
    both = np.concatenate([rest, twos])
    codes = _codes(padded[both], padded[both + 1], rank[both + 2])
    smaller += np.searchsorted(codes[len(rest) :], codes[: len(rest)])
    result = np.full(n, -1)
    result[np.arange(len(rest)) + smaller] = rest
    result[result < 0] = sample
    return result


def anchors(group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of each text: hash, row, place, first passage with this anchor, and number of such passages."""
    none = np.empty(0, np.int64)
    n = len(group.data) - PASSAGE + 1
    if n <= 0:
        return none.view(np.uint64), none, none, none, none
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values(False)[group.data] * powers(BASE, len(group.data)))])
    hashes = mix((sums[RUN:] - sums[:-RUN]) * powers(_INVERSE, len(sums) - RUN))
    # Half of the hash, and the place: the smallest one tells where the anchor is.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, covered = PASSAGE - RUN + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    inside = np.ones(n, bool)
    for start, end in zip(group.bounds[:-1].tolist(), group.bounds[1:].tolist()):
        inside[max(start, end - PASSAGE + 1) : end] = False
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= (least[1:] != least[:-1]) | ~inside[1:]
    first = np.flatnonzero(new)
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return hashes[place], np.searchsorted(group.bounds, first, "right") - 1, place, first, np.flatnonzero(last) - first + 1


def _sides(group: TextGroup, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each anchor with bytes before it and with bytes after it, 0 where the text has too few.

    A passage holds an anchor and as many bytes on one side of it, so a repeated one repeats one of these.
    """
    more = (PASSAGE - RUN) // 2
    sides = []
    for start, end in ((place - more, place + RUN), (place, place + RUN + more)):
        inside = (start >= group.bounds[row]) & (end <= group.bounds[row + 1])
        hashes = np.zeros(len(place), np.uint64)
        hashes[inside] = span_hashes(group.data, start[inside], end[inside], False) | np.uint64(1 << 32)
        sides.append(hashes)
    return sides[0], sides[1]


def _ask(hashes: np.ndarray, texts: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """What a task knows of its anchors: those in two texts, by text, and a question about each other one, by part.

    Each anchor is named once in its part, whatever number of texts has it, so no part gets all
    places of a common one. Those known to be shared are named for others' sake, without a text.
    """
    order = np.lexsort((texts, hashes))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    hashes, texts = hashes[new], texts[new]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    n = np.diff(np.append(first, len(hashes)))
    shared = np.repeat(n > 1, n)
    known = texts[shared]
    yield _packed(known, -1 - known % parts, hashes[shared], known)
    asked = np.where(n > 1, 0, texts[first])
    order = np.argsort(asked)
    part = (hashes[first][order] % np.uint64(parts)).astype(np.int64)
    yield _packed(part, part, hashes[first][order], asked[order])


def _packed(keys: np.ndarray, groups: np.ndarray, hashes: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """A row for each key with its group and, in their given order, its hashes, shortened to 32 bits, and the names of its texts."""
    order = np.argsort(keys, kind="stable")
    keys, short = keys[order], (hashes[order] >> np.uint64(32)).astype(np.uint32)
    names = texts[order].astype("<i8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(keys))
    pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(groups[order][starts]), pack(short), pack(names)], ["part", "hashes", "texts"])


def _anchor_rows(parts: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for group in text_groups(batch.column("text")):
                _, row, place, _, _ = anchors(group)
                hashes, row = np.concatenate(_sides(group, row, place)), np.concatenate([row, row])
                held.append((hashes[hashes > 0], kinds[group.first + row[hashes > 0]]))
                size += len(row)
                if size > ANCHORS_AT_ONCE:
                    yield from _ask(*(np.concatenate(x) for x in zip(*held)), parts)
                    held, size = [], 0
        if size:
            yield from _ask(*(np.concatenate(x) for x in zip(*held)), parts)

    return rows


def _answer(table: pa.Table) -> pa.Table:
    """The shared anchors of each text: those named by two tasks, or what one task knew already."""
    join = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
    names = join("texts", np.uint8).reshape(-1, NAME_BYTES)
    hashes, texts = join("hashes", np.uint32), np.pad(names, ((0, 0), (0, 8 - NAME_BYTES))).view("<i8").ravel()
    if table["part"][0].as_py() >= 0:
        order = np.argsort(hashes, kind="stable")
        hashes, texts = hashes[order], texts[order]
        same = hashes[1:] == hashes[:-1]
        answered = (np.concatenate([[False], same]) | np.concatenate([same, [False]])) & (texts != 0)
        hashes, texts = hashes[answered], texts[answered]
    rows = _packed(texts, texts, hashes.astype(np.uint64) << np.uint64(32), texts)
    return pa.table({"name": rows["part"], "hashes": rows["hashes"]})


def _contexts(parts: int):
    """Where the contexts of shared anchors stand and, once for each batch and context, its first document, its part and its bytes.

    An anchor's contexts all go to one of ``parts``. Rows with bytes don't name their context: its name is their hash.
    """
    return lambda batches: chain.from_iterable(_contexts_of(batch, parts) for batch in batches)


def _contexts_of(batch: pa.RecordBatch, parts: int) -> Iterator[pa.RecordBatch]:
    names = ["kind", "doc_id", "start", "content", "first", "part", "context"]
    if len(batch):
        known, kinds, ids = batch.column("hashes"), batch.column("kind").to_numpy(), batch.column("doc_id").to_numpy()
        held = []
        for group in text_groups(pa.array(_texts(batch), pa.binary())):
            hashes, row, place, first, n = anchors(group)
            shared = [np.frombuffer(b"".join(known[group.first + i].as_py()), np.uint32).astype(np.uint64) | np.uint64(i << 32) for i in range(len(group))]
            shared, own = np.concatenate(shared), row.astype(np.uint64) << np.uint64(32)
            before, after = (np.isin((side >> np.uint64(32)) | own, shared) for side in _sides(group, row, place))
            chosen = before | after
            hashes, row, first, n = hashes[chosen], row[chosen], first[chosen], n[chosen]
            content = span_hashes(group.data, first, first + n + PASSAGE - 1, False).view(np.int64)
            once = np.unique(content, return_index=True)[1]
            data, texts = group.data.tobytes(), np.full(len(first), None, object)
            texts[once] = [data[a : a + w + PASSAGE - 1] for a, w in zip(first[once].tolist(), n[once].tolist())]
            held.append((group.first + row, (first - group.bounds[row]).astype(np.int32), content, (hashes % np.uint64(parts)).astype(np.int32), texts))
        if held:
            at, start, content, part, texts = (np.concatenate(x) for x in zip(*held))
            docs = ids[at]
            # By content; where a group has its bytes comes first.
            order = np.lexsort((np.equal(texts, None), content))
            begins = np.flatnonzero(np.concatenate([[True], np.diff(content[order]) != 0])) if len(order) else order
            once = order[begins]
            least = np.minimum.reduceat(docs[order], begins) if len(order) else docs
            places = [pa.array(x) for x in (kinds[at], docs, start, content)]
            yield pa.RecordBatch.from_arrays([*places, *(pa.nulls(len(at), t) for t in (pa.int64(), pa.int32(), pa.binary()))], names)
            bytes_once = [pa.array(least), pa.array(part[once]), pa.array(texts[once], pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(once), pa.int64()), pa.nulls(len(once), pa.int64()), pa.nulls(len(once), pa.int32()), pa.nulls(len(once), pa.int64()), *bytes_once], names)


def _content(contexts: pa.Array) -> np.ndarray:
    """The names of contexts: hashes of their bytes."""
    hashes = [span_hashes(group.data, group.bounds[:-1], group.bounds[1:], False) for group in text_groups(contexts)]
    return np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)


def _with_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_content(batch.column("context"))), batch.column("first"), batch.column("context")], ["content", "first", "context"])


def _earlier(table: pa.Table) -> pa.Table:
    """The passages of each context of a part, as bits: all of them, and those that a document before its first one has."""
    contexts = table["context"].combine_chunks().cast(pa.large_binary())
    content, once, same = np.unique(_content(contexts), return_index=True, return_inverse=True)
    lengths = pc.binary_length(contexts).to_numpy()[once]
    docs = np.full(len(once), np.iinfo(np.int64).max)
    np.minimum.at(docs, same, table["first"].to_numpy())
    data = np.frombuffer(b"".join(contexts.take(pa.array(once)).to_pylist()), np.uint8)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[place[order] <= lengths[owner[order]] - PASSAGE]
    passages = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)
    new = np.ones(len(order), bool)
    for a in range(1, len(order), 100_000):
        own = order[a - 1 : a + 100_000]
        new[a : a + 100_000] = (passages[own[1:]] != passages[own[:-1]]).any(axis=1)
    starts = np.flatnonzero(new)
    earliest = np.repeat(np.minimum.reduceat(docs[owner[order]], starts), np.diff(np.append(starts, len(order))))
    early = order[earliest < docs[owner[order]]]
    bits = np.zeros(len(lengths), np.int64)
    np.bitwise_or.at(bits, owner[early], np.int64(1) << place[early])
    return pa.table({"content": content, "first": docs, "every": (np.int64(1) << (lengths - PASSAGE + 1)) - 1, "early": bits})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each passage of each context: its hash, and its place as a bit."""
    for batch in batches:
        content, first = (batch.column(name).to_numpy() for name in ("content", "first"))
        for group in text_groups(batch.column("context")):
            n = np.diff(group.bounds) - PASSAGE + 1
            row = np.repeat(np.arange(len(group)), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = group.bounds[row] + place
            hashes = span_hashes(group.data, start, start + PASSAGE, False).view(np.int64)
            columns = (content[group.first + row], first[group.first + row], hashes, np.int64(1) << place)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["content", "first", "passage", "bit"])


def _earlier_by_passage(contexts: DataFrame) -> DataFrame:
    """What :func:`_earlier` finds, for any number of contexts with one anchor: no task needs all of them."""
    every = F.call_function("shiftleft", F.lit(1).cast("long"), F.octet_length("context") - (PASSAGE - 1)) - 1
    contexts = contexts.select("first", "context").mapInArrow(_with_content, "content long, first long, context binary")
    contexts = contexts.groupBy("content").agg(F.min("first").alias("first"), F.first("context").alias("context"))
    passages = contexts.select("content", "first", "context").mapInArrow(_passages, "content long, first long, passage long, bit long")
    # The contexts of a passage's first document are the only ones to which it is new.
    holders = passages.groupBy("passage", "first").agg(F.collect_list(F.struct("content", "bit")).alias("held"))
    new = holders.groupBy("passage").agg(F.min_by("held", "first").alias("held")).select(F.inline("held"))
    new = new.groupBy("content").agg(F.bit_or("bit").alias("new"))
    early = F.col("every").bitwiseAND(F.bitwise_not(F.coalesce("new", F.lit(0).cast("long"))))
    return contexts.select("content", "first", every.alias("every")).join(new, "content", "left").select("content", "first", "every", early.alias("early"))


def _earlier_passages(contexts: DataFrame, parts: int) -> DataFrame:
    """The passages of all ``contexts``, and those that an earlier document has; see :func:`_earlier`."""
    sizes = {row.part: row.n for row in contexts.groupBy("part").agg(F.count("*").alias("n")).collect()}
    crowded = [i for i, n in sizes.items() if n > ROOM + 2 * sum(sizes.values()) / parts]
    sort = lambda rows: rows.groupBy("part").applyInArrow(_earlier, "content long, first long, every long, early long")
    if not crowded:
        return sort(contexts)
    return sort(contexts.where(~F.col("part").isin(crowded))).unionByName(_earlier_by_passage(contexts.where(F.col("part").isin(crowded))))


def _compressed(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``text`` as compressed bytes, to be shuffled."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=5)
        for batch in batches:
            packed = pa.array([packer.compress((text.as_py() or "").encode()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([packed if c == "text" else batch.column(c) for c in names], names)

    names = rows.columns
    return rows.mapInArrow(compress, T.StructType([T.StructField("text", T.BinaryType()) if f.name == "text" else f for f in rows.schema]))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch that :func:`_compressed` made."""
    packer = zstandard.ZstdDecompressor()
    return [packer.decompress(text.as_py()) for text in batch.column("text")]


def _judged(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of each text, and which of them lie in a repeated passage; in a copy of an earlier text, all that lie in a passage."""
    found, copies = batch.column("_found"), batch.column("_copy")
    bounds, known = found.offsets.to_numpy(), found.is_valid()
    starts, bits = (found.values.field(name).to_numpy(zero_copy_only=False) for name in ("start", "bits"))
    places = np.arange(PASSAGE - RUN + 1)
    for i, text in enumerate(_texts(batch)):
        data = np.frombuffer(text, np.uint8)
        if copies[i].as_py() or not known[i].as_py():
            yield data, np.full(len(data), copies[i].as_py() and len(data) >= PASSAGE)
            continue
        own = slice(bounds[i], bounds[i + 1])
        at = (starts[own, None] + places)[(bits[own, None] >> places) & 1 == 1]
        change = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + PASSAGE, minlength=len(data) + 1)
        yield data, np.cumsum(change[:-1]) > 0


def _removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The figures of each text, and its bytes outside of repeated passages."""
    for batch in batches:
        rows = [
            (len(data), int(removed.sum()), int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum()), data[~removed].tobytes())
            for data, removed in _judged(batch)
        ]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 4, (*[pa.int64()] * 3, pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _with_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` compressed, the contexts that hold repeated passages, ``_found``, and ``_copy``, true if an earlier text is equal."""
    parts = 16 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Equal texts are one text, that of their first document. No text has the number 0.
    kind = F.xxhash64(text).bitwiseOR(F.lit(1))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"), kind.alias("kind"))
    firsts = staged(texts.groupBy("kind").agg(F.min("doc_id").alias("doc_id")), "texts")
    asked = texts.mapInArrow(_anchor_rows(parts), "part long, hashes binary, texts binary")
    shared = asked.groupBy("part").applyInArrow(_answer, "name long, hashes binary").groupBy("name").agg(F.collect_list("hashes").alias("hashes"))
    shared = shared.join(firsts.withColumn("name", F.col("kind").bitwiseAND(F.lit((1 << 8 * NAME_BYTES) - 1))), "name").drop("name")
    found = _compressed(texts).join(shared, ["kind", "doc_id"]).mapInArrow(_contexts(parts), "kind long, doc_id long, start int, content long, first long, part int, context binary")
    found = staged(found, "contexts")
    earlier = _earlier_passages(found.where("first is not null").select("first", "part", "context"), parts)
    # A later document repeats all passages of a context; its first document only those that others had before.
    bits = F.when(F.col("doc_id") > F.col("first"), F.col("every")).otherwise(F.col("early"))
    repeated = found.where("kind is not null").select("kind", "doc_id", "start", "content").join(earlier, "content").select("kind", "start", bits.alias("bits")).where("bits != 0")
    by_text = repeated.groupBy("kind").agg(F.collect_list(F.struct("start", "bits")).alias("_found"))
    known = firsts.join(by_text, "kind", "left").select(F.col("kind").alias("_kind"), F.col("doc_id").alias("_first"), "_found")
    joined = _compressed(documents.withColumn("_kind", kind)).join(known, "_kind")
    return joined.withColumn("_copy", F.coalesce(F.col("doc_id").cast("long") > F.col("_first"), F.lit(False))).drop("_kind", "_first")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every byte of ``documents`` (``doc_id``, ``text``) in a passage that an earlier document has.

    A passage is any 50 bytes of a text; earlier means a smaller ``doc_id``, and all texts are
    judged as given. Returns one row for each row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken runs removed) and ``kept``, the rest as bytes, which may begin or end inside a
    character. A null text is empty. Rows with one ``doc_id`` don't count as earlier than each other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_repeats(texts).mapInArrow(_removal, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with all their columns, repeated passages taken out of ``text``.

    Rows of which nothing but white space remains are left out, as are cut-off bytes of characters. Rows without
    a ``doc_id`` come after all others.
    """
    names, schema = documents.columns, documents.schema
    # Other columns go by their place, so that none has a name that is used here.
    columns = [name if name in ("doc_id", "text") else f"column {i}" for i, name in enumerate(names)]
    documents = documents.toDF(*columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [data[~removed].tobytes().decode(errors="ignore") for data, removed in _judged(batch)]
            kept = pa.array([bool(text.strip()) for text in texts], pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], columns).filter(kept)

    return _with_repeats(documents).mapInArrow(cut, documents.schema).to(documents.schema).toDF(*names)


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document below ``root`` without passages of earlier ones."""
    left = remove_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
