r"""Passages of twenty words or more that already occurred are cut from texts.

A window is 20 consecutive words. Its minimiser is the smallest hash among its
runs of three words, so equal windows have equal minimisers. Consecutive windows
that share one travel as a single string of words, a super-k-mer, to the bucket
of that minimiser. There all windows are sorted, equal ones are compared word
for word, and every window but the first of its kind is reported.

Strings that repeat within one stretch of documents are sent once, so a passage
in a third of all documents doesn't fill its bucket. A bucket that is still too
large for memory (a common line, say, with other words around it everywhere) is
taken apart: its windows go through Spark's own sort, one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillwise.llm.rows import materialise, pack, stretches, unpack

WINDOW, SEED_WORDS = 20, 3
#: Bytes of text handled at once, and bytes of strings that a bucket is planned for.
STRETCH, BUCKET = 1 << 23, 1 << 23
#: A bucket with more bytes of strings than this is taken apart.
BUCKET_LIMIT = 1 << 27
#: Odd numbers that spread the bits of a hash.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
#: Stands for a missing doc_id, which comes before all others.
NO_ID = -(1 << 63)

PARCEL = "bucket long, strings binary, places binary"
PARCEL_ARROW = pa.schema([("bucket", pa.int64()), ("strings", pa.binary()), ("places", pa.binary())])
FOUND = "doc_id long, text_key long, start long, stop long, window binary"
FOUND_ARROW = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()),
                         ("stop", pa.int64()), ("window", pa.binary())])
CUT = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType())
#: What a super-k-mer is sent with: minimiser, document, first word, number of words.
PLACE = np.dtype([("minimiser", "<u8"), ("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i8"), ("size", "<i8")])


def super_kmers(words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word, number of words and minimiser of each super-k-mer in texts of ``sizes`` words."""
    total = len(words)
    if total < WINDOW:
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),)
    hashes = np.fromiter(map(crc32, words), np.uint64, total)
    n = total - SEED_WORDS + 1
    least = sum(hashes[k:n + k] * MIX[k] for k in range(SEED_WORDS))
    least ^= least >> np.uint64(29)
    least *= MIX[1]
    least ^= least >> np.uint64(32)
    span, wanted = 1, WINDOW - SEED_WORDS + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    left = np.repeat(np.cumsum(sizes), sizes)[:len(least)] - np.arange(len(least))
    whole = left >= WINDOW
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(least)]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(begins)
    # Windows that cross into the next text end a run, too.
    ends = whole.copy()
    ends[:-1] &= ~whole[1:] | begins[1:]
    return starts, np.flatnonzero(ends) - starts + WINDOW, least[starts]


def runs(doc_id: np.ndarray, text_key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Spans, with those that touch in the same text joined."""
    order = np.lexsort((stop, start, text_key, doc_id))
    doc_id, text_key, start, stop = (values[order] for values in (doc_id, text_key, start, stop))
    new = np.ones(len(start), dtype=bool)
    # Spans that only touch an even earlier one stay apart, which does no harm.
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (text_key[1:] != text_key[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays([
        pa.array(doc_id[first]), pa.array(text_key[first]), pa.array(start[first]),
        pa.array(np.maximum.reduceat(stop, first) if len(first) else stop), pa.nulls(len(first), pa.binary())],
        schema=FOUND_ARROW)


def parcels(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The super-k-mers of whole texts, packed by bucket.

    Strings that occur earlier in the same stretch are repeats as they are:
    their places go along in parcels without strings, under a bucket below 0.
    """
    for batch in (part for whole in batches for part in stretches(whole, "text", STRETCH)):
        texts = [text.split() for text in batch["text"].to_pylist()]
        sizes = np.array([len(text) for text in texts])
        offsets = np.cumsum(sizes) - sizes
        words = [word for text in texts for word in text]
        del texts
        starts, lengths, minimisers = super_kmers(words, sizes)
        text = np.searchsorted(offsets + sizes, starts, "right")
        places = np.empty(len(starts), dtype=PLACE)
        places["minimiser"], places["size"], places["start"] = minimisers, lengths, starts - offsets[text]
        places["doc_id"], places["text_key"] = (batch[name].to_numpy()[text] for name in ("doc_id", "text_key"))
        strings = [b" ".join(words[at:at + size]) for at, size in zip(starts.tolist(), lengths.tolist())]
        del words
        positions = list(zip(places["doc_id"].tolist(), places["start"].tolist()))
        earliest: dict[bytes, tuple[int, int]] = {}
        for string, position in zip(strings, positions):
            if position < earliest.setdefault(string, position):
                earliest[string] = position
        repeated = np.fromiter((position > earliest[string] for string, position in zip(strings, positions)),
                               bool, len(strings))
        del earliest, positions
        bucket = (places["minimiser"] % np.uint64(buckets)).astype(np.int64)
        bucket[repeated] = -1 - bucket[repeated]
        order = np.argsort(bucket, kind="stable")
        firsts = np.flatnonzero(np.diff(bucket[order], prepend=np.int64(NO_ID)))
        rows = []
        for part in np.split(order, firsts[1:]) if len(order) else []:
            own = bucket[part[0]]
            text = b"\n".join([strings[at] for at in part.tolist()]) if own >= 0 else b""
            rows.append({"bucket": int(own), "strings": pack(text), "places": pack_places(places[part])})
        yield pa.RecordBatch.from_pylist(rows, PARCEL_ARROW)


def pack_places(places: np.ndarray) -> bytes:
    """Column by column, which takes less room."""
    return pack(b"".join(places[name].tobytes() for name in PLACE.names))


def unpack_places(packed: pa.Buffer) -> np.ndarray:
    columns = np.frombuffer(unpack(packed), dtype=np.int64).reshape(len(PLACE.names), -1)
    return np.rec.fromarrays(columns, dtype=PLACE)


def equal_rows(ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A number for each window, the same for equal windows only. ``hashes`` are sorted."""
    number = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    follows = np.flatnonzero(np.diff(number) == 0)
    for part in np.array_split(follows, len(follows) // 100_000 + 1):
        windows = ids[starts[part][:, None] + np.arange(WINDOW)]
        if (windows != ids[starts[part + 1][:, None] + np.arange(WINDOW)]).any():
            # Different windows share a hash: number them by their words.
            return np.unique(ids[starts[:, None] + np.arange(WINDOW)], axis=0, return_inverse=True)[1].ravel()
    return number


def repeats(text: bytes, places: np.ndarray) -> pa.RecordBatch:
    """Spans of the windows in a bucket that occur in it before, by doc_id and place."""
    # One byte ends each word. Arrow numbers them where they are, without an object for each.
    data = np.frombuffer(text.replace(b"\n", b" ") + b" ", np.uint8)
    ends = np.flatnonzero(data == ord(" ")) + 1
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(np.concatenate([np.zeros(1, dtype=np.int64), ends])), pa.py_buffer(data)]).dictionary_encode()
    ids, different = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    del data, ends, words
    # The hash of a window is a difference of running sums of a polynomial.
    power = np.cumprod(np.full(len(ids) + 1, MIX[0]), dtype=np.uint64)
    values = np.random.default_rng(1).integers(0, 1 << 64, different, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values[ids] * power[:-1], dtype=np.uint64)])
    windows = places["size"] - WINDOW + 1
    inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    owner = np.repeat(np.arange(len(places)), windows)
    starts = (np.cumsum(places["size"]) - places["size"])[owner] + inside
    hashes = (sums[starts + WINDOW] - sums[starts]) * power[::-1][starts]
    order = np.argsort(hashes, kind="stable")
    same = np.diff(hashes[order]) == 0
    several = np.zeros(len(order), dtype=bool)
    several[1:] |= same
    several[:-1] |= same
    order = order[several]
    number = equal_rows(ids, starts[order], hashes[order])
    doc_id, start = places["doc_id"][owner[order]], places["start"][owner[order]] + inside[order]
    by = np.lexsort((start, doc_id, number))
    order, number, doc_id, start = order[by], number[by], doc_id[by], start[by]
    first = np.flatnonzero(np.diff(number, prepend=-1))
    at = np.repeat(first, np.diff(first, append=len(number)))
    late = (doc_id != doc_id[at]) | (start != start[at])
    return runs(doc_id[late], places["text_key"][owner[order]][late], start[late], start[late] + WINDOW)


def single_windows(text: bytes, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each window by itself, named by a digest of its words."""
    for string, place in zip(text.split(b"\n"), places):
        words, at = string.split(), int(place["start"])
        digests = [hashlib.blake2b(b" ".join(words[k:k + WINDOW]), digest_size=16).digest()
                   for k in range(len(words) - WINDOW + 1)]
        start = np.arange(at, at + len(digests))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(digests), place["doc_id"])), pa.array(np.full(len(digests), place["text_key"])),
             pa.array(start), pa.array(start + WINDOW), pa.array(digests, pa.binary())], schema=FOUND_ARROW)


def search(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Go through parcels that are sorted by bucket."""
    held, size, bucket = [], 0, None

    def finish() -> Iterator[pa.RecordBatch]:
        if held:
            texts, places = zip(*held)
            yield repeats(b"\n".join(texts), np.concatenate(places))

    for number, strings, packed in (row for batch in batches for row in zip(*batch.columns)):
        if number.as_py() != bucket:
            yield from finish()
            held, size, bucket = [], 0, number.as_py()
        text, places = unpack(strings.as_buffer()), unpack_places(packed.as_buffer())
        if bucket < 0:
            yield runs(places["doc_id"], places["text_key"], places["start"], places["start"] + places["size"])
            continue
        held.append((text, places))
        size += len(text)
        if size > limit:  # and stays so: the whole bucket is taken apart
            for part in held:
                yield from single_windows(*part)
            held = []
    yield from finish()


def repeated_spans(documents: DataFrame, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Spans ``doc_id, text_key, start, stop`` of words, in windows that started earlier."""
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    n_bytes = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 3 * n_bytes // BUCKET + 1
    sent = texts.mapInArrow(lambda batches: parcels(batches, buckets), PARCEL)
    found = materialise(sent.repartition("bucket").sortWithinPartitions("bucket")
                        .mapInArrow(lambda batches: search(batches, limit), FOUND))
    earlier = F.rank().over(Window.partitionBy("window").orderBy("doc_id", "start")) > 1
    single = found.where("window IS NOT NULL").withColumn("late", earlier).where("late").drop("late")
    return found.where("window IS NULL").unionByName(single).drop("window")


def cut_texts(batches: Iterator[pa.RecordBatch], text: int, kept: list[int]) -> Iterator[pa.RecordBatch]:
    """The columns ``kept`` of each row, and what is left of its text without the spans in the last column."""
    for batch in (part for whole in batches for part in stretches(whole, text, STRETCH)):
        lists = batch.columns[-1]
        starts, stops = (pc.struct_field(lists.flatten(), name).to_numpy() for name in ("start", "stop"))
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()).tolist()
        totals, left, first = [], [], 0
        for value, last in zip(batch.columns[text], ends):
            words = (value.as_py() or "").encode().split()
            totals.append(len(words))
            if last > first:
                gone = np.bincount(starts[first:last], minlength=len(words) + 1) - np.bincount(
                    stops[first:last], minlength=len(words) + 1)
                words = list(compress(words, (np.cumsum(gone[:-1]) == 0).tolist()))
            totals.append(totals[-1] - len(words))
            left.append(b" ".join(words))
            first = last
        cut = pa.StructArray.from_arrays([pa.array(totals[::2], pa.int64()), pa.array(totals[1::2], pa.int64()),
                                          pa.array(left, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])
        yield pa.RecordBatch.from_arrays([*(batch.columns[at] for at in kept), cut],
                                         [*(batch.schema.names[at] for at in kept), "cut"])


def cut_repeats(documents: DataFrame, into: str = "cut", limit: int = BUCKET_LIMIT) -> DataFrame:
    """Add a struct of ``n_words``, ``n_removed`` and ``kept``, the text without repeats.

    A word goes if a window over it has the words of one that starts in a
    smaller doc_id, or before it in the same document. Windows are those of the
    input, not of what is left. Words are runs of anything but ASCII white
    space, unchanged; ``kept`` has one space between them. Null texts have no
    words. Ids are whole numbers; rows that share an id, or lack one, count as
    the same document, the rows without an id as the first of all. So repeated
    rows, whose windows start at the same place, stay alike. A column named
    ``into`` is replaced, all others are kept.
    """
    spans = repeated_spans(documents, limit).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))
    keyed = documents.select(F.struct("*").alias("row"))
    id_ = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID))
    joined = keyed.join(spans, (id_ == spans["doc_id"]) & (F.xxhash64("row.text") == spans["text_key"]), "left")
    names, text = documents.columns, documents.columns.index("text")
    kept = [at for at, name in enumerate(names) if name != into]
    schema = StructType([documents.schema[at] for at in kept]).add(into, CUT)
    return joined.select("row.*", "spans").mapInArrow(lambda batches: cut_texts(batches, text, kept), schema)
