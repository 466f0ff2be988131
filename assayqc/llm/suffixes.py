"""Passages that occur more than once, found in suffix arrays and removed.

A byte goes when a string of a given length covers it that also starts elsewhere. Every such window of a text is
assigned to its anchor, the 32 bytes in it with the smallest hash, so equal windows have equal anchors. Successive
windows with one anchor form a context, the bytes they cover. Contexts are counted first: only those whose anchor
occurs again go on, each different one once, with its number of copies. Those of one anchor are sorted together in a
suffix array; neighbours in it that agree over a whole window are the repeated strings.

A line that very many texts share would bring all their contexts together. Such groups are divided first: a context's
windows are halved by their distance from the anchor, and those of one half share more bytes around it, by which they
are grouped anew. Parts that are equal as a whole need no sorting, and parts that nothing resembles drop out.

The suffix array is built by linear grouping. Suffixes are grouped by their Lyndon prefixes, from the largest group
down: each suffix extends the group of the previous smaller one, which its pointer names. Then the groups are filled
in ascending order, each suffix placing those before it along the pointers. Its symbols are blocks of eight bytes
counted from the anchor, and the up to eight bytes at both ends of a window are compared as they are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayqc.llm.texts import small_batches
from assayqc.session import checkpoint_root
from assayqc.sources.tables import table_path

LENGTH = 400
GRAM = 32
BLOCK = 8

# Bytes sorted in one suffix array, and different contexts that are sorted together; larger groups are divided.
SORTED_BYTES = 500_000
GROUP_CONTEXTS = 1_000


def suffix_array(text: list[int]) -> list[int]:
    """Start of every suffix in ascending order; the last symbol must be the smallest and occur once."""
    n = len(text)
    members: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        members.setdefault(symbol, []).append(i)
    # a group is the range of places that its suffixes take; starts name groups, ends lead to the next lower one
    group, ends, by_end, upto = [0] * n, {}, {}, 0
    held = {}
    for symbol in sorted(members):
        own = members[symbol]
        for i in own:
            group[i] = upto
        held[upto], ends[upto] = own, upto + len(own)
        by_end[upto + len(own)] = upto
        upto += len(own)

    previous = [-1] * n
    while upto:
        start = by_end[upto]
        extended: dict[int, int] = {}
        for i in held.pop(start):
            if group[i] == start:
                j = i - 1
                while j >= 0 and group[j] >= start:
                    j = previous[j]
                previous[i] = j
                if j >= 0:
                    extended[j] = extended.get(j, 0) + 1
        # more repetitions of this group's word make a larger suffix
        sets: dict[tuple[int, int], list[int]] = {}
        for j, times in extended.items():
            sets.setdefault((-times, group[j]), []).append(j)
        for (_, old), own in sorted(sets.items()) if len(sets) > 1 else sets.items():
            end = ends[old]
            new = end - len(own)
            if new > old:  # else the whole group is extended alike and stays
                own.sort()
                for j in own:
                    group[j] = new
                held[new], ends[new], by_end[end] = own, end, new
                ends[old], by_end[new] = new, old
        upto = start

    order, placed = [n - 1] + [0] * (n - 1), [False] * n
    placed[n - 1] = True
    free = list(range(n))  # next free place of the group that starts there
    for at in range(n):
        j = order[at] - 1
        while j >= 0 and not placed[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = True
            j = previous[j]
    return order


def contexts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, place of the anchor) of each context, covering every window of the text."""
    n = len(text) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    code = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    for i in range(GRAM.bit_length() - 1):  # from hashes of 2^i bytes to those of twice as many
        code = code[:-(1 << i)] * np.uint64(0x9E3779B97F4A7C15 + 2 * i) + (code[1 << i:] ^ (code[1 << i:] >> np.uint64(29)))
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # the place in the low bits makes the first of equal hashes the smallest
    low = (code & ~np.uint64(0xFFFFFFFF)) | np.arange(len(code), dtype=np.uint64)
    size, span = 1, length - GRAM + 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:n], low[span - size:span - size + n])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return first, np.diff(np.append(first, n)), anchor[first]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _list_contexts(length: int):
    """(who, twin, at, n, lead, anchor, context) for each context of rows of (who, twin, text)."""
    def run(batches):
        digest = xxhash.xxh3_64_intdigest
        for batch in small_batches(batches):
            row, columns = [], ([], [], [], [], [])
            for i, text in enumerate(batch.column(2).cast(pa.large_binary()).to_pylist()):
                for at, n, anchor in zip(*(c.tolist() for c in contexts(text or b"", length)), strict=True):
                    row.append(i)
                    for column, value in zip(columns, (at, n, anchor - at, _signed(digest(text[anchor:anchor + GRAM])),
                                                       _signed(digest(text[at:at + n + length - 1]))), strict=True):
                        column.append(value)
            taken = batch.select([0, 1]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, *(pa.array(c, pa.int32()) for c in columns[:3]),
                                              *(pa.array(c, pa.int64()) for c in columns[3:])],
                                             names=["who", "twin", "at", "n", "lead", "anchor", "context"])
    return run


def _words_of_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)].copy().view("<u8").ravel()


def repeated_windows(texts: list[bytes], leads: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each different context, whether each of its windows occurs twice or more among all of them.

    ``leads`` are the bytes before each context's anchor, ``copies`` how often the context occurs.
    """
    whole_blocks = length // BLOCK - 1   # in any window
    windows = np.array([len(t) - length + 1 for t in texts])
    starts = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    words = _words_of_eight(data)
    # cut every context into blocks from its anchor's phase on, contexts divided by a symbol below all blocks
    phase = leads % BLOCK
    blocks = (np.diff(starts) - phase) // BLOCK
    owner = np.repeat(np.arange(len(texts)), blocks)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    place = starts[owner] + phase[owner] + number * BLOCK
    symbols = np.ones(len(owner) + len(texts) + 1, np.int64)
    at = np.arange(len(owner)) + owner
    symbols[at] = np.unique(words[place], return_inverse=True)[1] + 2
    symbols[-1] = 0
    whole = np.full(len(symbols), -1)
    enough = number + whole_blocks <= blocks[owner]
    whole[at[enough]] = np.flatnonzero(enough)

    order = np.array(suffix_array(symbols.tolist()))
    order = order[whole[order] >= 0]
    same = np.arange(1, len(order))
    for i in range(whole_blocks):
        same = same[symbols[order[same - 1] + i] == symbols[order[same] + i]]
    differs = np.ones(len(order), bool)
    differs[same] = False
    cluster, block = np.cumsum(differs), whole[order]

    flat = np.zeros(int(windows.sum()), bool)
    offset = np.cumsum(windows) - windows
    for before in range(BLOCK):  # windows that start so many bytes before their first whole block
        start = place[block] - before
        inner = start - starts[owner[block]]
        good = (inner >= 0) & (inner < windows[owner[block]])
        start, of, groups = start[good], owner[block][good], cluster[good]
        head = np.uint64((1 << 8 * before) - 1)
        ends = (words[start] & head) | (words[start + length - BLOCK] & ~head)
        if len(start):
            by = np.lexsort((ends, groups))
            new = np.append(True, (groups[by][1:] != groups[by][:-1]) | (ends[by][1:] != ends[by][:-1]))
            total = np.add.reduceat(copies[of][by], np.flatnonzero(new))[np.cumsum(new) - 1]
            flat[(offset[of] + inner[good])[by]] = total > 1
    return np.split(flat, offset[1:])


def _sort_contexts(length: int):
    """(anchor, context, runs) for each part with repeated windows, from rows of PART sorted by group."""
    def flush(held):
        _, anchors, ids, leads, copies, lows, texts = zip(*held, strict=True)
        rows = []
        for anchor, context, low, marks in zip(
                anchors, ids, lows, repeated_windows(texts, np.array(leads), np.array(copies), length), strict=True):
            edges = (np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))) + low).tolist()
            if edges:
                rows.append((anchor, context, [{"low": a, "high": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RUN.values(), strict=True)],
                                          names=list(_RUN))

    def run(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SORTED_BYTES and row[0] != last:
                    yield flush(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[-1]), row[0]
        if held:
            yield flush(held)
    return run


_RUN = {"anchor": pa.int64(), "context": pa.int64(),
        "runs": pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))}
_RUNS = "anchor long, context long, runs array<struct<low: int, high: int>>"

def _cut_shared(length: int, anchors: np.ndarray):
    """(anchor, context, lead, bytes) of each context that has one of these anchors, from rows of (text)."""
    def run(batches):
        digest, shared = xxhash.xxh3_64_intdigest, set(anchors.tolist())
        for batch in small_batches(batches):
            columns = [], [], [], []
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                for at, n, place in zip(*(c.tolist() for c in contexts(text or b"", length)), strict=True):
                    anchor = _signed(digest(text[place:place + GRAM]))
                    if anchor in shared:
                        part = text[at:at + n + length - 1]
                        for column, value in zip(columns, (anchor, _signed(digest(part)), place - at, part), strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                names=["anchor", "context", "lead", "bytes"])
    return run


# Part of a context: its group, the context it belongs to, the bytes before its anchor, how often the part occurs, and
# the place of its first window in the context.
PART = "group long, anchor long, context long, lead int, copies long, low int, bytes binary"
PARTS = ["group", "anchor", "context", "lead", "copies", "low", "bytes"]


def _halve(length: int, width: int):
    """The windows of each part by their distance from the anchor, in steps of ``width``; ``same`` tells equal parts."""
    def run(batches):
        digest = xxhash.xxh3_64_intdigest
        for batch in small_batches(batches):
            rows = []
            for group, anchor, context, lead, copies, low, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                least = lead - (len(text) - length)
                for step in range(least // width, lead // width + 1):
                    near, far = step * width, min(step * width + width - 1, length - GRAM)
                    first, last = lead - min(far, lead), lead - max(near, least)
                    # what all windows at these distances share, whichever of them the part has
                    core = text[lead - near:lead - far + length]
                    part = text[first:last + length]
                    rows.append((_signed(digest(core, (group ^ step) & (1 << 64) - 1)), anchor, context, lead - first, copies,
                                 low + first, part, _signed(digest(part)), last - first + 1))
            types = [pa.int64()] * 3 + [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=[*PARTS, "same", "n"])
    return run


def _sorted_runs(parts: DataFrame, length: int) -> DataFrame:
    return (parts.select(PARTS).repartition("group").sortWithinPartitions("group")
            .mapInArrow(_sort_contexts(length), _RUNS))


def _divided_runs(texts: DataFrame, anchors: list[int], length: int) -> DataFrame:
    """Repeated runs of the contexts of very common anchors, which are divided until they can be sorted.

    Each anchor has over GROUP_CONTEXTS different contexts, so the driver holds at most a byte for some 30 kB of text.
    """
    found, width = [], 1 << (length - GRAM).bit_length()
    large = (texts.select("text").mapInArrow(_cut_shared(length, np.array(anchors, np.int64)),
                                             "anchor long, context long, lead int, bytes binary")
             .groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.first(F.struct("lead", "bytes")).alias("e"))
             .select(F.col("anchor").alias("group"), "anchor", "context", "copies", "e.*", F.lit(0).alias("low"))
             .select(PARTS).checkpoint())
    while not large.isEmpty():
        width //= 2
        halves = large.mapInArrow(_halve(length, width), f"{PART}, same long, n int").checkpoint()
        different = halves.groupBy("group", "same").agg(
            F.sum("copies").alias("copies"), F.first(F.struct("anchor", "context", "lead", "low", "bytes")).alias("e"))
        groups = (different.groupBy(F.expr("~group").alias("g")).agg(F.count("*").alias("members"))
                  .where("members > 1"))
        again = different.where("copies > 1").select(F.expr("~group").alias("g"), F.expr("~same").alias("s"))
        found.append(halves.join(again, (F.expr("~group") == F.col("g")) & (F.expr("~same") == F.col("s")), "left_semi")
                     .select("anchor", "context", F.array(F.struct("low", (F.col("low") + F.col("n")).alias("high"))).alias("runs")))
        left = different.join(groups, F.expr("~group") == F.col("g")).select("group", "copies", "e.*", "members").checkpoint()
        found.append(_sorted_runs(left.where(F.col("members") <= GROUP_CONTEXTS), length))
        large = left.where(F.col("members") > GROUP_CONTEXTS).select(PARTS)
    return reduce(DataFrame.unionByName, found).groupBy("anchor", "context").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _row_hashes():
    return F.xxhash64("key", "text"), F.xxhash64("text")


def _same_row():
    """Joins texts to rows about them. All such joins deal the texts out alike, so Spark shuffles them only once."""
    who, twin = _row_hashes()
    return (who == F.col("who")) & (twin == F.col("twin"))


def _repeated_runs(texts: DataFrame, listed: DataFrame, length: int) -> DataFrame:
    """(anchor, context, runs): each run of windows, counted from the context's first, that occur again."""
    different = (listed.groupBy("anchor", "context")
                 .agg(F.count("*").alias("copies"), F.min(F.struct("who", "twin", "at", "n", "lead")).alias("e")))
    again = (different.groupBy(F.expr("~anchor").alias("same"))
             .agg(F.sum("copies").alias("total"), F.count("*").alias("members")).where("total > 1"))
    common = [~r.same for r in again.where(F.col("members") > GROUP_CONTEXTS).select("same").toLocalIterator()]
    again = again.where(F.col("members") <= GROUP_CONTEXTS)
    wanted = (different.join(again, F.expr("~anchor") == F.col("same"))
              .groupBy("e.who", "e.twin").agg(F.collect_list(F.struct(
                  "anchor", "context", "e.lead", "copies", "e.at", "e.n")).alias("parts")))
    cut = (texts.join(wanted, _same_row())
           .select(F.explode(F.expr(
               f"transform(parts, p -> struct(p as p, substring(binary(text), p.at + 1, p.n + {length - 1}) as bytes))"))
               .alias("c"))
           .select(F.col("c.p.anchor").alias("group"), "c.p.*", F.lit(0).alias("low"), "c.bytes"))
    runs = _sorted_runs(cut, length)
    return runs.unionByName(_divided_runs(texts, common, length)) if common else runs


def _remove(batches):
    """(key, n_bytes, spans, kept) from rows of (key, text, starts, ends)."""
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, runs in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            text, merged, parts, upto = text or b"", [], [], 0
            for run in sorted((r["start"], r["end"]) for r in runs or ()):
                if merged and run[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], run[1])
                else:
                    merged.append([*run])
            for start, end in merged:
                parts.append(text[upto:start])
                upto = end
            sizes.append(len(text))
            spans.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join([*parts, text[upto:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
            names=["key", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, n_bytes, spans, kept) of every row: its size, the byte ranges removed, and the bytes that stay.

    All copies of a repeated passage of at least ``length`` bytes, a multiple of eight, go. Missing texts count as
    empty; shorter texts stay whole. Rows are told apart by key and text, so repeated rows and missing keys are safe.
    """
    if length % BLOCK or length < 2 * GRAM:
        raise ValueError(f"length must be a multiple of {BLOCK} from {2 * GRAM} on")
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    who, twin = _row_hashes()
    listed = texts.select(who.alias("who"), twin.alias("twin"), "text").mapInArrow(
        _list_contexts(length), "who long, twin long, at int, n int, lead int, anchor long, context long").checkpoint()
    runs = _repeated_runs(texts, listed, length).select(F.expr("~anchor").alias("x"), F.expr("~context").alias("y"), "runs")
    spans = (listed.join(runs, (F.expr("~anchor") == F.col("x")) & (F.expr("~context") == F.col("y")))
             .select("who", "twin", F.expr(
                 f"transform(runs, r -> struct(at + r.low as start, at + r.high + {length - 1} as end))").alias("found"))
             .groupBy("who", "twin").agg(F.flatten(F.collect_list("found")).alias("spans")))
    out = StructType([texts.schema["key"], *StructType.fromDDL(
        "n_bytes long, spans array<struct<start: int, end: int>>, kept binary")])
    return (texts.join(spans, _same_row(), "left").select("key", "text", "spans")
            .mapInArrow(_remove, out)
            .withColumnRenamed("key", key))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What was removed from each document of a folder's ``documents`` table, and what stays.

    ``text`` shows a character of which only some bytes stay as U+FFFD; the digest is of the bytes themselves.
    """
    return remove_repeats(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
