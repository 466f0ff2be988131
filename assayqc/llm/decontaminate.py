"""Benchmark passages in documents, found by a Wu-Manber search over words.

A benchmark item is cut into windows of consecutive words. All windows of one length are searched together: a text
is read at the end of a possible window, and the last two words there tell how far the search may move on. Where
they end some window, the words' hash bucket gives the windows to compare word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.files import new_file, open_file
from assayqc.llm.texts import map_texts, words
from assayqc.session import fresh_work_dir
from assayqc.sources.tables import table_path

WINDOW_WORDS = 10

# Benchmark words searched in one pass: some 150 MB of search tables in a task. A larger benchmark takes more passes
# over each batch of texts; their tables are loaded one after the other.
WORDS_PER_PASS = 300_000

# Stands in a stored line where others have "=" and the item's id.
NO_ID = b"-"


class WindowSearch:
    """All windows of a set of items; ``items`` are (item id or None, words)."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        of_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, found in items:
            length = min(window, len(found))
            for i in range(len(found) - length + 1) if length else ():
                of_length[length][tuple(found[i:i + length])].update([] if item is None else [item])
        self.tables = [self._compile(length, windows) for length, windows in sorted(of_length.items())]

    @staticmethod
    def _compile(length: int, windows: dict[tuple[bytes, ...], set[str]]):
        """(length, words of a block, shift by block, windows by the hash of their last block)."""
        block = min(2, length)
        shift: dict[int, int] = {}
        buckets: dict[int, list[tuple[tuple[bytes, ...], set[str]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(block, length + 1):
                code = hash(window[end - block:end])
                shift[code] = min(shift.get(code, length), length - end)
            buckets[hash(window[-block:])].append((window, items))
        return length, block, shift, dict(buckets)

    def find(self, text: list[bytes], spans: list[tuple[int, int]], items: set[str]) -> None:
        """Add each occurrence of a window in the text (first word, word after it), and the items it belongs to."""
        for length, block, shift, buckets in self.tables:
            end, last, most = length, len(text), length - block + 1
            while end <= last:
                code = hash(tuple(text[end - block:end]))
                move = shift.get(code, most)
                if not move:
                    here = tuple(text[end - length:end])
                    for window, owners in buckets[code]:
                        if window == here:
                            spans.append((end - length, end))
                            items |= owners
                    move = 1
                end += move


def covered(spans: list[tuple[int, int]]) -> int:
    """Number of places inside at least one span."""
    total = upto = 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, upto))
        upto = max(upto, end)
    return total


def _write_passes(benchmark: DataFrame, item: str, text: str) -> list[list[str]]:
    """Store the items' words on the shared folder and return the files of each pass.

    Tasks split the texts and write the files, none much larger than a pass; small ones are searched together.
    """
    folder = fresh_work_dir(benchmark.sparkSession, "benchmark")

    def stored(lines, size):
        with new_file(folder, "items", ".txt") as (path, out):
            out.write(b"\n".join(lines))
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64())], names=["path", "n"])

    def write(batches):
        lines, size = [], 0
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1).cast(pa.large_binary()), strict=True):
                if found := words(value.as_py()):
                    name = name.as_py()
                    lines.append(b" ".join([NO_ID if name is None else b"=" + name.encode().hex().encode(), *found]))
                    size += len(found)
                    if size >= WORDS_PER_PASS:
                        yield stored(lines, size)
                        lines, size = [], 0
        if lines:
            yield stored(lines, size)

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    passes, room = [], 0
    for path, n in sorted(rows.mapInArrow(write, "path string, n long").collect(), key=lambda r: r.n):
        if n > room:
            passes.append([])
            room = WORDS_PER_PASS
        passes[-1].append(path)
        room -= n
    return passes


def _load(paths: list[str], window: int) -> WindowSearch:
    items = []
    for path in paths:
        with open_file(path) as stored:
            for name, *found in map(bytes.split, stored.read().split(b"\n")):
                items.append((None if name == NO_ID else bytes.fromhex(name[1:].decode()).decode(), found))
    return WindowSearch(items, window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """(key, n_words, n_hit, items) of every row.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` lists the items whose windows
    occur, sorted as strings. An item shorter than a window is a window itself. Missing and empty texts have no
    words. The words of items without an id count in ``n_hit``; only ``items`` cannot name them.
    """
    passes = _write_passes(benchmark, item, item_text)

    def columns():
        kept = _load(passes[0], window) if len(passes) == 1 else None

        def convert(texts):
            found = [words(t) for t in texts]
            spans, items = [[] for _ in texts], [set() for _ in texts]
            for paths in passes:
                search = kept or _load(paths, window)
                for at in zip(found, spans, items, strict=True):
                    search.find(*at)
            return [[len(f) for f in found], [covered(s) for s in spans], [sorted(i) for i in items]]

        return convert

    return map_texts(docs, key, text, "n_words long, n_hit long, items array<string>", columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in each document of a folder's ``documents`` table."""
    found = find_contamination(*(spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
