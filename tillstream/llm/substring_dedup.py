"""Removal of passages that already stand earlier in a corpus.

A window is a run of ``window`` consecutive words of one text.  A count-min
sketch over all partitions tells which windows may occur twice; only those
are then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.text import mix, range_hashes, slices, word_bounds, word_hashes

BLOCK_BITS = 20
PLACE_BITS = 40
LONGEST_RUN = 1 << 23


def _sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` (minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = least(values[:-size], values[size:]), 2 * size
    return least(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchors(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the sketch counts for each window: the least hash among the runs
    of ``window // 2`` words inside it.  Equal windows have equal least runs at
    different places, so counting every chosen place once counts each window
    at least as often as it occurs, with about a sixth of the entries.

    Returns the starts of all windows, each one's least hash, and the hashes
    at the chosen places.  ``first`` has each text's first word.
    """
    starts = np.arange(max(0, len(words) - window + 1))
    whole = starts + window <= first[1:][np.searchsorted(first, starts, "right") - 1] if len(starts) else np.zeros(0, bool)
    if not whole.any():
        return starts[:0], words[:0], words[:0]
    run = max(1, window // 2)
    at = np.arange(len(words) - run + 1)
    hashes, width = range_hashes(words, at, at + run), window - run + 1
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = _sliding(np.concatenate((edge, np.where(whole, least, 0), edge)), width, np.maximum) == hashes
    return starts[whole], least[whole], hashes[chosen]


def repeated_cells(docs: DataFrame, window: int, cell_bits: int) -> np.ndarray:
    """The merged sketch as a bitmap: the cells that hold two windows or more.

    Each task sends the cells that its texts fill, in blocks; blocks are
    merged cell by cell, as a stream, and come back as one bit per cell.  The
    bitmap's size, ``2 ** cell_bits / 8`` bytes, does not grow with the data.
    """
    low = (1 << BLOCK_BITS) - 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            cells = np.sort(np.concatenate(held))
            block = cells >> BLOCK_BITS
            at = np.flatnonzero(np.diff(block, prepend=-1))
            parts = [c.astype("<u4").tobytes() for c in np.split(cells & low, at[1:])]
            return pa.RecordBatch.from_arrays([pa.array(block[at]), pa.array(parts, pa.binary())], ["block", "cells"])

        for _, data, offsets in slices(batches):
            starts, ends, first = word_bounds(data, offsets)
            held.append((anchors(word_hashes(data, starts, ends, 1), first, window)[2] >> np.uint64(64 - cell_bits)).astype(np.int64))
            if sum(map(len, held)) > 1 << 21:
                yield packed()
                held.clear()
        if any(map(len, held)):
            yield packed()

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
        for batch in batches:
            cells, counts = np.unique(np.frombuffer(b"".join(batch.column("cells").to_pylist()), "<u4"), return_counts=True)
            twice[cells] |= once[cells] | (counts > 1)
            once[cells] = True
        if twice.any():
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["block", "bits"])

    blocks = docs.select("text").mapInArrow(fill, "block long, cells binary").groupBy("block").applyInArrow(merge, "block long, bits binary")
    bitmap = np.zeros((1 << (cell_bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20, cell_bits: int = 28) -> DataFrame:
    """Remove every word that lies in a window whose word sequence also starts
    earlier: in a document of smaller id, or earlier in the same document.
    Windows are judged on the input, not on what is left of it.

    Returns ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``.  A null text has no words, and a text
    shorter than a window loses none.  Rows with a null id stand before all
    others; rows that repeat both id and text count as one document and each
    give the same row.  Other columns are not read.

    The sketch has ``2 ** cell_bits`` cells.  Where a corpus overfills it, more
    windows go through the exact pass and no result changes; give it one more
    bit for every doubling beyond some 20 GB of text.  Windows are compared by
    two 64-bit hashes, of all their words and of their anchor.  Within a slice
    of text all but the first of equal windows are told apart before anything
    is sent, so a passage that a third of all documents share reaches the task
    that groups it as one row per slice.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumn("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))).withColumn("version", F.pmod(F.xxhash64("text"), F.lit(1 << 16)))
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cell_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = repeated.value
        for rows, data, offsets in slices(batches):
            starts, ends, first = word_bounds(data, offsets)
            words = word_hashes(data, starts, ends, 1)
            at, least, _ = anchors(words, first, window)
            cell = (least >> np.uint64(64 - cell_bits)).astype(np.int64)
            maybe = (bitmap[cell >> 3] << (cell & 7).astype(np.uint8)) & 0x80 != 0
            at, least = at[maybe], least[maybe].view(np.int64)
            if not len(at):
                continue
            doc = np.searchsorted(first, at, "right") - 1
            ids, version = rows.column("id").to_numpy()[doc], rows.column("version").to_numpy()[doc]
            place = (version << PLACE_BITS) + at - first[doc]
            hashes = range_hashes(words, at, at + window).view(np.int64)
            order = np.lexsort((place, ids, hashes))
            new = np.concatenate(([True], np.diff(hashes[order]) != 0))
            source = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            known = np.empty(len(at), bool)
            known[order] = (ids[order] != ids[source]) | (place[order] != place[source])
            # Neighbouring windows travel as one row: what is known to be a repeat without its hashes, to any task.
            run = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (at[1:] % LONGEST_RUN == 0) | (np.diff(doc) != 0) | (np.diff(known) != 0) | ~known[1:] & (np.diff(least) != 0))))
            size = np.diff(np.append(run, len(at)))
            to = np.where(known[run], mix((ids[run] ^ place[run] << 20).view(np.uint64)).view(np.int64), least[run])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.where(known[run], 0, size)))), pa.int32()), pa.array(hashes[~known]))
            yield pa.RecordBatch.from_arrays([pa.array(to), pa.array(ids[run]), pa.array(place[run]), pa.array(size.astype(np.int32)), lists], ["anchor", "id", "place", "size", "hashes"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = np.diff(batch.column("hashes").offsets.to_numpy())
            row = np.repeat(np.arange(len(count)), np.maximum(count, 1))
            known = count[row] == 0
            hashes = np.zeros(len(row), np.int64)
            hashes[~known] = batch.column("hashes").flatten().to_numpy()
            step = np.arange(len(row)) - np.searchsorted(row, row)
            anchor, ids, place, size = (batch.column(c).to_numpy()[row] for c in ("anchor", "id", "place", "size"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, hashes, ids, place + step, np.where(known, size, 1).astype(np.int32), known)], ["anchor", "hash", "id", "place", "size", "known"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (0, 0, 0, 0)
        for batch in batches:
            if not len(batch):
                continue
            anchor, hashes, ids, place, size = (batch.column(c).to_numpy() for c in ("anchor", "hash", "id", "place", "size"))
            new = np.concatenate(([(anchor[0], hashes[0]) != last[:2]], (np.diff(anchor) != 0) | (np.diff(hashes) != 0)))
            source = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first_id, first_place = np.where(source < 0, last[2], ids[source]), np.where(source < 0, last[3], place[source])
            last = (anchor[-1], hashes[-1], first_id[-1], first_place[-1])
            # A repeated row stands at the very place of the first one; it is no repeat of it.
            keep = batch.column("known").to_numpy(zero_copy_only=False) | (ids != first_id) | (place != first_place)
            ids, place = ids[keep], place[keep]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(place >> PLACE_BITS), pa.array((place & ((1 << PLACE_BITS) - 1)) << 24 | size[keep])], ["id", "version", "run"])

    found = docs.select("id", "version", "text").mapInArrow(suspects, "anchor long, id long, place long, size int, hashes array<long>").repartition("anchor")
    singles = found.mapInArrow(single, "anchor long, hash long, id long, place long, size int, known boolean").sortWithinPartitions("anchor", "hash", "id", "place")
    runs = singles.mapInArrow(repeats, "id long, version long, run long").groupBy("id", "version").agg(F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            raw, ends, texts, counts = data.tobytes(), offsets.tolist(), [], []
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                words, removed = raw[a:b].split(), 0
                if (found := rows.column("runs")[i].values) is not None and len(found):
                    at = found.to_numpy()
                    begin, size = at >> 24, at & ((1 << 24) - 1)
                    covered = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + size + window - 1, minlength=len(words) + 1)
                    kept = np.cumsum(covered)[: len(words)] == 0
                    removed = len(words) - int(kept.sum())
                    texts.append(b" ".join(compress(words, kept.tolist())))
                else:
                    texts.append(b" ".join(words))
                counts.append((len(words), removed))
            n_words, n_removed = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_removed)], ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(runs, ["id", "version"], "left").select("doc_id", "text", "runs").mapInArrow(cut, f"doc_id {kind}, text string, n_words long, n_removed long")
