"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are dealt at random into groups of a few megabytes of text, and each group is packed by
itself: full-length pieces are cut off first, then the rests are placed by first-fit decreasing. A
tournament tree over the free space of the bins finds the first bin with room in logarithmic time.
Gaps that stay are closed by cutting up the emptiest bins, so a group ends with about one partly
filled sequence whatever the lengths of its documents.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm import words as W

GROUP_BYTES = 8 << 20
#: Gaps below this many tokens are padded, not filled with a fragment of a document.
MIN_GAP = 32
#: Words whose token ids a Python worker keeps between groups.
CACHED_WORDS = 1_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


@cache
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def token_units(data: np.ndarray, offsets: np.ndarray) -> W.Words:
    """The texts cut into units that the tokenizer splits at anyway, so that each can be encoded alone.

    Units end at white space, between a letter and an ASCII sign or digit after it, and between an
    ASCII sign other than an apostrophe and an ASCII letter after it.
    """
    folded, blank = W.FOLD[data], W.BLANK[data]
    letter = LETTER[data]
    latin = np.zeros(len(data), bool)  # second bytes of the letters from U+00C0 to U+00FF
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    sign = ~letter & (data < 128) & ~blank
    begin = np.ones(len(data) + 1, bool)
    begin[1:-1] = blank[:-1] | blank[1:] | ((letter | latin)[:-1] & sign[1:]) | (sign[:-1] & (data[:-1] != 39) & letter[1:])
    begin[offsets] = True
    starts = np.flatnonzero(begin[:-1] & ~blank)
    edges = np.flatnonzero(begin)
    ends = edges[np.searchsorted(edges, starts, "right")]
    return W.Words(W.span_hash(*W.running_hash(folded), starts, ends), np.diff(np.searchsorted(starts, offsets)), starts, ends, folded)


def encode(texts: pa.Array, path: str) -> list[np.ndarray]:
    """Token ids of each text, as the tokenizer file at `path` gives them without special tokens.

    Each distinct unit is encoded once. Texts that spell out one of the tokenizer's added tokens
    are encoded whole.
    """
    tokenizer, kept = _tokenizer(path)
    added = [x.content.encode() for x in tokenizer.get_added_tokens_decoder().values()]
    if not kept:
        kept |= {"hashes": np.array([], np.uint64), "first": np.array([], np.int64), "number": np.array([], np.int64), "ids": np.array([], np.uint32)}
    result: list[np.ndarray] = []
    for first, end, data, offsets in W.text_chunks(texts, W.LARGE_CHUNK):
        units = token_units(data, offsets)
        distinct, example, each = np.unique(units.hashes, return_index=True, return_inverse=True)
        if len(kept["hashes"]) > CACHED_WORDS:
            kept |= {k: v[:0] for k, v in kept.items()}
        known = np.append(kept["hashes"], np.uint64(0))[np.searchsorted(kept["hashes"], distinct)] == distinct
        new = np.flatnonzero(~known)
        if len(new):
            found = units.strings(example[new])
            ids = _encode_units(tokenizer, found)
            number = np.array([len(x) for x in ids], np.int64)
            place = np.searchsorted(kept["hashes"], distinct[new])
            start = len(kept["ids"]) + np.cumsum(number) - number
            kept |= {name: np.insert(kept[name], place, values) for name, values in (("hashes", distinct[new]), ("first", start), ("number", number))}
            kept["ids"] = np.concatenate([kept["ids"], *ids])
        at = np.searchsorted(kept["hashes"], distinct)
        begin, number = kept["first"][at][each], kept["number"][at][each]
        total = np.concatenate(([0], np.cumsum(number)))
        stream = kept["ids"][np.arange(total[-1]) + np.repeat(begin - total[:-1], number)]
        parts = np.split(stream, total[units.bounds[1:-1]])
        raw = data.tobytes()
        for i in [i for i in range(end - first) if any(x in raw[offsets[i] : offsets[i + 1]] for x in added)] if any(x in raw for x in added) else []:
            parts[i] = np.array(tokenizer.encode(texts[first + i].as_py(), add_special_tokens=False).ids, np.uint32)
        result += parts
    return result


def _encode_units(tokenizer, units: list[str], together: int = 256) -> list[np.ndarray]:
    """Ids of each unit. Units are encoded some at a time, with spaces between, and told apart by offsets."""
    result: list[np.ndarray] = []
    for i in range(0, len(units), together):
        some = units[i : i + together]
        code = tokenizer.encode(" ".join(some), add_special_tokens=False)
        ends = np.cumsum([len(x) + 1 for x in some])
        owner = np.searchsorted(ends, np.array([a for a, _ in code.offsets], np.int64), "right")
        result += np.split(np.array(code.ids, np.uint32), np.searchsorted(owner, np.arange(1, len(some))))
    return result


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins as lists of item numbers. Item i goes to the first bin with room, the longest items first."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[n] is the most free space below node n
    bins: list[list[int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def close_gaps(bins: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Move pieces (document, start, length) of the emptiest bins, cut where needed, into the gaps of the fullest."""
    bins = sorted(bins, key=lambda b: -sum(x[2] for x in b))
    room = [capacity - sum(x[2] for x in b) for b in bins]
    to, last = 0, len(bins) - 1
    while to < last:
        if room[to] < MIN_GAP:
            to += 1
            continue
        doc, start, length = bins[last].pop()
        moved = min(length, room[to])
        bins[to].append((doc, start, moved))
        room[to] -= moved
        if moved < length:
            bins[last].append((doc, start + moved, length - moved))
        elif not bins[last]:
            last -= 1
        else:
            continue
        room[last] = capacity - sum(x[2] for x in bins[last])
    return [b for b in bins if b]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Rows (doc_id, start, length, ids, doc_tokens, sequence_id, offset), one per piece of a document.

    A document is its token ids and end_id; a null or empty text has end_id alone. Every id is in
    one piece. A sequence holds the pieces with its sequence_id from offset 0 without gaps, and at
    most `capacity` ids. ids are little-endian unsigned 32-bit numbers. Rows that share a doc_id,
    or have none, are packed each. tokenizer_path must be readable on every executor. Only doc_id
    and text are read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
        group = table["part"][0].as_py()
        ids = [np.append(x, np.uint32(end_id)) for x in encode(pa.concat_arrays(table["text"].chunks), tokenizer_path)]
        total = np.array([len(x) for x in ids])
        full = [[(d, s, capacity)] for d in np.flatnonzero(total >= capacity).tolist() for s in range(0, int(total[d]) - capacity + 1, capacity)]
        rest = np.flatnonzero(total % capacity)
        length = total[rest] % capacity
        bins = [[(int(rest[i]), int(total[rest[i]] - length[i]), int(length[i])) for i in b] for b in first_fit_decreasing(length, capacity)]
        rows = []
        for n, pieces in enumerate(full + close_gaps(bins, capacity)):
            offset = 0
            for doc, start, size in pieces:
                rows.append((doc, start, size, ids[doc][start : start + size].astype("<u4").tobytes(), int(total[doc]), (group << 32) + n, offset))
                offset += size
        doc, start, size, code, tokens, sequence, offset = zip(*rows)
        columns = [table["doc_id"].take(pa.array(doc)).combine_chunks(), *(pa.array(x, pa.int64()) for x in (start, size)), pa.array(code, pa.binary()), *(pa.array(x, pa.int64()) for x in (tokens, sequence, offset))]
        return pa.table(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.pmod(F.xxhash64("doc_id", F.lit("part"), F.substring("text", 1, 64)), F.lit(groups)).alias("part"))
    return dealt.groupBy("part").applyInArrow(pack, PIECES)
