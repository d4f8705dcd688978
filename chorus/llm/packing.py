"""Packing tokenized documents into full training sequences by minimum bin slack.

Documents become token counts.  Only the histogram of lengths, at most one
row per length up to the sequence length, is planned centrally: for each
sequence a subset-sum table over bitsets finds the fullest combination that
the remaining lengths allow, and the combination is used as often as they
last.  The plan therefore stays small for any number of documents, and every
document finds its place from its rank among those of its length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category, normalize

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chorus.llm.shared import BYTE_OF, in_small_batches
from chorus.session import stored

# The tokenizer encodes a lower-cased text part by part: runs of letters, single digits, runs of other characters,
# and these endings after an apostrophe.  White space is dropped.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, DIGIT, OTHER, UNKNOWN = range(5)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# The suffix of tokens that end a part, and the byte that stands for it in ranks.
SUFFIX, END = "</w>", "\0"
PIECES = "array<struct<piece int, start bigint, length bigint, ids_crc32 bigint>>"


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary of a tokenizer as bytes, with ``END`` for the suffix of tokens that end a part.

    Merging the pair of lowest rank first then gives the tokenizer's ids.  That
    holds if every token is the end of its own merges, so tokens that merges
    never reach are left out.
    """
    spec, ending = json.loads(tokenizer.to_str()), tokenizer.model
    spec["model"]["end_of_word_suffix"] = None
    inner = Tokenizer.from_str(json.dumps(spec)).model
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        body = token.removesuffix(SUFFIX)
        reached = (inner if body == token else ending).tokenize(body)
        if len(reached) == 1 and BYTE_OF.keys() >= set(body):
            ranks[bytes(map(BYTE_OF.__getitem__, body)) + (b"" if body == token else END.encode())] = rank
    return ranks


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """For every character what it is for the tokenizer; those that Python's tables lack are ``UNKNOWN``."""
    known = {"L": LETTER, "N": DIGIT}
    table = np.array([UNKNOWN if kind == "Cn" else known.get(kind[0], OTHER) for kind in map(category, map(chr, range(0x110000)))],
                     np.uint8)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


def marked_parts(text: str, codes: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The characters of a lower-cased text without white space and with a zero after each part."""
    last = np.append(kind[1:] != kind[:-1], True) | (kind == DIGIT)
    for at in np.flatnonzero(codes == ord("'")).tolist():
        ending = next((x for x in ENDINGS if text.startswith(x, at + 1)), "")
        if ending and (at == 0 or kind[at - 1] != OTHER):
            last[at:at + len(ending)], last[at + len(ending)] = False, True
    solid = kind != SPACE
    last, codes = last[solid], codes[solid]
    out = np.zeros(len(codes) + np.count_nonzero(last), codes.dtype)
    out[np.arange(len(codes)) + np.cumsum(last) - last] = codes
    return out


class WordTokenizer:
    """Token ids of whole texts from a lower-casing byte-level BPE tokenizer whose parts end in marked tokens.

    The ids, little-endian unsigned 32-bit integers, are those that the
    tokenizer itself gives.  Texts are cut into its parts here and merged by
    rank, which takes a small part of the time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.encoding = tiktoken.Encoding(path, pat_str=rf"[^{END}]+{END}", mergeable_ranks=byte_ranks(self.tokenizer),
                                          special_tokens={})

    def __call__(self, text: str) -> bytes:
        # str.lower gives a sigma at a word's end another form, which the tokenizer doesn't.
        lower = text.lower() if text.isascii() else normalize("NFC", text).replace("Σ", "σ").lower()
        width, encoding = (np.uint8, "latin-1") if lower.isascii() else ("<u4", "utf-32-le")
        codes = np.frombuffer(lower.encode(encoding, "replace"), width)
        kind = kinds()[codes]
        # Special tokens, the mark itself and characters newer than Python's tables.
        if "<|" in text or END in text or UNKNOWN in kind:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        marked = marked_parts(lower, codes, kind).tobytes().decode(encoding)
        return np.array(self.encoding.encode_ordinary(marked), "<u4").tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, which a worker keeps from task to task."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as pieces of at most ``length`` tokens: (doc_id, piece, start, length, ids_crc32).

    Every document ends with ``end_id``; a null text is empty, so it is that
    one token.  Only documents longer than ``length`` are cut.
    """
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in texts:
            out = []
            for text in batch:
                ids = (encode(text) if text else b"") + end
                out.append([(k, start // 4, len(part) // 4, zlib.crc32(part))
                            for k, start in enumerate(range(0, len(ids), 4 * length))
                            for part in (ids[start:start + 4 * length],)])
            yield pd.Series(out)

    pieces = F.pandas_udf(cut, PIECES)
    return (in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), pieces(F.col(text)).alias("pieces"))
            .select("doc_id", F.inline("pieces")))


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination with the longest length that fills ``capacity`` best, as {length: times}.

    ``reached`` has bit s set if some of the lengths seen so far sum to s.
    Longer lengths come first, so short ones are saved for later gaps.
    """
    lengths = sorted(counts, reverse=True)
    taken = {lengths[0]: 1}
    room = capacity - lengths[0]
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        copies = min(counts[length] - taken.get(length, 0), room // length)
        if copies <= 0 or reached >> room & 1:
            continue
        steps.append((length, reached))
        grown = reached
        for _ in range(copies):
            more = (grown | grown << length) & mask
            if more == grown:
                break
            grown = more
        reached = grown
    total = reached.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by rank among those of that length.

    A row says: ranks from ``first`` on, ``times`` per sequence, lie from
    ``offset`` on in the sequences from ``sequence`` on.
    """
    left, used, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        combination = fullest(left, capacity)
        repeats = min(left[length] // times for length, times in combination.items())
        offset = 0
        for length, times in combination.items():
            rows.append((length, used[length], times, offset, sequence))
            offset += length * times
            used[length] += repeats * times
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
        sequence += repeats
    return pd.DataFrame(rows, columns=["length", "first", "times", "offset", "sequence"], dtype="int64")


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, counted from 0 among those of equal length.

    A length may hold a third of all pieces, so ranks are counted within
    4,096 slots per length and then offset by the slots before.
    """
    slot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4096))
    slotted = pieces.withColumn("slot", slot)
    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slotted.groupBy("length", "slot").agg(F.count("*").alias("n"))
              .select("length", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slot_start")))
    inside = F.row_number().over(Window.partitionBy("length", "slot").orderBy("doc_id", "piece"))
    return (slotted.withColumn("inside", inside).join(starts, ["length", "slot"])
            .withColumn("rank", F.col("slot_start") + F.col("inside") - 1).drop("slot", "inside", "slot_start"))


def pack(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the method finds."""
    pieces = stored(pieces)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, length).sort_values(["length", "first"])
    keys = plan["length"].to_numpy() * (1 << 48) + plan["first"].to_numpy()
    first, times, offset, sequence = (plan[c].to_numpy() for c in ("first", "times", "offset", "sequence"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        row = np.searchsorted(keys, lengths * (1 << 48) + ranks, side="right") - 1
        turn, within = np.divmod(ranks - first[row], times[row])
        return pd.DataFrame({"sequence_id": sequence[row] + turn, "offset": offset[row] + within * lengths})

    return ranked(pieces).withColumn("place", place("length", "rank")).select(
        *pieces.columns, "place.sequence_id", "place.offset")
