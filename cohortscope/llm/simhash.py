"""Near-duplicate documents by SimHash, found through an index over byte positions.

Fingerprints that differ in at most three bits differ in at most three of their eight bytes, so
they share five positional bytes at least. The index files every fingerprint under groups of four
positional bytes, chosen so that any five shared ones hold a whole group. Under each entry, the
shared bytes of a pair are tallied; pairs that reach five are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components
from cohortscope.llm.entries import lists_to_compare, tree_links
from cohortscope.llm.rows import column, join_on_id, map_texts
from cohortscope.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Among eight byte positions, the 14 groups of four whose numbers XOR to 0: whichever three
# positions differ, one of these groups avoids them.
BYTE_GROUPS = [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]
# Entries with more fingerprints than this are compared part against part in several tasks.
PART_SIZE = 1024


def fingerprint(data: bytes) -> int:
    """SimHash of a text in UTF-8 over its lower-case word shingles; 0 without words."""
    import xxhash

    words = data.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[start:end - 1], SEED) for start, end in
                       zip([0, *ends], ends[SHINGLE_WORDS - 1:] or ends[-1:])], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(np.int64)[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``fingerprint`` as a 64-bit integer."""
    return map_texts(df, id_col, text_col, lambda texts: [list(map(fingerprint, texts))],
                     "fingerprint bigint", as_bytes=True)


def near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which fingerprints of ``left`` (rows) and ``right`` (columns) are near-duplicates."""
    differing = left[:, None] ^ right[None, :]
    shared = (differing[..., None].view(np.uint8).reshape(*differing.shape, 8) == 0).sum(-1)
    found = shared >= 8 - MAX_BITS
    found[found] = np.bitwise_count(differing[found]) <= MAX_BITS
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each row's list of (fingerprint, node)."""
    for batch in batches:
        ends, a, b = batch["members"].offsets.to_numpy(), [], []
        prints = batch["members"].values.field("fingerprint").to_numpy().view(np.uint64)
        nodes = batch["members"].values.field("node").to_numpy()
        for start, end in zip(ends, ends[1:]):
            own = prints[start:end]
            for x, y in tree_links(near(own, own)):
                a.append(nodes[start + x])
                b.append(nodes[start + y])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                         ["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of near fingerprints, enough to connect all of them.

    ``prints`` has distinct ``fingerprint`` values and a ``node`` for each. An entry of the index
    with very many fingerprints is cut into parts, and each pair of parts is a row of its own, so
    no task holds a whole entry and the links returned never exceed the fingerprints compared.
    """
    masks = [sum(255 << 8 * place for place in group) for group in BYTE_GROUPS]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in masks]
    member = F.struct("fingerprint", "node").alias("member")
    postings = prints.select(
        member, F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask))
                                       for mask in signed])).alias("group", "bytes"))
    lists = lists_to_compare(postings, ["group", "bytes"], PART_SIZE)
    return lists.mapInArrow(_compare, "a bigint, b bigint")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, its ``fingerprint`` (16 hexadecimal digits) and its ``component_id``: the
    smallest id that can be reached over links between fingerprints of at most three bits.

    Ids are integers. Texts without words, missing ones included, have fingerprint 0 and are
    linked like others. Repeated rows fall into one component. A row without an id gets the
    component of its fingerprint.
    """
    checkpoint_dir(df.sparkSession)
    docs = fingerprints(df, id_col, text_col).toDF("id", "fingerprint").checkpoint()
    prints = docs.groupBy("fingerprint").agg(F.min("id").alias("node")).checkpoint()
    components = connected_components(near_links(prints.where("node IS NOT NULL")))
    known = prints.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return docs.join(known, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(df: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose id is the smallest of its near-duplicates, all columns kept.

    Rows that share an id are kept or dropped together; rows without an id are kept.
    """
    groups = near_duplicates(df, id_col, text_col)
    kept = groups.where(column(id_col).eqNullSafe(F.col("component_id"))
                        | column(id_col).isNull()).select(column(id_col))
    return join_on_id(df, id_col, kept, "left_semi")
