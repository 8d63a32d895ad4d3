"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Each text becomes a 64-bit fingerprint: a bit is set if it is set in over half of the
hashes of the text's word shingles. Two texts are linked if their fingerprints differ in
at most ``max_distance`` bits. To find such pairs without comparing all, the fingerprint
is split into ``blocks`` blocks. Fingerprints that differ in d bits leave at least
``blocks - d`` blocks untouched, so a close pair shares one of the few combinations of
that many blocks; candidates are joined on those and then checked bit by bit.

Equal fingerprints are one node, so exact copies cost one row. A block shared by very
many different fingerprints isn't compared pairwise: there, every fingerprint is filed
under all values that differ from it in up to half the distance. Two fingerprints meet
under such a value exactly if they are within the distance, and few can meet under one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens.llm.components import connected_components
from lapselens.llm.scratch import Scratch

BITS = 64
SEED = 42
# A block with more fingerprints than this is searched by altered values instead of pairs.
PAIRWISE_LIMIT = 32
# Shingles whose bits are counted at once: bounds the memory that a very long text takes.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a null or a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a bigint.

    ASCII letters count as lower case, words are runs of anything but ASCII white space,
    and a text of fewer words than a shingle is one shingle. Repeated shingles count
    each time.
    """

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2, blocks: int = 4
) -> DataFrame:
    """One row per document: (doc_id, fingerprint bigint, component_id).

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included; a document without links is its own component. Null, empty and wordless
    texts have fingerprint 0 and are linked like others. Repeated rows are kept. An empty
    table gives an empty result. Rows with a null id take part, with a null component if
    they are linked to no row with an id. Other columns of ``docs`` are ignored.

    ``max_distance`` must be even and smaller than ``blocks``.
    """
    if max_distance % 2 or not 0 <= max_distance < blocks:
        raise ValueError("max_distance must be even and smaller than the number of blocks")
    scratch = Scratch(docs.sparkSession, "simhash")
    hashed = scratch.store(docs.select(F.col(id_col).alias("doc_id"), simhash(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    nodes = scratch.store(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    components = connected_components(scratch, _links(scratch, nodes.where("node is not null"), max_distance, blocks))
    groups = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(scratch: Scratch, nodes: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within the distance."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    shared = [sum(chosen) for chosen in combinations(masks, blocks - max_distance)]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in enumerate(shared)])
    filed = nodes.select("node", "fingerprint", F.explode(keys).alias("k")).select("node", "fingerprint", "k.part", "k.bits")
    crowded = filed.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.store(filed.join(crowded, ["part", "bits"]), "block-members")

    few = members.where(F.col("n") <= PAIRWISE_LIMIT)
    left = few.select("part", "bits", F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    right = few.select("part", "bits", F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_distance
    pairs = left.join(right, ["part", "bits"]).where((F.col("a") < F.col("b")) & close).select("a", "b")

    # All fingerprints of one block agree on its bits, so only the other bits are altered.
    flips = []
    for mask in shared:
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips.append([signed(sum(c)) for size in range(max_distance // 2 + 1) for c in combinations(free, size)])
    altered = F.transform(F.element_at(F.lit(flips), F.col("part") + 1), lambda f: F.col("fingerprint").bitwiseXOR(f))
    many = members.where(F.col("n") > PAIRWISE_LIMIT).select("node", "part", F.explode(altered).alias("value"))
    met = many.groupBy("part", "value").agg(F.min("node").alias("a"), F.collect_set("node").alias("others")).where(F.size("others") > 1)
    return pairs.unionByName(met.select("a", F.explode("others").alias("b")).where("a <> b"))
