"""Near-duplicate detection with SimHash, Hamming-distance matching and connected components.

Only distinct fingerprints are joined, so any number of exact duplicates is a single trie entry.
"""

import re
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, to_json, xxhash64

from snapwatch.llm.documents import doc_join_key, unwrap_rows, wrap_rows
from snapwatch.llm.hamming_trie import find_hamming_pairs
from snapwatch.llm.words import make_text_udf
from snapwatch.operators.components import find_component_roots
from snapwatch.operators.skew import LookupTable, lookup
from snapwatch.session import materialize_to_table

# Process long texts in chunks that end at whitespace, to bound the number of words in memory.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Return the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, only A-Z are lowercased, and a shingle is its words joined by one
    space. A text with fewer than `shingle_words` words is a single shingle. Null texts and texts
    without words return zero.
    """
    simhash_fn = partial(_compute_simhash, shingle_words=shingle_words, seed=seed)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return pa.array(map(simhash_fn, encoded), pa.int64())

    return make_text_udf(fingerprint_batch, "long")(text)


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    def count_bit_votes(words: list[bytes], length: int) -> np.ndarray:
        """Return the number of ones minus zeros at each bit position of the shingle hashes."""
        shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        return 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)

    bit_votes, n_words, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        n_words += len(chunk_words)
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        bit_votes += count_bit_votes(words, shingle_words)
    if n_words < shingle_words:
        bit_votes = count_bit_votes(words, n_words)
    return int.from_bytes(np.packbits(bit_votes > 0), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, or null if all its ids are null, and
    `component_size` is its row count. Null and empty texts have fingerprint zero and are matched
    like any other. Every input row, including duplicates, produces one output row and is grouped by
    its text alone. Other columns are ignored.
    """
    members, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    return lookup(members, groups, ["root"], "left", rescan=True).select(
        "identity.doc_id",
        "fingerprint",
        coalesce("keeper.doc_id", "identity.doc_id").alias("component_id"),
        coalesce("n_rows", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by the hash of
    the text, then by the smallest hash of all columns. No text is shuffled as long as the keys to
    drop are small enough to broadcast.
    """
    members, groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    duplicate_keys = LookupTable(
        lookup(members, groups, ["root"], rescan=True)
        .groupBy("identity", (col("identity") == col("keeper")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count"),
        ["identity"],
    )
    keyed_rows = wrap_rows(docs, identity=doc_join_key())
    deduplicated = duplicate_keys.join(keyed_rows, "left_anti", rescan=True)
    tied_keys = duplicate_keys.table.filter("stays")
    if not tied_keys.isEmpty():
        one_row_per_key = (
            lookup(keyed_rows, tied_keys, ["identity"], "left_semi", rescan=True)
            .groupBy("identity")
            .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        )
        deduplicated = deduplicated.unionByName(one_row_per_key)
    return unwrap_rows(deduplicated)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its group's `root` fingerprint, and the groups with multiple rows."""
    fingerprints = materialize_to_table(
        docs.select(
            doc_join_key().alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = find_hamming_pairs(fingerprints, max_distance).selectExpr(
        "left AS node", "right AS root"
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    members = materialize_to_table(
        lookup(fingerprints, roots, ["fingerprint"], "left", rescan=True).withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = members.groupBy("root").agg(
        F.min("identity").alias("keeper"), count("*").alias("n_rows")
    )
    return members, groups.filter("n_rows > 1")
