"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

Each distinct line gets a MinHash signature of its character shingles. Lines that match on a band
share a bucket, and exact Jaccard similarity decides which of them are linked. Only connected
components matter, so not every pair in a bucket needs comparing. Each line is first compared with
the bucket's most frequent line, which resolves a cluster of variants in linear time. Lines still in
different components are then compared, so no link within a bucket is missed.

Lines are shuffled as 64-bit keys. Text is shuffled only for lines that share a bucket.
"""

import math
import random
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    btrim,
    col,
    collect_list,
    collect_set,
    count_if,
    encode,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.components import connected_components, with_component
from martwright.llm.staging import (
    MAX_BROADCAST_VALUES,
    drop_null_ids,
    join_aggregate,
    materialise_lookup,
    stored,
    materialise_and_count,
    select_texts,
)

SHINGLE_CHARS = 8
THRESHOLD = 0.8
BANDS = 6
ROWS = 3

_WHITESPACE = " \t\r"
_BYTES_PER_CHAR = 4
# Packing this many shingle hashes into each row avoids most of the aggregation cost.
_HASH_COLUMNS = [f"h{i}" for i in range(32)]
_PARITY_WORDS = 32
# MinHash values per sketch (three bits each), and the maximum recall lost by filtering on sketches.
_SKETCH_SIZE = 21
_SKETCH_MISS_RATE = 0.001


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_CHARS,
    bands: int = BANDS,
    rows_per_band: int = ROWS,
    drop_emptied: bool = False,
    counter: str = "lines_removed",
) -> DataFrame:
    """Deduplicate lines across documents (doc_id, text, ...), keeping the first of each component.

    Two lines are linked if their sets of `shingle_size`-character shingles have a Jaccard
    similarity of at least `threshold`. A pair with similarity s becomes a candidate with
    probability 1 - (1 - s^rows_per_band)^bands, minus at most 0.001: by default 98.6% at 0.8, and
    99.96% at 0.9. The first line is chosen by `doc_id`, then by line number. Lines are split on
    line feeds and trimmed of whitespace before comparison.

    All columns are kept, with `text` replaced, and `counter` is set to the number of lines removed.
    Blank lines and null texts are unchanged. A document that loses every line is kept with blank
    text, or dropped if `drop_emptied` is set. A line shorter than a shingle matches only exact
    duplicates; long lines are not truncated. Duplicate rows count as one document and produce
    identical output. Rows with a null id are dropped.
    """
    lines = _explode_lines(docs)
    signatures = stored(_compute_signatures(lines, shingle_size, bands, rows_per_band))
    candidates = stored(
        _find_candidates(
            signatures,
            _max_sketch_distance(min(bands * rows_per_band, _SKETCH_SIZE), threshold),
        )
    )

    exact_duplicates = signatures.filter(col("copies") > 1).select(
        "key", lit(False).alias("collides")
    )
    candidate_keys = exact_duplicates.union(
        candidates.select("key", lit(True))
    ).groupBy("key")
    candidate_keys = materialise_lookup(
        candidate_keys.agg(F.max("collides").alias("collides"))
    )
    occurrences = stored(
        lines.join(candidate_keys, "key").select(
            "key", "doc_id", "line_no", when(col("collides"), col("line")).alias("line")
        )
    )
    texts = stored(occurrences.select("key", "line").dropna().distinct())
    components = _find_components(candidates, texts, threshold, shingle_size)
    duplicates = _find_duplicate_lines(occurrences, components)
    return _remove_lines(drop_null_ids(docs), duplicates, drop_emptied, counter)


def _explode_lines(docs: DataFrame) -> DataFrame:
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = drop_null_ids(select_texts(docs)).select("doc_id", exploded)
    # Trimming a set of characters scans the whole line, so only trim lines that need it.
    line = col("line")
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    lines = lines.withColumn(
        "line", when(needs_trim, btrim(line, lit(_WHITESPACE))).otherwise(line)
    )
    return lines.filter(line != "").withColumn("key", xxhash64(line))


def _shingle_hashes(
    lines: DataFrame, shingle_size: int, hash_function: str
) -> DataFrame:
    """Explode each `line` into rows of shingle hashes, each starting at byte position `at`.

    UTF-32 is fixed-width, so a shingle can be located without scanning the line. The last row is
    padded by repeating the last shingle. A line shorter than a shingle counts as a single shingle.
    """
    other_cols = [name for name in lines.columns if name != "line"]
    shingle_bytes = shingle_size * _BYTES_PER_CHAR
    encoded = lines.select(*other_cols, encode("line", "UTF-32").alias("chars"))
    encoded = encoded.selectExpr(
        "*", f"greatest(1, length(chars) - {shingle_bytes - 1}) AS last"
    )
    hashes = [
        f"{hash_function}(substring(chars, least(at + {i * _BYTES_PER_CHAR}, last), {shingle_bytes})) AS {name}"
        for i, name in enumerate(_HASH_COLUMNS)
    ]
    starts = f"explode(sequence(1, last, {len(_HASH_COLUMNS) * _BYTES_PER_CHAR})) AS at"
    return encoded.selectExpr("*", starts).selectExpr(*other_cols, "at", *hashes)


def _shingle_sets(lines: DataFrame, shingle_size: int) -> DataFrame:
    """Collect distinct 64-bit shingle hashes as `shingles`, grouping by every column but `line`."""
    group_cols = [name for name in lines.columns if name != "line"]
    # Repartition the lines first so that their much larger hashes are never shuffled.
    hashed = _shingle_hashes(lines.repartition(*group_cols), shingle_size, "xxhash64")
    all_hashes = flatten(collect_list(array(*_HASH_COLUMNS)))
    return hashed.groupBy(*group_cols).agg(array_distinct(all_hashes).alias("shingles"))


def _compute_signatures(
    lines: DataFrame, shingle_size: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Return the `key`, number of `copies`, LSH `buckets` and `sketch` of each distinct line.

    Each shingle is hashed once, and the hash is permuted with XOR masks. The masks differ in their
    leading bits so that they select different shingles.
    """
    hashed = _shingle_hashes(lines.select("key", "line"), shingle_size, "hash")
    minhashes = [
        expr(
            f"min(least({', '.join(f'{name} ^ {mask}' for name in _HASH_COLUMNS)})) AS m{i}"
        )
        for i, mask in enumerate(_generate_xor_masks(bands * rows_per_band))
    ]
    buckets = [
        xxhash64(
            lit(band), *(f"m{i}" for i in range(band, bands * rows_per_band, bands))
        )
        for band in range(bands)
    ]
    signatures = hashed.groupBy("key").agg(
        count_if(col("at") == 1).alias("copies"), *minhashes
    )
    sketch = " | ".join(
        f"shiftleft(m{i} & 7L, {3 * i})"
        for i in range(bands * rows_per_band)[:_SKETCH_SIZE]
    )
    return signatures.select(
        "key", "copies", array(*buckets).alias("buckets"), expr(sketch).alias("sketch")
    )


def _generate_xor_masks(count: int) -> list[int]:
    """Generate signed 32-bit masks with evenly spaced leading bits and random remaining bits."""
    prefix_bits = (count - 1).bit_length()
    rng = random.Random(count)
    prefixes = ((i << prefix_bits) // count for i in range(count))
    return [
        (prefix << 32 - prefix_bits | rng.getrandbits(32 - prefix_bits)) - 2**31
        for prefix in prefixes
    ]


def _find_candidates(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return the lines (bucket, key) with a likely match in a bucket, and that bucket's `leader`.

    Unrelated lines can collide on a common phrase, but then differ in most other MinHash values.
    """
    members = signatures.select(
        "key", "copies", "sketch", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket").count().filter(col("count") > 1).drop("count")
    )
    collisions = stored(members.join(materialise_lookup(shared_buckets), "bucket"))
    diff = "(a.sketch ^ b.sketch)"
    distance = (
        f"bit_count(({diff} | {diff} >> 1 | {diff} >> 2) & {8**_SKETCH_SIZE // 7})"
    )
    join_condition = (
        f"a.bucket = b.bucket AND a.key != b.key AND {distance} <= {max_distance}"
    )
    candidates = collisions.alias("a").join(
        collisions.alias("b"), expr(join_condition), "left_semi"
    )
    leaders = candidates.groupBy("bucket").agg(
        F.max(struct("copies", "key"))["key"].alias("leader")
    )
    return join_aggregate(candidates.select("bucket", "key"), leaders, "bucket")


def _max_sketch_distance(n_hashes: int, threshold: float) -> int:
    """Return a high-probability upper bound on MinHash mismatches for a pair at the threshold."""
    cdf = 0.0
    for distance in range(n_hashes):
        probability = (1 - threshold) ** distance * threshold ** (n_hashes - distance)
        cdf += math.comb(n_hashes, distance) * probability
        if cdf >= 1 - _SKETCH_MISS_RATE:
            return distance
    return n_hashes


def _find_components(
    candidates: DataFrame, texts: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    # There are no nulls to fill, but non-nullable columns halve Spark's bitmap comparison codegen.
    profiles = stored(_build_profiles(texts, shingle_size)).fillna(0)
    followers = candidates.filter(col("key") != col("leader"))
    leader_pairs = (
        followers.select("key", "leader")
        .distinct()
        .toDF("follower", "leader")
        .join(profiles.alias("a"), col("follower") == col("a.key"))
        .join(profiles.alias("b"), col("leader") == col("b.key"))
    )
    components = stored(
        connected_components(
            _verify_pairs(leader_pairs, texts, threshold, shingle_size)
        )
    )

    members = with_component(followers.drop("leader"), "key", components)
    unresolved, n_unresolved = materialise_and_count(
        _unresolved_bucket_members(members).join(profiles, "key")
    )
    if not n_unresolved:
        return components
    unresolved = unresolved.fillna(0)
    cross_component_pairs = (
        unresolved.filter("outsider")
        .alias("a")
        .join(unresolved.alias("b"), "bucket")
        .filter("NOT b.outsider OR a.component < b.component")
    )
    return stored(
        connected_components(
            _verify_pairs(cross_component_pairs, texts, threshold, shingle_size),
            components,
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return the keys of profile pairs (`a`, `b`) whose exact Jaccard similarity meets `threshold`.

    The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric
    difference (Sandes, Teodoro and Melo), so most pairs are pruned inside the join that generates
    them, with no false negatives. Adaptive query execution splits that join for a skewed bucket.
    """
    total_size = col("a.size") + col("b.size")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(a.parity{word} ^ b.parity{word})"
            for word in range(_PARITY_WORDS)
        )
    )
    min_difference = greatest(hamming_distance, F.abs(col("a.size") - col("b.size")))
    pair_keys = least("a.key", "b.key").alias("low"), greatest("a.key", "b.key").alias(
        "high"
    )
    candidates = pairs.filter(
        min_difference <= total_size * (1 - threshold) / (1 + threshold) + 1
    )
    text_pairs = (
        candidates.select(*pair_keys, total_size.alias("sizes"))
        .distinct()
        .join(texts.toDF("low", "one"), "low")
        .join(texts.toDF("high", "other"), "high")
    )
    lines = text_pairs.select(
        "low", "high", "sizes", explode(array("one", "other")).alias("line")
    )
    unions = _shingle_sets(lines, shingle_size).withColumn("either", size("shingles"))
    return unions.filter(expr("(sizes - either) / either") >= threshold).select(
        "low", "high"
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; `outsider` flags all but the largest component."""
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    )
    return join_aggregate(
        members, buckets.filter(col("components") > 1), "bucket"
    ).select(
        "bucket",
        "key",
        "component",
        (col("component") != col("largest")).alias("outsider"),
    )


def _build_profiles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each line's distinct shingle count and a bitmap where each shingle flips one bit."""
    shingles = _shingle_sets(texts, shingle_size).select(
        "key", explode("shingles").alias("hash")
    )
    bitmap_words = shingles.groupBy(
        "key", expr(f"pmod(hash >> 6, {_PARITY_WORDS}) AS word")
    ).agg(
        F.count("*").alias("size"),
        expr("bit_xor(shiftleft(1L, int(hash & 63))) AS bits"),
    )
    parities = [
        expr(f"bit_xor(if(word = {word}, bits, 0)) AS parity{word}")
        for word in range(_PARITY_WORDS)
    ]
    return bitmap_words.groupBy("key").agg(F.sum("size").alias("size"), *parities)


def _find_duplicate_lines(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Return the position (doc_id, line_no) of every line except the first in its component."""
    positions = occurrences.select("key", struct("doc_id", "line_no").alias("place"))
    positions = with_component(positions, "key", components)
    first_positions = positions.groupBy("component").agg(F.min("place").alias("first"))
    duplicates = join_aggregate(positions, first_positions, "component").filter(
        col("place") != col("first")
    )
    return duplicates.select("place.*")


def _remove_lines(
    docs: DataFrame, positions: DataFrame, drop_emptied: bool, counter: str
) -> DataFrame:
    positions, n_positions = materialise_and_count(positions)
    removals = positions.groupBy("doc_id").agg(collect_set("line_no").alias("removed"))
    if n_positions * len(positions.columns) <= MAX_BROADCAST_VALUES:
        removals = broadcast(removals)
    # Nest the caller's columns in a struct to avoid name collisions with those used here.
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    is_unchanged = col("removed").isNull()
    rows = rows.withColumn("lines", when(~is_unchanged, split("row.text", "\n")))
    remaining_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    remaining_text = array_join(
        transform(remaining_indices, lambda line_no: col("lines")[line_no]), "\n"
    )
    if drop_emptied:
        n_nonblank_lines = regexp_count(
            "row.text", lit(f"(?md)^[{_WHITESPACE}]*[^{_WHITESPACE}\n]")
        )
        rows = rows.filter(is_unchanged | (size("removed") < n_nonblank_lines))
    text = when(is_unchanged, col("row.text")).otherwise(remaining_text)
    n_removed = when(is_unchanged, 0).otherwise(size("removed")).cast("long")
    row = col("row").withField("text", text).withField(counter, n_removed)
    return rows.select(row.alias("row")).select("row.*")
