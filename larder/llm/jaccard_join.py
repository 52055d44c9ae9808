"""Jaccard similarity self-join of documents on their word n-grams, using MinHash LSH.

Documents with identical n-gram sets are deduplicated first. The rest become candidates if they
share a band hash, and candidates are linked if their exact similarity meets the threshold.

A bucket's pairs are never enumerated, since one bucket may hold a third of the corpus. Instead,
each candidate is assigned to a bounded-size *block* (the `home` column) with other documents from
its largest bucket. It is replicated to one *tile* (block pair) for each block that occurs in any of
its buckets. Each candidate pair is therefore compared in exactly one tile, however many bands it
shares, and most documents are sent to only one tile.

The number of tiles for a hot bucket would still be quadratic in its size. Prefix filtering removes
documents with enough rare n-grams from hot buckets and compares them only with documents containing
one of those n-grams; `prefix_filter` explains why no links are lost. This handles skew caused by
documents that merely share a passage.

For hot buckets of near-duplicates, each block computes its consensus: the n-grams present in most
of its members. All documents whose full sets are close enough to the same consensus form a *core*,
in which every pair is provably similar. Link counts within a core are derived from its size, and
its members are compared only with documents outside it. When only connected components are needed,
a core also includes every document connected to it within a block.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.llm import linking
from larder.llm.corpus import KEY_TYPE, filter_by_keys, row_key
from larder.llm.interim import materialise, temporary
from larder.llm.kernels.batches import (
    to_list_array,
    flatten_bytes,
    flat_items,
    split_batches,
)
from larder.llm.kernels.shingles import (
    band_hashes,
    find_consensus,
    intersection_sizes,
    shingle_sets,
)
from larder.llm.kernels.tally import LinkAccumulator
from larder.llm.prefix_filter import rare_shingles
from larder.operators.joins import salted_join

_MAX_BATCH_TEXT_BYTES = 256 << 10
_SHINGLES_PER_SLOT = 1024
_HOT_BUCKET_THRESHOLD_BLOCKS = 2
_PREFIX_FILTER_THRESHOLD_BLOCKS = 16
_CORE_MEMBER_SCHEMA = f"key {KEY_TYPE}, places bigint, copies bigint, core binary"
_NO_CORE = b""


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH (bands, rows) that achieve at least `recall` for pairs at `threshold`.

    Picks the most rows per band possible within `max_hashes` hashes, which minimises false
    positives. Pairs above the threshold have a much lower false negative rate.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - math.pow(1 - threshold**rows, bands) >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents (doc_id, text) whose word n-gram Jaccard similarity is at least `threshold`.

    Words are lowercased runs of letters and digits, and n-grams are identified by 64-bit hashes.
    A text with fewer than `n` words is a single n-gram. A text with no words links only to
    identical texts, and null or empty texts are never linked. Each row is a separate document, even
    if its id is null or duplicated. Empty input produces empty output; other columns are not read.

    `block_size` is the approximate maximum number of documents per block, with long documents
    counting as several. It bounds memory per task; every similar pair that shares a band hash is
    linked regardless of its value.
    """

    threshold: float = 0.8
    n: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_size: int = 512
    seed: int = 1

    def link(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, `class_id`, `n_links` and `kept` for each input row.

        `n_links` is the number of other rows directly linked to the row, `class_id` is the minimum
        id in its connected component, and `kept` is true for the row with that id and its exact
        duplicates.
        """
        return self._classes(documents, count_links=True).select(
            F.col("key.id").alias("doc_id"),
            F.col("root.id").alias("class_id"),
            "n_links",
            (F.col("key") == F.col("root")).alias("kept"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one minimum-id row per connected component, preserving all columns."""
        keys = (
            self._classes(documents, count_links=False).groupBy("key", "root").count()
        )
        keys = materialise(
            keys.filter((F.col("key") != F.col("root")) | (F.col("count") > 1))
        )
        unique_rows = filter_by_keys(documents, keys, "anti")
        duplicate_roots = keys.filter("key = root")
        if duplicate_roots.isEmpty():
            return unique_rows
        rows = filter_by_keys(documents, duplicate_roots, "semi")
        row_struct = F.struct(*map(quoted, rows.columns))
        deduplicated = rows.groupBy(row_key(rows)).agg(F.first(row_struct).alias("row"))
        return unique_rows.union(deduplicated.select("row.*"))

    def _classes(self, documents: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's `key`, its component's `root` and, if `count_links`, its `n_links`."""
        signature_schema = (
            f"key {KEY_TYPE}, content binary, size bigint, bands array<bigint>"
        )
        bands, rows_per_band = choose_banding(
            self.threshold, self.recall, self.max_hashes
        )
        compute_signatures = partial(
            _compute_signatures, self.n, bands, rows_per_band, self.seed
        )
        threshold = self.threshold
        with (
            temporary(
                _select_keyed_texts(documents).mapInArrow(
                    compute_signatures, signature_schema
                )
            ) as rows,
            temporary(linking.deduplicate_by_content(rows)) as contents,
        ):
            tile_assignments, core_links = self._meetings(
                documents, contents, count_links
            )
            tiles = (
                self._sets(
                    documents, contents, tile_assignments.select("key").distinct()
                )
                .join(tile_assignments, "key")
                .groupBy(F.least("home", "other"), F.greatest("home", "other"))
            )
            links = tiles.applyInArrow(
                lambda tile: _verify_candidates(tile, threshold).table(),
                linking.TILE_LINKS_SCHEMA,
            )
            if core_links is not None:
                links = links.unionByName(core_links)
            components = linking.assign_components(rows, contents, links)
        return components if count_links else components.drop("n_links")

    def _sets(
        self, documents: DataFrame, contents: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Return `shingles`, `copies` and `bands` for each key in `keys`."""
        texts = _select_keyed_texts(filter_by_keys(documents, keys, "semi"))
        shingles = texts.mapInArrow(
            partial(_compute_shingles, self.n), f"key {KEY_TYPE}, shingles binary"
        )
        return shingles.dropDuplicates(["key"]).join(
            contents.select("key", "copies", "bands"), "key"
        )

    def _meetings(
        self, documents: DataFrame, contents: DataFrame, count_links: bool
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the tile assignments and the links within cores (None if no bucket is hot)."""
        with (
            self._buckets(documents, contents) as shared_buckets,
            temporary(
                self._homes(_assign_largest_bucket(shared_buckets), shared_buckets)
            ) as block_assignments,
        ):
            hot_members = block_assignments.filter(
                self._exceeds(_HOT_BUCKET_THRESHOLD_BLOCKS)
            )
            non_core_columns = ["key", "home", F.lit(_NO_CORE).alias("core")]
            if hot_members.isEmpty():
                return (
                    _assign_block_pairs(
                        shared_buckets, block_assignments.select(non_core_columns)
                    ),
                    None,
                )
            shingles = self._sets(documents, contents, hot_members).join(
                hot_members, "key"
            )
            cores = self._cores(shingles, count_links)
            non_core = self._homes(
                block_assignments.drop("home").join(cores, "key", "anti"),
                shared_buckets,
            )
            all_assignments = non_core.select(non_core_columns).union(
                cores.select("key", "home", "core")
            )
            return _assign_block_pairs(shared_buckets, all_assignments), cores.select(
                "key", "root", "n_links"
            )

    @contextmanager
    def _buckets(
        self, documents: DataFrame, contents: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield shared buckets, prefix-filtering hot ones if any justifies counting n-grams."""
        bands = F.explode("bands").alias("band")
        members = contents.filter("size > 0").select("key", _slot_count(), bands)
        is_hot = self._exceeds(_HOT_BUCKET_THRESHOLD_BLOCKS)
        with temporary(_find_shared_buckets(members)) as shared_buckets:
            if shared_buckets.filter(
                self._exceeds(_PREFIX_FILTER_THRESHOLD_BLOCKS)
            ).isEmpty():
                yield shared_buckets
                return
            hot_members = shared_buckets.filter(is_hot).select(members.columns)
            shingles = self._sets(
                documents, contents, hot_members.select("key").distinct()
            )
            with rare_shingles(shingles, self.threshold) as rare_postings:
                filtered_members = materialise(
                    _apply_prefix_filter(hot_members, rare_postings)
                )
            members = (
                shared_buckets.filter(~is_hot)
                .select(members.columns)
                .unionByName(filtered_members)
            )
            with temporary(_find_shared_buckets(members)) as filtered_buckets:
                yield filtered_buckets

    def _homes(self, candidates: DataFrame, shared_buckets: DataFrame) -> DataFrame:
        """Assign each candidate a block (`home`) by `leader`, splitting large groups."""
        block_counts = candidates.groupBy("leader").agg(self._blocks())
        joined = salted_join(
            candidates, block_counts, ["leader"], "key", counted=shared_buckets
        )
        return joined.select(*candidates.columns, _assign_block("leader"))

    def _cores(self, shingles: DataFrame, count_links: bool) -> DataFrame:
        """Return members of multi-block cores: key, `core`, `home`, `root` and in-core `n_links`.

        Smaller cores are verified in tiles, since dedicated blocks would only add replication.
        """
        threshold = self.threshold
        core_members = shingles.groupBy("home").applyInArrow(
            lambda block: _find_core_members(block, threshold, count_links),
            _CORE_MEMBER_SCHEMA,
        )
        with temporary(core_members) as members:
            cores = members.groupBy("core").agg(
                self._blocks(),
                F.min("key").alias("root"),
                F.sum("copies").alias("total"),
            )
            joined = salted_join(members, cores.filter("blocks > 1"), ["core"], "key")
            n_links = (F.col("total") - F.col("copies")).alias("n_links")
            return materialise(
                joined.select("key", "core", _assign_block("core"), "root", n_links)
            )

    def _exceeds(self, n_blocks: int) -> Column:
        return F.col("crowd") > n_blocks * self.block_size

    def _blocks(self) -> Column:
        return F.ceil(F.sum("places") / self.block_size).alias("blocks")


def _assign_block(group_column: str) -> Column:
    return F.xxhash64(group_column, F.pmod(F.xxhash64("key"), "blocks")).alias("home")


def _slot_count() -> Column:
    return F.ceil(F.col("size") / _SHINGLES_PER_SLOT).alias("places")


def _apply_prefix_filter(members: DataFrame, rare_postings: DataFrame) -> DataFrame:
    """Keep `members` without probe shingles, and add a bucket of the documents with each probe."""
    without_probes = members.join(
        rare_postings.filter("is_probe").select("key").distinct(), "key", "anti"
    )
    postings = rare_postings.filter("holders > 1").withColumnRenamed("shingle", "band")
    probe_matches = postings.join(
        postings.filter("is_probe").select("band").distinct(), "band", "semi"
    )
    return without_probes.unionByName(
        probe_matches.select("key", _slot_count(), "band")
    )


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return one row per candidate and `band` for buckets with more than one member.

    `crowd` is the bucket's size in slots, and `leader` is its minimum `key.content`.
    """
    buckets = members.groupBy("band").agg(
        F.count("*").alias("members"),
        F.sum("places").alias("crowd"),
        F.min("key.content").alias("leader"),
    )
    return salted_join(
        members, buckets.filter("members > 1").drop("members"), ["band"], "key"
    )


def _assign_largest_bucket(shared_buckets: DataFrame) -> DataFrame:
    """Return one row per candidate with the size (`crowd`) and `leader` of its largest bucket."""
    largest = F.max(F.struct("crowd", "leader")).alias("largest")
    return (
        shared_buckets.groupBy("key", "places")
        .agg(largest)
        .select("key", "places", "largest.*")
    )


def _assign_block_pairs(
    shared_buckets: DataFrame, block_assignments: DataFrame
) -> DataFrame:
    """Return each candidate's key and block (`home`), once per `other` block to compare it with.

    `other` may be its own block. A core's own blocks are excluded once per bucket, before its
    members are joined to the remaining blocks.
    """
    with temporary(
        shared_buckets.select("key", "band").join(block_assignments, "key")
    ) as members:
        bucket_blocks = members.select("band", "core", "home").distinct()
        target_blocks = (
            bucket_blocks.select("band", "core")
            .distinct()
            .join(bucket_blocks.toDF("band", "other_core", "other"), "band")
            .filter(
                (F.col("core") == _NO_CORE) | (F.col("core") != F.col("other_core"))
            )
        )
        tile_assignments = salted_join(members, target_blocks, ["band", "core"], "key")
        return materialise(tile_assignments.select("key", "home", "other").distinct())


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        row_key(documents).alias("key"), F.col("text").cast("binary")
    )


def _compute_signatures(
    n: int, bands: int, rows: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        sets = shingle_sets(batch["text"], n)
        hashes = band_hashes(sets, bands, rows, seed)
        contents = (
            shingles.tobytes() or text.as_py()
            for shingles, text in zip(sets, batch["text"])
        )
        digests = [
            blake2b(data, digest_size=16).digest() if data else None
            for data in contents
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "content": pa.array(digests, pa.binary()),
                "size": [len(shingles) for shingles in sets],
                "bands": to_list_array(
                    hashes.ravel(), np.arange(0, hashes.size + 1, bands)
                ),
            }
        )


def _compute_shingles(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
        sets = [shingles.tobytes() for shingles in shingle_sets(batch["text"], n)]
        yield pa.record_batch({"key": batch["key"], "shingles": sets})


def _find_core_members(
    block: pa.Table, threshold: float, count_links: bool
) -> pa.Table:
    """Return a block's core members, using the digest of its consensus as the `core` id."""
    data, offsets = flatten_bytes(block["shingles"].combine_chunks())
    consensus, is_member = find_consensus(data.view(np.uint64), offsets // 8, threshold)
    if not count_links and 0 < is_member.sum() < len(is_member):
        is_member = _verify_candidates(block, threshold).connected_to(is_member)
    members = block.select(["key", "places", "copies"]).filter(is_member)
    digest = blake2b(consensus.tobytes(), digest_size=16).digest()
    return members.append_column("core", pa.repeat(digest, members.num_rows))


def _verify_candidates(tile: pa.Table, threshold: float) -> LinkAccumulator:
    """Verify pairs sharing a band hash, across a tile's two blocks or within its only block."""
    block_ids = tile["home"].to_numpy()
    shares_band = np.zeros((len(block_ids), len(block_ids)), bool)
    for band in flat_items(tile["bands"])[0].reshape(len(block_ids), -1).T.copy():
        shares_band |= band[:, None] == band
    is_tile_pair = (block_ids[:, None] != block_ids) | (block_ids == block_ids[0]).all()
    is_candidate = np.triu(shares_band & is_tile_pair, 1)

    data, offsets = flatten_bytes(tile["shingles"].combine_chunks())
    intersections = intersection_sizes(data.view(np.uint64), offsets // 8)
    sizes = np.diff(offsets) // 8
    accumulator = LinkAccumulator(tile)
    left, right = np.nonzero(is_candidate)
    intersections = intersections[left, right]
    is_similar = (
        intersections / (sizes[left] + sizes[right] - intersections) >= threshold
    )
    accumulator.add(left[is_similar], right[is_similar])
    return accumulator
