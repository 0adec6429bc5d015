"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Each document is represented by its set of distinct ``shingle_words``-word shingles, with ASCII
letters lowercased. A shorter text forms a single shingle; a text with no words has an empty set and
never matches.

1. Deduplicate documents with identical sets, keeping one representative.
2. Aggregate to find signatures unique to one set. A set with too many of them provably has no
   match, which prunes most of a corpus without shuffling any text or shingles.
3. Drop each remaining set's most frequent signatures, as far as the scheme's redundancy allows.
   Group the sets that share a signature and pick the most central one as the anchor.
4. Compare each member with its anchor. Only members that can still add an edge are then compared
   with the other members, in tiles of bounded size. A huge group of duplicates therefore takes
   linear work, and any other group is spread over as many tasks as it needs. Nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    desc,
    inline,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from scorewright.frames import unique_column_name
from scorewright.llm.components import connected_components
from scorewright.llm.neighbourhoods import find_neighbourhood_edges
from scorewright.llm.partenum import BandEntries, SignatureScheme
from scorewright.llm.ragged import list_array, slice_by_size
from scorewright.llm.shingle_sets import ShingleSets
from scorewright.llm.tables import (
    count_unshared,
    row_key,
    materialize,
    with_struct_fields,
)
from scorewright.llm.texts import (
    apply_text_udf,
    to_struct_array,
    iter_text_chunks,
    sanitize_text,
)
from scorewright.operators.lookup import lookup_join, salted_join

_SHINGLES_PER_CHUNK = 2**19
_SPARE_BITS = 8
_SIGNATURE_SLICES = 3
_PROFILE_SCHEMA = (
    "struct<n_shingles: long, fingerprint: binary,"
    " entries: array<struct<entry: long, allowance: long>>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size and the minimum Jaccard similarity for two documents to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def scheme(self) -> SignatureScheme:
        """The signature scheme, with the threshold as an exact fraction."""
        return SignatureScheme(Fraction(self.threshold).limit_denominator(10_000))


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its cluster).

    Rows that share an id are treated as separate documents. A row with a null id is matched like
    any other, and its ``component_id`` is null only if every id in its cluster is null.
    """
    return _compute_clusters(docs, similarity, id_col, text_col).select(
        col("node.id").alias(id_col),
        "n_shingles",
        col("component.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id per cluster, unchanged. Duplicate rows are kept once."""
    key_col = unique_column_name("key", docs)
    clusters = _compute_clusters(docs, similarity, id_col, text_col)
    keep_flags = materialize(
        clusters.selectExpr(f"node as {key_col}", "node = component as stays"), "fates"
    )
    duplicates = materialize(
        keep_flags.groupBy(key_col, "stays").count().where("count > 1 or not stays"),
        "surplus",
    )
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    salt = spark_partition_id()
    unique_docs = lookup_join(
        keyed_docs, duplicates.select(key_col), [key_col], salt, "left_anti", keep_flags
    )
    repeated_keys = duplicates.where("stays").select(key_col)
    repeated_docs = lookup_join(
        keyed_docs, repeated_keys, [key_col], salt, "left_semi", keep_flags
    )
    return unique_docs.union(repeated_docs.dropDuplicates([key_col])).drop(key_col)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the full join in compact form: edges between distinct sets, and set membership.

    The first DataFrame lists each edge once, as ``left_id`` and ``right_id``. The second maps each
    row to its ``representative_id``, the smallest id with the same set, which the edges refer to.
    """
    join = _SimilarityJoin(docs, similarity, id_col, text_col)
    endpoints = sort_array(array("left", "right")).alias("ends")
    edges = join.links(every_link=True).select(endpoints).distinct()
    members = join.members(
        join.copies.select("fingerprint", col("node").alias("component"))
    )
    return (
        edges.selectExpr("ends[0].id as left_id", "ends[1].id as right_id"),
        members.select("node.id", "component.id").toDF(id_col, "representative_id"),
    )


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    join = _SimilarityJoin(docs, similarity, id_col, text_col)
    set_components = join.copies.join(
        connected_components(join.links(every_link=False)), "node", "left"
    )
    clustered_sets = set_components.where("n_copies > 1 or component is not null")
    return join.members(
        clustered_sets.selectExpr(
            "fingerprint", "coalesce(component, node) as component"
        )
    )


class _SimilarityJoin:
    """Materialized tables for one join. ``node`` identifies a row and ``set_key`` a shingle set."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
    ):
        self.similarity = similarity
        self.texts = docs.select(
            row_key(id_col, text_col).alias("node"),
            sanitize_text(text_col).alias("text"),
        )
        profiles = with_struct_fields(self.texts, _shingle_profile(similarity)).drop(
            "text"
        )
        self.profiles = materialize(profiles, "set-profiles")
        by_fingerprint = self.profiles.where("n_shingles > 0").groupBy(
            "fingerprint", "entries"
        )
        self.copies = materialize(
            by_fingerprint.agg(
                F.min("node").alias("node"), count("*").alias("n_copies")
            ),
            "copies",
        )

    def members(self, components: DataFrame) -> DataFrame:
        """Look up each row's ``component`` by fingerprint, defaulting to its own node."""
        component_lookup = materialize(components, "groups")
        joined = lookup_join(
            self.profiles, component_lookup, ["fingerprint"], F.hash("node"), "left"
        )
        return joined.selectExpr(
            "node", "n_shingles", "coalesce(component, node) as component"
        )

    def links(self, every_link: bool) -> DataFrame:
        """Return edges between ``left`` and ``right`` nodes.

        Unless ``every_link`` is set, edges that do not affect connectivity may be omitted.
        """
        scheme = self.similarity.scheme
        candidates = self._suspects()
        salt = spark_partition_id()
        texts = lookup_join(
            self.texts, candidates, ["node"], salt, "left_semi", self.profiles
        )
        shingled = with_struct_fields(texts, _shingle_set(self.similarity)).drop("text")
        sets = materialize(shingled.dropDuplicates(["node"]), "shingle-sets")
        members = _build_neighbourhoods(sets, scheme)
        anchor_edges = members.where("is_attached").selectExpr(
            "anchor_node as left", "node as right"
        )
        return anchor_edges.union(
            find_neighbourhood_edges(members, sets, scheme.threshold, every_link)
        )

    def _suspects(self) -> DataFrame:
        """Return the candidate nodes, whose sets share enough signatures to possibly match.

        This is the largest shuffle, so signatures are truncated to the bits the corpus needs.
        Collisions can cause false positives but never false negatives. Signatures are sliced by
        value and shuffled one slice at a time, releasing its shuffle files before the next is
        computed. Equal signatures fall in the same slice, so per-slice counts can be summed.
        """
        scheme = self.similarity.scheme
        shingle_words = self.similarity.shingle_words
        (n_shingles,) = self.profiles.agg(zeroifnull(F.sum("n_shingles"))).first()
        mask = 2 ** min(n_shingles.bit_length() + _SPARE_BITS, 63) - 1

        def compute_signatures(
            slice_id: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                sets = ShingleSets.of_texts(chunk["text"], shingle_words)
                entries = scheme.entries(sets.sizes)
                signatures, entry_indices = scheme.signatures(
                    sets.features, sets.offsets, entries
                )
                signatures = signatures & mask
                entry_keys = _entry_keys(sets, entries)
                in_slice = np.flatnonzero(signatures % _SIGNATURE_SLICES == slice_id)
                yield pa.record_batch(
                    {
                        "signature": signatures[in_slice],
                        "entry": entry_keys[entry_indices[in_slice]],
                    }
                )

        def count_slice(slice_id: int) -> DataFrame:
            texts = self.texts.select("text")
            signatures_df = texts.mapInArrow(
                partial(compute_signatures, slice_id), "signature long, entry long"
            )
            return materialize(
                count_unshared(signatures_df, "signature", "entry"), "unshared"
            )

        counts = reduce(DataFrame.union, map(count_slice, range(_SIGNATURE_SLICES)))
        unshared = counts.groupBy("entry").agg(F.sum("n_unshared").alias("n_unshared"))
        entries = self.copies.select("node", inline("entries")).join(
            unshared, "entry", "left"
        )
        candidates = (
            entries.where("coalesce(n_unshared, 0) <= allowance")
            .select("node")
            .distinct()
        )
        return materialize(candidates, "suspects")


def _shingle_profile(similarity: SimilarityConfig) -> Column:
    scheme = similarity.scheme

    def compute_profiles(texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of_texts(texts, similarity.shingle_words)
        entries = scheme.entries(sets.sizes)
        entry_structs = to_struct_array(
            entry=_entry_keys(sets, entries), allowance=entries.allowance
        )
        return to_struct_array(
            n_shingles=sets.sizes,
            fingerprint=pa.array(sets.fingerprints(), pa.binary()),
            entries=list_array(
                np.searchsorted(entries.sets, np.arange(len(texts) + 1)), entry_structs
            ),
        )

    return apply_text_udf(compute_profiles, _PROFILE_SCHEMA, "text")


def _entry_keys(sets: ShingleSets, entries: BandEntries) -> np.ndarray:
    return sets.keys()[entries.sets] ^ entries.bands


def _shingle_set(similarity: SimilarityConfig) -> Column:
    def compute_shingle_sets(texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of_texts(texts, similarity.shingle_words)
        shingles = list_array(sets.offsets, sets.features.view(np.int64))
        return to_struct_array(set_key=sets.keys(), shingles=shingles)

    return apply_text_udf(
        compute_shingle_sets, "struct<set_key: long, shingles: array<long>>", "text"
    )


def _build_probes(sets: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return each set's centrality and shared signatures, minus the ``spare`` most frequent."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["shingles"].value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, _SHINGLES_PER_CHUNK):
                chunk_sets = ShingleSets.of_lists(batch["shingles"][chunk])
                entries = scheme.entries(chunk_sets.sizes)
                signatures, entry_indices = scheme.signatures(
                    chunk_sets.features, chunk_sets.offsets, entries
                )
                keys = batch["set_key"][chunk].to_numpy()[entries.sets]
                columns = [
                    signatures,
                    keys[entry_indices],
                    entries.bands[entry_indices],
                    entries.spare[entry_indices],
                ]
                yield pa.record_batch(
                    columns, ["signature", "set_key", "band", "spare"]
                )

    schema = "signature long, set_key long, band long, spare long"
    signatures_df = materialize(
        sets.select("set_key", "shingles").mapInArrow(compute_signatures, schema),
        "signatures",
    )
    shared_signatures = signatures_df.groupBy("signature").count().where("count > 1")
    entry_window = Window.partitionBy("set_key", "band")
    probes = (
        salted_join(signatures_df, shared_signatures, ["signature"], col("set_key"))
        .withColumn(
            "rank", row_number().over(entry_window.orderBy(desc("count"), "signature"))
        )
        .where("rank > spare")
        .select(
            "signature",
            "set_key",
            F.sum("count").over(entry_window).alias("centrality"),
        )
    )
    return materialize(probes, "probes")


def _build_neighbourhoods(sets: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Pair each anchor with the other members of its group and flag those that match it."""
    probes = _build_probes(sets, scheme)
    most_central = F.max(struct("centrality", "set_key"))["set_key"]
    anchors = probes.groupBy("signature").agg(most_central.alias("anchor"))
    anchored_probes = salted_join(probes, anchors, ["signature"], col("set_key"))
    pairs = (
        anchored_probes.where("set_key != anchor")
        .select("anchor", "set_key")
        .distinct()
    )

    anchor_sets = sets.selectExpr(
        "set_key as anchor", "node as anchor_node", "shingles as centre"
    )
    set_pairs = salted_join(
        materialize(pairs, "members"), anchor_sets, ["anchor"], col("set_key")
    ).join(sets, "set_key")
    overlap = size(array_intersect("shingles", "centre")).cast("long")
    total_size = size("shingles").cast("long") + size("centre")
    numerator, denominator = scheme.threshold.as_integer_ratio()
    compared = set_pairs.withColumns(
        {
            "is_attached": overlap * (numerator + denominator)
            >= total_size * numerator,
            "size": size("shingles"),
        }
    )
    return materialize(compared.drop("shingles", "centre"), "neighbourhoods")
