"""Exact Jaccard similarity join on word shingles, using the PPJoin+ filters (Xiao et al., 2008).

Each document's shingles are sorted by ascending frequency. Two similar documents must then share a
shingle within a short prefix of each, so only prefixes are joined. The length and positional filters
prune that join, the suffix filter prunes the remaining candidates, and each pair is verified once.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log2,
    max_by,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from docketry.llm.arrays import apply_in_slices, offsets_to_segment_ids
from docketry.llm.components import find_connected_components
from docketry.llm.corpus import (
    semi_join_documents,
    broadcast_if_fits,
    deduplicate_texts,
    find_hot_keys,
    select_keyed_texts,
    look_up,
    from_sortable_id,
    spread_join,
    anti_join_documents,
)
from docketry.llm.recurrence import FingerprintCounts, Fingerprints, count_fingerprints
from docketry.llm.scratch import Scratch
from docketry.llm.shingles import overlap_if_at_least, compute_shingle_sets
from docketry.operators.rows import union_all
from docketry.operators.skew import skew_join
from docketry.workspace import materialize

# A token is hot if it is in the prefix of more than this many documents outside its largest group.
# This is also the target for the average join fan-out per posting before the main join runs.
CROWD = 16

# A token packs a shingle's frequency class above this many bits of its hash.
_HASH_BITS = 56
_BYTES_PER_WORD = 5


def find_near_duplicate_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is kept. Texts that are null or have no words never match. See ``shingles`` for how shingles are
    defined, and ``corpus`` for null ids and duplicate rows. Long texts are shingled in full, other
    columns are ignored, and empty input returns no rows.
    """
    with Scratch(documents.sparkSession) as scratch:
        texts = select_keyed_texts(documents)
        join = _JaccardJoin(texts, width, threshold, scratch)
        with_sizes = texts.select("doc").join(join.sizes(), "doc", "left")
        groups = with_sizes.join(join.followers(), "doc", "left").select(
            from_sortable_id("doc.id").alias("doc_id"),
            zeroifnull("size").alias("n_shingles"),
            coalesce("leader.id", "doc.id").alias("component_id"),
            isnull("leader").alias("kept"),
        )
        return materialize(
            groups.withColumn("component_id", from_sortable_id("component_id")),
            "groups",
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, plus all rows without words.

    Groups are defined as in ``find_near_duplicate_groups``. Line deduplication removes exactly the
    content that a near duplicate shares with its original, which can hide the match. Pass the
    documents from before that step as ``uncut`` to also match on their original texts.
    """
    with Scratch(documents.sparkSession) as scratch:
        texts, uncut_edges = select_keyed_texts(documents), None
        if uncut is not None:
            with Scratch(documents.sparkSession) as uncut_scratch:
                if (
                    restored := _restore_original_texts(
                        texts, select_keyed_texts(uncut), uncut_scratch
                    )
                ) is not None:
                    uncut_join = _JaccardJoin(restored, width, threshold, uncut_scratch)
                    uncut_edges = scratch.write(uncut_join.followers(), "earlier-links")
        join = _JaccardJoin(texts, width, threshold, scratch)
        duplicates = join.followers()
        if uncut_edges is not None:
            edges = scratch.write(duplicates.union(uncut_edges), "links")
            duplicates = (
                find_connected_components(edges, scratch)
                .filter("node <> group")
                .selectExpr("node AS doc")
            )
        deduped = anti_join_documents(
            documents, materialize(duplicates.select("doc"), "followers")
        )
        repeated_keys = materialize(
            join.suspects.filter("n_rows > 1").select("doc"), "repeated-rows"
        )
    if repeated_keys.isEmpty():
        return deduped
    return anti_join_documents(deduped, repeated_keys).union(
        semi_join_documents(deduped, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def find_similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return matching pairs as ``doc_id``, ``other_id`` and ``similarity``, smaller id first.

    An exact duplicate is paired only with the first document with the same text, which represents
    it in all other pairs. Large groups of near duplicates produce quadratically many pairs; use
    ``find_near_duplicate_groups`` to avoid them if only the groups are needed.
    """
    with Scratch(documents.sparkSession) as scratch:
        join = _JaccardJoin(select_keyed_texts(documents), width, threshold, scratch)
        matches = join.verified(join.candidates(join.postings)).filter("linked")
        matches = matches.select("doc", "other", "similarity")
        matches = matches.union(join.copies.select("doc", "original", lit(1.0)))
        ids = ("doc.id", "other.id")
        id_columns = {"doc_id": least(*ids), "other_id": greatest(*ids)}
        result = matches.withColumns(id_columns).withColumns(
            {name: from_sortable_id(name) for name in id_columns}
        )
        result = result.select(*id_columns, "similarity")
        return materialize(result, "similar-pairs")


class _JaccardJoin:
    """The materialized intermediate tables of a Jaccard self-join, and the stages that use them.

    ``suspects`` holds the distinct texts whose prefix contains a shingle shared with another text.
    ``sets`` holds their sorted ``tokens``. ``postings`` is an inverted index with one row per shared
    prefix ``token``, along with the set's ``size`` and ``rest``, the suffix length from that token
    onward. Each document starts in its own ``group``.
    """

    def __init__(
        self, texts: DataFrame, width: int, threshold: float, scratch: Scratch
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._width, self._scratch = width, scratch
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        # Two sets match if their overlap is at least this fraction of the sum of their sizes.
        self._of_sum = self._threshold / (1 + self._threshold)

        distinct_texts, self.copies, total_bytes = deduplicate_texts(
            texts.filter(col("text").rlike(r"[^\x20\x09-\x0D]")), scratch
        )
        self._counts = self._count_shingles(distinct_texts, total_bytes)
        self.suspects = scratch.write(self._suspects(), "suspects")
        self.sets = self._ordered_sets(
            texts.join(broadcast_if_fits(self.suspects), "doc", "semi")
        )
        singleton_groups = {"group": col("doc"), "in_largest": lit(False)}
        self.postings = scratch.write(self._postings(), "postings").withColumns(
            singleton_groups
        )

    def sizes(self) -> DataFrame:
        """Return the shingle set ``size`` of each ``doc`` with words, including exact duplicates."""
        set_sizes = self._counts.sizes.select("doc", "size")
        exact_duplicates = self.copies.select("doc", "original")
        exact_duplicates = spread_join(
            exact_duplicates, set_sizes.toDF("original", "size"), ["original"]
        )
        return set_sizes.union(exact_duplicates.select("doc", "size"))

    def followers(self) -> DataFrame:
        """Return each duplicate ``doc`` with the first document of its component as ``leader``.

        Edges within an already connected group are redundant. Documents that share a hot token are
        therefore first compared with one pivot each, repeating while that reduces the estimated join
        cost. The main join then skips pairs within the groups found this way.
        """
        write, verified_batches = self._scratch.write, []

        def verify_and_cluster(pairs: DataFrame) -> DataFrame:
            for batch in verified_batches:
                pairs = pairs.join(batch, ["doc", "other"], "left_anti")
            verified_batches.append(self.verified(pairs))
            return find_connected_components(
                union_all(verified_batches).filter("linked")["doc", "other"],
                self._scratch,
            )

        postings = self.postings
        token_counts = postings.groupBy("token").agg(
            (F.count("*") - 1).alias("n_outside")
        )
        hot_tokens = write(
            token_counts.filter(col("n_outside") > CROWD), "crowded-tokens"
        )
        budget = CROWD * postings.count()
        cost = _sum_expression(hot_tokens, "n_outside * (n_outside + 1D)")
        if cost > budget:
            hot_postings = write(look_up(postings, hot_tokens, ["token"]), "crowd")
            for attempt in count():
                hot_postings = self._regrouped(
                    hot_postings,
                    verify_and_cluster(self._pivot_pairs(hot_postings, attempt)),
                )
                prev_cost = cost
                cost = _sum_expression(hot_postings, "double(n_outside)")
                if cost <= budget or cost > 0.75 * prev_cost:
                    break
            cold_postings = look_up(postings, hot_tokens, ["token"], "left_anti")
            postings = cold_postings.unionByName(hot_postings.drop("n_outside"))
        components = verify_and_cluster(self.candidates(postings)).toDF(
            "original", "leader"
        )

        exact_duplicates = look_up(self.copies, components, ["original"], "left")
        exact_duplicates = exact_duplicates.selectExpr(
            "doc", "coalesce(leader, original) AS leader"
        )
        return exact_duplicates.union(components.filter("original <> leader"))

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return the cross-group pairs that pass the prefix, length and positional filters.

        ``doc`` is the smaller set, so it can be indexed on a shorter prefix. Members of a token's
        largest group probe only the rows outside that group, so they are never joined to each other.
        """
        index_side = postings.filter(_meets_threshold("rest", 2 * self._of_sum, "size"))
        index_side = index_side.select(
            "token", "in_largest", "doc", "size", "rest", "group"
        )
        probe_side = postings.selectExpr(
            "token",
            "explode(if(in_largest, array(false), array(false, true))) AS in_largest",
            "doc AS other",
            *(f"{name} AS other_{name}" for name in ("size", "rest", "group")),
        )
        total_size = col("size") + col("other_size")
        return (
            skew_join(probe_side, index_side, ["token", "in_largest"])
            .filter("size < other_size OR size = other_size AND doc < other")
            .filter("group <> other_group")
            .filter(_meets_threshold("size", self._threshold, "other_size"))
            .filter(
                _meets_threshold(least("rest", "other_rest"), self._of_sum, total_size)
            )
            .groupBy("doc", "other")
            .agg(F.max("rest").alias("rest"), F.max("other_rest").alias("other_rest"))
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs, returning a ``linked`` flag and the ``similarity`` of matches.

        Matching sets overlap only in their last ``rest`` and ``other_rest`` tokens, so only those
        suffixes are compared.
        """
        min_overlap_ratio = self._of_sum

        @arrow_udf("long")
        def count_overlap(
            left: pa.Array, right: pa.Array, total_sizes: pa.Array
        ) -> pa.Array:
            suffixes = (
                [row.values.to_numpy() for row in column] for column in (left, right)
            )
            min_overlaps = (
                ceil(min_overlap_ratio * total) for total in total_sizes.to_pylist()
            )
            return pa.array(
                map(overlap_if_at_least, *suffixes, min_overlaps), pa.int64()
            )

        pairs = self._scratch.write(pairs, "candidates")
        sets = self.sets.hint("merge")
        joined = spread_join(pairs, sets, ["doc"])
        joined = find_hot_keys(pairs, "other").join(
            joined, sets.toDF("other", "other_tokens")
        )
        suffix = F.slice("tokens", -col("rest"), "rest")
        other_suffix = F.slice("other_tokens", -col("other_rest"), "other_rest")
        joined = joined.withColumn(
            "total", size("tokens").cast("long") + size("other_tokens")
        )
        scored = joined.withColumn(
            "shared", count_overlap(suffix, other_suffix, "total")
        ).select(
            "doc",
            "other",
            _meets_threshold("shared", min_overlap_ratio, "total").alias("linked"),
            expr("shared / (total - shared) AS similarity"),
        )
        return self._scratch.write(scored, "verified")

    def _count_shingles(
        self, distinct_texts: DataFrame, total_bytes: int
    ) -> FingerprintCounts:
        width = self._width

        def fingerprint_shingles(texts: pa.Array) -> Fingerprints:
            hashes, offsets = compute_shingle_sets(texts, width)
            return hashes, offsets_to_segment_ids(offsets), {}

        return count_fingerprints(
            distinct_texts,
            fingerprint_shingles,
            total_bytes / _BYTES_PER_WORD,
            self._scratch,
        )

    def _suspects(self) -> DataFrame:
        """Drop texts whose prefix has only unique shingles, which sort first and never match."""
        joined = self._counts.sizes.join(self._counts.shared, "owner")
        return joined.filter(
            _meets_threshold("n_shared", self._threshold, "size")
        ).select("doc", "n_rows")

    def _ordered_sets(self, texts: DataFrame) -> DataFrame:
        width = self._width

        def hash_chunk(chunk: pa.Array) -> pa.Array:
            hashes, offsets = compute_shingle_sets(chunk, width)
            return pa.ListArray.from_arrays(
                offsets, (hashes >> 64 - _HASH_BITS).view(np.int64)
            )

        @arrow_udf("array<long>")
        def hash_shingles(column: pa.Array) -> pa.Array:
            return apply_in_slices(hash_chunk, column)

        sets = texts.select("doc", hash_shingles("text").alias("shingles"))
        sets = self._scratch.write(sets, "shingles")
        doc_shingles = sets.select("doc", explode("shingles").alias("shingle"))
        counts = doc_shingles.groupBy("shingle").count().filter("count > 1")
        # Log-scale frequency classes: 0 for unique shingles, then three per doubling of the count.
        frequency_class = floor(3 * log2(coalesce("count", lit(1))))
        token = shiftleft(frequency_class, _HASH_BITS) + col("shingle")
        ordered = spread_join(doc_shingles, counts, ["shingle"], "left").groupBy("doc")
        ordered = ordered.agg(sort_array(collect_set(token)).alias("tokens"))
        ordered = self._scratch.write(ordered, "ordered-sets")
        self._scratch.discard(sets)
        return ordered

    def _postings(self) -> DataFrame:
        max_distance = 1 - self._threshold
        max_unmatched = expr(
            f"size * {max_distance.numerator} DIV {max_distance.denominator}"
        ).cast("int")
        class_sum_sql = (
            f"aggregate(prefix, 0L, (total, token) -> total + (token >> {_HASH_BITS}))"
        )
        return (
            self.sets.withColumn("size", size("tokens").cast("long"))
            .withColumn("prefix", F.slice("tokens", 1, max_unmatched + 1))
            .selectExpr(
                "doc",
                "size",
                "prefix",
                f"float({class_sum_sql} / size(prefix)) AS commonness",
            )
            .select("doc", "size", "commonness", posexplode("prefix"))
            .filter(shiftright("col", _HASH_BITS) > 0)
            .selectExpr(
                "col AS token", "doc", "size", "int(size - pos) AS rest", "commonness"
            )
        )

    def _regrouped(self, hot_postings: DataFrame, groups: DataFrame) -> DataFrame:
        """Update each posting's ``group`` and keep only tokens that still span multiple groups.

        ``in_largest`` flags postings in the token's largest group, and ``n_outside`` counts the rest.
        """
        write = self._scratch.write
        merged = look_up(
            hot_postings, groups.toDF("group", "merged"), ["group"], "left"
        )
        merged = merged.withColumn("group", coalesce("merged", "group"))
        hot_postings = write(merged.drop("merged", "n_outside"), "crowd")
        token_stats = (
            hot_postings.groupBy("token", "group")
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "group")).alias("top"), F.sum("count").alias("n")
            )
            .selectExpr("token", "top.group AS largest", "n - top.count AS n_outside")
        )
        hot_postings = look_up(
            hot_postings,
            write(token_stats.filter("n_outside > 0"), "crowded-tokens"),
            ["token"],
        )
        flagged = hot_postings.withColumn("in_largest", expr("group = largest"))
        return write(flagged.drop("largest"), "crowd")

    def _pivot_pairs(self, hot_postings: DataFrame, attempt: int) -> DataFrame:
        """Pair each document outside a hot token's largest group with one pivot document.

        The first attempt picks the documents with the most frequent prefix tokens, which are central
        to their groups. Later attempts pick pivots pseudo-randomly by hash.
        """
        hot_postings = hot_postings.filter(col("n_outside") > CROWD)
        priority = xxhash64("doc", lit(attempt)) if attempt else col("commonness")
        best_pivot = F.max(struct(priority.alias("merit"), "size", "doc")).alias(
            "pivot"
        )
        pivots = self._scratch.write(
            hot_postings.groupBy("token").agg(best_pivot), "pivots"
        )
        doc_pivots = look_up(hot_postings.filter("NOT in_largest"), pivots, ["token"])
        doc_pivots = doc_pivots.groupBy("doc", "size").agg(
            F.max("pivot").alias("pivot")
        )
        endpoints = struct("size", "doc"), col("pivot").dropFields("merit")
        return (
            doc_pivots.filter("doc <> pivot.doc")
            .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
            .filter(_meets_threshold("a.size", self._threshold, "b.size"))
            .selectExpr("a.doc", "b.doc", "int(a.size)", "int(b.size)")
            .toDF("doc", "other", "rest", "other_rest")
        )


def _restore_original_texts(
    texts: DataFrame, uncut: DataFrame, scratch: Scratch
) -> DataFrame | None:
    """Replace texts that had lines removed with their originals, or return None if there are none.

    Both inputs come from ``select_keyed_texts``. A document's original is the longest ``uncut`` text
    with the same id, provided it contains all of the document's lines. Only texts that differ
    between the two inputs are shuffled.
    """
    changed_keys = (
        texts.select("doc").join(uncut.select("doc"), "doc", "left_anti").distinct()
    )
    changed_keys = scratch.write(changed_keys, "changed")
    changed_docs = texts.join(
        broadcast_if_fits(changed_keys), "doc", "left_semi"
    ).dropDuplicates(["doc"])
    changed_docs = scratch.write(
        changed_docs.select("doc.id", "doc", _line_hashes().alias("lines")), "cut-texts"
    )
    originals = (
        uncut.select("doc.id", "text")
        .join(broadcast_if_fits(changed_keys.select("doc.id")), "id", "left_semi")
        .groupBy("id")
        .agg(max_by("text", struct(length("text"), xxhash64("text"))).alias("text"))
    )
    joined = spread_join(changed_docs, originals.hint("merge"), ["id"])
    restored = joined.filter(size(array_except("lines", _line_hashes())) == 0)
    restored = scratch.write(restored.select("doc", "text"), "uncut-texts")
    if restored.isEmpty():
        return None
    return texts.join(
        broadcast_if_fits(restored.select("doc")), "doc", "left_anti"
    ).union(restored)


def _line_hashes() -> Column:
    return transform(split("text", "\n", -1), lambda line: xxhash64(line))


def _sum_expression(df: DataFrame, expression: str) -> float:
    return df.agg(F.sum(expr(expression))).first()[0] or 0


def _meets_threshold(
    amount: Column | str, min_ratio: Fraction, total: Column | str
) -> Column:
    """Check ``amount >= min_ratio * total`` using exact integer arithmetic."""
    amount, total = (
        col(value) if isinstance(value, str) else value for value in (amount, total)
    )
    return (
        amount.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )
