"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

Based on Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). Prefixes under the first
ordering form an inverted index that generates candidate pairs. A pair must also pass the prefix filter under each
additional ordering before its texts are fetched and compared. None of the filters produces false negatives.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size yields one
shingle. Null or blank texts have no shingles and match nothing; rows with a null ``doc_id`` also match nothing. Rows
that share an id are treated as one document, which can match through any of their texts. Other columns are ignored,
and empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    desc,
    forall,
    greatest,
    lag,
    least,
    posexplode,
    size,
    struct,
    zip_with,
)

from bankflow.llm.id_filters import anti_join_by_id, prefilter_by_ids
from bankflow.llm.shingles import ShingleOrders, compare_shingle_sets
from bankflow.llm.steps import checkpoint
from bankflow.operators.graph import connected_components
from bankflow.operators.skew import lookup_join, skew_join


def _join_pair_values(pairs: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """Add ``of_a`` and ``of_b``, the values of ``column`` for the two documents in each pair."""
    joined = pairs
    for side in ("a", "b"):
        values = prefilter_by_ids(
            docs.select("doc_id", column), pairs.select(col(side).alias("doc_id"))
        )
        joined = lookup_join(joined, values.toDF(side, f"of_{side}"), side)
    return joined


def _relabel_nodes(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace each node id in ``column`` with its component id, if it has one."""
    labelled = lookup_join(df, components.toDF(column, "label"), column, "left")
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


class JaccardJoin:
    """Similarity index over a corpus, built from shingles of ``shingle_size`` words.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold_pct`` percent.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold_pct: int = 80,
        shingle_size: int = 5,
        orders: int = 3,
    ):
        if not 0 < threshold_pct <= 100 or shingle_size < 1 or orders < 1:
            raise ValueError(
                "percent must be from 1 to 100, and words and orders at least 1"
            )
        self._percent = threshold_pct
        self._words = shingle_size
        self._texts = docs.select("doc_id", "text")
        signature = ShingleOrders.of_corpus(self._texts, shingle_size).signature(
            "text", threshold_pct, orders
        )
        signatures = self._texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
        self._signatures = checkpoint(signatures, "signatures")
        valid_signatures = self._signatures.filter("size > 0 AND doc_id IS NOT NULL")
        self._copies = checkpoint(self._find_copies(valid_signatures), "copies")
        self._postings = checkpoint(self._shared_postings(valid_signatures), "postings")

    @staticmethod
    def _find_copies(signatures: DataFrame) -> DataFrame:
        fingerprints = signatures.select("doc_id", "fingerprint")
        groups = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original_id"), count("*").alias("rows")
        )
        members = lookup_join(fingerprints, groups.filter("rows > 1"), "fingerprint")
        return members.filter("doc_id <> original_id").select(
            "doc_id", "fingerprint", "original_id"
        )

    def _shared_postings(self, signatures: DataFrame) -> DataFrame:
        """Build the inverted index, excluding exact duplicates and shingles unique to one prefix (the vast majority).

        A posting's ``rest`` counts its shingle and all later ones. It is an upper bound on the overlap of two sets
        for which this is the first common shingle.
        """
        deduplicated = anti_join_by_id(signatures, self._copies, also=["fingerprint"])
        postings = deduplicated.select(
            "doc_id", "size", posexplode("prefix").alias("place", "shingle")
        )
        shared = checkpoint(
            postings.groupBy("shingle").count().filter("count > 1").select("shingle"),
            "shared-shingles",
        )
        shared_postings = lookup_join(postings, shared, "shingle", "left_semi")
        return shared_postings.selectExpr(
            "shingle", "doc_id", "size", "size - place AS rest"
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self._percent * (total_size - overlap)

    def _passes_every_order(self, left: Column, right: Column) -> Column:
        """Check the prefix filter under every additional ordering.

        The overlap of two sets is at most their prefix overlap plus the length of the longer suffix.
        """

        def passes_prefix_filter(left_prefix: Column, right_prefix: Column) -> Column:
            prefix_overlap = size(left_prefix) - size(
                array_except(left_prefix, right_prefix)
            )
            max_suffix_size = greatest(
                left.size - size(left_prefix), right.size - size(right_prefix)
            )
            return self._reaches(
                prefix_overlap + max_suffix_size, left.size + right.size
            )

        return forall(
            zip_with(left.further, right.further, passes_prefix_filter),
            lambda passed: passed,
        )

    def _links(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the similar document pairs among postings joined to an ``other`` posting.

        Applies the positional filter and the additional prefix filters, then verifies against the full shingle sets.
        """
        other = col("other")
        candidates = (
            posting_pairs.filter(col("doc_id") != other.doc_id)
            .filter(self._reaches(least("rest", other.rest), col("size") + other.size))
            .selectExpr("doc_id AS a", "other.doc_id AS b")
        )
        prefixes = self._signatures.withColumn("outline", struct("size", "further"))
        prefix_pairs = _join_pair_values(
            checkpoint(candidates.distinct(), "candidates"), prefixes, "outline"
        )
        filtered_pairs = prefix_pairs.filter(
            self._passes_every_order(col("of_a"), col("of_b"))
        )
        text_pairs = _join_pair_values(
            checkpoint(filtered_pairs.select("a", "b"), "survivors"),
            self._texts,
            "text",
        )
        overlaps = text_pairs.select(
            "a", "b", compare_shingle_sets("of_a", "of_b", self._words).alias("counts")
        )
        return (
            checkpoint(overlaps.select("a", "b", "counts.*"), "overlaps")
            .filter(self._reaches(col("overlap"), col("sizes")))
            .selectExpr(
                "least(a, b) AS a",
                "greatest(a, b) AS b",
                "overlap / (sizes - overlap) AS similarity",
            )
        )

    def _links_to_hubs(self) -> DataFrame:
        """Compare each posting only with its shingle's hub: the set with the lowest fraction of rarer shingles."""
        centrality = (col("rest") / col("size")).alias("centrality")
        hub = F.max(struct(centrality, "doc_id", "size", "rest")).alias("other")
        return self._links(
            lookup_join(
                self._postings, self._postings.groupBy("shingle").agg(hub), "shingle"
            )
        )

    def _links_across(self, postings: DataFrame) -> DataFrame:
        """Compare postings that share a shingle but differ in ``group``, without self-joining the largest group.

        Pairs with the same ``previous`` shingle were already generated there and are skipped, so each near-duplicate
        pair is generated roughly once.
        """
        cross_group_shingles = (
            postings.groupBy("shingle", "group")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(struct("count", "group")).group.alias("largest"),
                count("*").alias("groups"),
            )
            .filter("groups > 1")
        )
        previous = lag("shingle").over(
            Window.partitionBy("doc_id", "size").orderBy(desc("rest"), "shingle")
        )
        candidates = checkpoint(
            lookup_join(postings, cross_group_shingles, "shingle").withColumn(
                "previous", previous
            ),
            "rivals",
        )
        others = candidates.select(
            "shingle",
            struct("doc_id", "size", "rest", "group", "previous").alias("other"),
        )
        return self._links(
            skew_join(candidates.filter("group <> largest"), others, "shingle")
            .filter("other.group = largest OR other.group < group")
            .filter("(previous = other.previous) IS NOT TRUE")
        )

    def copies(self) -> DataFrame:
        """Return each exact duplicate's ``doc_id`` and ``original_id``, the smallest id with the same shingle set."""
        return self._copies.select("doc_id", "original_id").distinct()

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct shingle sets as original ids ``a`` < ``b`` and their ``similarity``."""
        return self._links_across(
            self._postings.withColumn("group", col("doc_id"))
        ).distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        Computes the connected components of ``pairs`` and ``copies`` without enumerating every pair in a cluster of
        near-duplicates. Edges to hubs connect most of a cluster in linear time. After that, only candidate pairs that
        span different clusters can change the result, and all of those are compared.
        """
        initial_edges = (
            self._links_to_hubs()
            .select("a", "b")
            .union(self._copies.select("doc_id", "original_id"))
        )
        clusters = connected_components(initial_edges)
        grouped_postings = _relabel_nodes(
            self._postings.withColumn("group", col("doc_id")), clusters, "group"
        )
        cross_edges = self._links_across(
            checkpoint(grouped_postings, "grouped-postings")
        )
        nodes = self._signatures.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
        labelled = _relabel_nodes(nodes, clusters, "component_id")
        if not cross_edges.isEmpty():
            merged = connected_components(
                _relabel_nodes(
                    _relabel_nodes(cross_edges, clusters, "a"), clusters, "b"
                )
            )
            labelled = _relabel_nodes(labelled, merged, "component_id")
        return labelled.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 80, shingle_size: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    duplicate_ids = (
        JaccardJoin(docs, threshold_pct, shingle_size)
        .components()
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return anti_join_by_id(docs, checkpoint(duplicate_ids, "near-copies"))
